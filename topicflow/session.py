"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, staged inputs and job outputs.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local session that names none gets a fresh local folder, which is
    registered as its checkpoint folder; on a cluster that is an error.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"{_CHECKPOINT_CONF} must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="topicflow-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/topicflow/{job}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """The frame written to the shared folder and read back, for results that several steps read."""
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def enable_json_duplicate_keys(spark: SparkSession) -> None:
    """Let the strict JSON parser accept a repeated field, keeping its last value.

    Topic payloads may repeat a field; readers of the purchase model keep the
    last occurrence, so the parser must not reject such objects.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
