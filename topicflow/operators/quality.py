"""Bad-record handling: stop the job, or set bad records aside.

Jobs run in one of two modes. ``fail`` (the default) stops at the first bad
record with an error that names its topic and payload. ``quarantine`` keeps
going: bad records go to a quarantine output with their status, and the
good ones continue.

The stop check sits inside the same predicate as the job's own filter, as a
CASE expression, so no pushed-down or inferred filter can drop a bad record
before the check sees it.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL = "fail"
QUARANTINE = "quarantine"
MODES = (FAIL, QUARANTINE)

QUARANTINE_COLUMNS = ("topic", "partition", "offset", "key", "event_time", "status", "payload")


def check_mode(on_error: str) -> str:
    if on_error not in MODES:
        raise ValueError(f"on_error must be one of {MODES}, not {on_error!r}")
    return on_error


def bad_record_error(status: Column, payload: str = "value") -> Column:
    """An error naming the record's topic, status and payload."""
    message = F.format_string(
        "bad record in topic %s (partition %s, offset %s): %s; payload: %s",
        F.col("topic"),
        F.col("partition").cast("string"),
        F.col("offset").cast("string"),
        status,
        F.coalesce(F.col(payload), F.lit("null")),
    )
    return F.raise_error(message)


def is_finite(number: Column) -> Column:
    """Whether JSON can hold the number: it is neither infinite nor NaN."""
    return F.abs(number) <= sys.float_info.max


def keep_good(
    df: DataFrame,
    bad: Column,
    status: Column,
    on_error: str,
    keep: Column | None = None,
    payload: str = "value",
) -> DataFrame:
    """Rows that are not ``bad`` and satisfy ``keep``.

    In fail mode a bad row raises :func:`bad_record_error` instead of being
    dropped; in quarantine mode it is dropped here and collected by
    :func:`quarantined`.
    """
    check_mode(on_error)
    wanted = F.coalesce(keep, F.lit(True)) if keep is not None else F.lit(True)
    bad = F.coalesce(bad, F.lit(False))
    if on_error == FAIL:
        cond = F.when(bad, bad_record_error(status, payload).cast("boolean")).otherwise(wanted)
    else:
        cond = ~bad & wanted
    return df.where(cond)


def quarantined(df: DataFrame, bad: Column, status: Column, payload: str = "value") -> DataFrame:
    """Bad rows as ``topic, partition, offset, key, event_time, status, payload``."""
    return df.where(F.coalesce(bad, F.lit(False))).select(
        "topic",
        "partition",
        "offset",
        "key",
        "event_time",
        status.alias("status"),
        F.col(payload).alias("payload"),
    )
