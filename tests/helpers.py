"""Small builders for record frames used across the tests."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

BASE_MS = 1726460800000


def ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def records(spark, rows, topic="t"):
    """Rows of (partition, offset, key, value, time_ms) as a record frame."""
    data = [(topic, p, o, k, v, ts(t) if t is not None else None) for p, o, k, v, t in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def envelope_rows(rows):
    """Rows of (topic, partition, offset, key, value, time_ms) as topic dump tuples."""
    out = []
    for topic, p, o, k, v, t in rows:
        out.append(
            (
                None if k is None else k.encode("utf-8"),
                None if v is None else v.encode("utf-8"),
                topic,
                p,
                o,
                ts(t),
                0,
            )
        )
    return out


FIELDS = ("id", "name", "price", "currency", "timestamp")
WS = " \t\n\r"


class Num(str):
    """A JSON number kept as its literal text."""


def _double(v):
    """A number, or text that spells one as JSON does."""
    if not re.fullmatch(r"\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*", v):
        raise ValueError(v)
    return float(v)


def _reject(_):
    raise ValueError("non-numeric constant")


_DECODER = json.JSONDecoder(parse_int=Num, parse_float=Num, parse_constant=_reject)


def stdlib_decode(raw: bytes | None):
    """Status and fields of one payload, written from the model's reading rules."""
    if raw is None:
        return "null_value", None
    s = raw.decode("utf-8", errors="replace").lstrip(WS)
    try:
        obj, _ = _DECODER.raw_decode(s)
    except (ValueError, RecursionError):
        return "malformed", None
    if obj is None:
        return "null_value", None
    if not isinstance(obj, dict):
        return "malformed", None
    if set(obj) - set(FIELDS):
        return "unknown_field", None
    out = {}
    for f in ("id", "name", "currency"):
        v = obj.get(f, "RUR" if f == "currency" else None)
        if isinstance(v, (dict, list)):
            return "bad_type", None
        out[f] = ("true" if v else "false") if isinstance(v, bool) else v
    p = obj.get("price")
    if isinstance(p, (dict, list, bool)):
        return "bad_type", None
    try:
        out["price"] = 0.0 if p is None else _double(p)
    except ValueError:
        return "bad_type", None
    t = obj.get("timestamp")
    if isinstance(t, (dict, list, bool)):
        return "bad_type", None
    try:
        if t is None:
            ts = 0
        elif isinstance(t, Num):
            # Fractional and exponent numbers are read as a double, then truncated.
            ts = int(t) if not any(c in t for c in ".eE") else int(float(t))
        else:
            ts = int(Decimal(t.strip(WS)))
    except (InvalidOperation, ValueError, OverflowError):
        return "bad_type", None
    if not -(2**63) <= ts < 2**63:
        return "bad_type", None
    out["timestamp"] = ts
    return "ok", out


def _purchase_fields(obj):
    """Fields of one purchase object by the model's rules, or a status string on failure."""
    if set(obj) - set(FIELDS):
        return "unknown_field"
    out = {}
    for f in ("id", "name", "currency"):
        v = obj.get(f, "RUR" if f == "currency" else None)
        if isinstance(v, (dict, list)):
            return "bad_type"
        out[f] = ("true" if v else "false") if isinstance(v, bool) else v
    price = _number(obj.get("price"), float)
    ts = _number(obj.get("timestamp"), int)
    if price is None or ts is None:
        return "bad_type"
    out["price"], out["timestamp"] = price, ts
    return out


def _number(v, kind):
    """A number field's value (0 when absent or null), or None when it has a bad type."""
    if v is None:
        return 0.0 if kind is float else 0
    if isinstance(v, (dict, list, bool)):
        return None
    try:
        if kind is float:
            return _double(v)
        if isinstance(v, Num):
            n = int(v) if not any(c in v for c in ".eE") else int(float(v))
        else:
            n = int(Decimal(v.strip(WS)))
    except (InvalidOperation, ValueError, OverflowError):
        return None
    return n if -(2**63) <= n < 2**63 else None


CORRELATED_FIELDS = ("firstPurchaseDateTime", "secondPurchaseDateTime", "totalPrice", "purchases")


def stdlib_decode_correlated(raw: bytes | None):
    """Status and fields of one correlation payload, written from the model's reading rules."""
    if raw is None:
        return "null_value", None
    s = raw.decode("utf-8", errors="replace").lstrip(WS)
    try:
        obj, _ = _DECODER.raw_decode(s)
    except (ValueError, RecursionError):
        return "malformed", None
    if obj is None:
        return "null_value", None
    if not isinstance(obj, dict):
        return "malformed", None
    items = obj.get("purchases")
    decoded_items, item_statuses = [], []
    if isinstance(items, list):
        for e in items:
            if e is None:
                decoded_items.append(None)
            elif not isinstance(e, dict):
                item_statuses.append("bad_type")
            else:
                d = _purchase_fields(e)
                if isinstance(d, str):
                    item_statuses.append(d)
                else:
                    decoded_items.append(d)
    if set(obj) - set(CORRELATED_FIELDS) or "unknown_field" in item_statuses:
        return "unknown_field", None
    first = _number(obj.get("firstPurchaseDateTime"), int)
    second = _number(obj.get("secondPurchaseDateTime"), int)
    total = _number(obj.get("totalPrice"), float)
    list_bad = items is not None and not isinstance(items, list)
    if None in (first, second, total) or list_bad or item_statuses:
        return "bad_type", None
    return "ok", {"firstPurchaseDateTime": first, "secondPurchaseDateTime": second,
                  "totalPrice": total, "purchases": decoded_items}
