"""JSON payload codecs for purchases and correlation records.

Decoding is strict, like the purchase model's reader: one JSON object per
payload with double-quoted names and no ``NaN``; text after the object is
ignored; a repeated field keeps its last value. Every payload gets a status,
checked in this order, first match wins:

``null_value``
    null bytes, or the JSON literal ``null`` (white space aside);
``malformed``
    empty text, bad syntax, or a top level other than one object;
``unknown_field``
    a field name outside the model (names are case-sensitive);
``bad_type``
    an object or array where a scalar belongs, or a value that is not a
    number (or numeric text) where a number belongs;
``ok``
    anything else.

On ok records the model's defaults apply: absent or null numbers give 0,
an absent ``currency`` gives ``RUR`` while an explicit null stays null, a
number in a text field gives its literal text, numeric text parses, and a
fractional long truncates. Other records get null fields.

Parsing uses Spark's Variant type, so everything runs inside the JVM.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.schemas import (
    CORRELATED_FIELDS,
    DEFAULT_CURRENCY,
    PURCHASE_FIELDS,
    PURCHASE_TYPE,
    STATUS_BAD_TYPE,
    STATUS_MALFORMED,
    STATUS_NULL_VALUE,
    STATUS_OK,
    STATUS_UNKNOWN_FIELD,
)
from topicflow.session import enable_json_duplicate_keys

_observations = itertools.count()


def _with_decode_metrics(df: DataFrame, kind: str) -> DataFrame:
    """Publish per-status record counts as observed metrics of the query.

    The metrics node also keeps later filters on ``status`` from being pushed
    into the decoding projections, where the optimizer would inline the whole
    parse into the predicate and evaluate it again.
    """
    name = f"{kind}_decode_{next(_observations)}"
    return df.observe(
        name,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == STATUS_OK).alias("ok"),
        F.count_if(F.col("status") != STATUS_OK).alias("not_ok"),
    )


#: Put before a number's text to tell it from a string. Payloads written as JSON hold no such characters unescaped.
_NUMBER_MARK = "\u0001number:"
_MARKED_NUMBER = r'$1"\\u0001number:$2"'
#: All up to the next number outside strings, and that number. Possessive, so that long strings need no stack.
_NEXT_NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+)(?=\s*+(?:[,\]}]|$))"
)


def parse_payload(raw: Column) -> Column:
    """The payload as a variant in which every number is a marked string holding its literal text.

    The parser alone would keep a number's value but not its spelling, nor the
    sign of ``-0.0``. Null for anything but JSON; text after the first value is ignored.
    """
    return F.try_parse_json(F.regexp_replace(raw, F.lit(_NEXT_NUMBER), F.lit(_MARKED_NUMBER)))


def json_members(obj: Column) -> Column:
    """A JSON object's members as ``map<string, variant>``; null for anything else."""
    return F.try_variant_get(obj, "$", "map<string,variant>")


def is_number(text: Column) -> Column:
    """Whether the text of a string in :func:`parse_payload` stands for a number."""
    return text.startswith(_NUMBER_MARK)


def _literal(text: Column) -> Column:
    """A number as its payload spells it."""
    return F.substring(text, len(_NUMBER_MARK) + 1, 1 << 30)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


@dataclass(frozen=True)
class Field:
    """A field of a parsed payload: its variant type (null if absent, ``VOID`` if null) and its text."""

    type: Column
    text: Column

    @staticmethod
    def of(v: Column) -> tuple[Column, Column]:
        return F.schema_of_variant(v), F.variant_get(v, "$", "string")

    @property
    def missing(self) -> Column:
        return self.type.isNull() | (self.type == "VOID")

    @property
    def is_container(self) -> Column:
        return _flag(self.type.startswith("OBJECT") | self.type.startswith("ARRAY"))


def _text_value(field: Field, absent: str | None) -> Column:
    """A text field: strings as they are, numbers and booleans as their literal text."""
    text = F.when(is_number(field.text), _literal(field.text)).otherwise(field.text)
    return text if absent is None else F.when(field.type.isNull(), F.lit(absent)).otherwise(text)


#: A number as JSON writes it.
_JSON_NUMBER = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*$"


def _number_value(field: Field, from_number: Column, from_text: Column, zero: Column) -> tuple[Column, Column]:
    """A number field and whether it has a bad type. Absent or null gives ``zero``."""
    parsed = F.when(is_number(field.text), from_number).otherwise(from_text)
    value = F.when(field.missing, zero).when(field.type == "STRING", parsed)
    return value, value.isNull()


def _double_value(field: Field) -> tuple[Column, Column]:
    """A double field and whether it has a bad type."""
    from_text = F.when(field.text.rlike(_JSON_NUMBER), field.text.try_cast("double"))
    return _number_value(field, _literal(field.text).try_cast("double"), from_text, F.lit(0.0))


def _long_value(field: Field) -> tuple[Column, Column]:
    """A long field and whether it has a bad type.

    A fractional or exponent number is read as a double and truncated, as the
    model's reader does; a value outside the long range is a bad type.
    """
    literal = _literal(field.text)
    from_number = F.when(literal.rlike("[.eE]"), literal.try_cast("double").try_cast("bigint")).otherwise(
        literal.try_cast("bigint")
    )
    from_text = field.text.try_cast("decimal(38,18)").try_cast("bigint")
    return _number_value(field, from_number, from_text, F.lit(0).cast("bigint"))


def _unknown_keys(members: Column, allowed: tuple[str, ...]) -> Column:
    return _flag(F.size(F.array_except(F.map_keys(members), F.array(*[F.lit(f) for f in allowed]))) > 0)


def _field_parts(field: Field, dtype: T.DataType, default) -> tuple[Column, Column]:
    """Decoded value and bad-type flag of one field of a flat record.

    Text fields: absent gives ``default``, explicit null stays null. Numbers
    are primitives: absent or null gives ``default`` (0 when none is given).
    """
    if isinstance(dtype, T.StringType):
        return _text_value(field, default), field.is_container
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value, bad = _double_value(field)
        if default not in (None, 0, 0.0):
            value = F.when(field.missing, F.lit(float(default))).otherwise(value)
        return value.cast(dtype), bad
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        value, bad = _long_value(field)
        if default not in (None, 0):
            value = F.when(field.missing, F.lit(int(default))).otherwise(value)
        return value.cast(dtype), bad
    raise TypeError(f"unsupported field type {dtype.simpleString()}")


def _record_parts(
    members: Column, fields: dict[str, Field], schema: T.StructType, defaults: dict
) -> tuple[Column, Column, Column]:
    """Decoded record struct, unknown-field flag and bad-type flag of one JSON object."""
    decoded, any_bad = [], F.lit(False)
    for f in schema.fields:
        value, bad = _field_parts(fields[f.name], f.dataType, defaults.get(f.name))
        decoded.append(value.alias(f.name))
        any_bad = any_bad | bad
    return F.struct(*decoded), _unknown_keys(members, tuple(schema.fieldNames())), any_bad


PURCHASE_DEFAULTS = {"currency": DEFAULT_CURRENCY}


def _element_purchases(elements: Column) -> Column:
    """Decode array elements as purchases, each with its own flags.

    Members, their types and records are made in steps of their own, since a
    lambda evaluates every mention of an expression anew.
    """
    split = F.transform(elements, lambda e: F.struct(F.schema_of_variant(e).alias("top"), json_members(e).alias("m")))

    def typed(x: Column) -> Column:
        parts = [c.alias(k + f) for f in PURCHASE_FIELDS for k, c in zip("ts", Field.of(x["m"].getItem(f)))]
        return F.struct(x["top"].alias("top"), x["m"].alias("m"), *parts)

    def record(x: Column) -> Column:
        fields = {f: Field(x["t" + f], x["s" + f]) for f in PURCHASE_FIELDS}
        rec, unknown, bad = _record_parts(x["m"], fields, PURCHASE_TYPE, PURCHASE_DEFAULTS)
        is_null = x["top"] == "VOID"
        return F.struct(
            F.when(is_null, F.lit(None)).otherwise(rec).alias("rec"),
            (~is_null & unknown).alias("unknown"),
            (~is_null & (bad | x["m"].isNull())).alias("bad"),
        )

    return F.transform(F.transform(split, typed), record)


def _top_status(raw: Column, parsed: Column, top: Column, unknown: Column, bad: Column) -> Column:
    return (
        F.when(raw.isNull(), F.lit(STATUS_NULL_VALUE))
        .when(parsed.isNull(), F.lit(STATUS_MALFORMED))
        .when(top == "VOID", F.lit(STATUS_NULL_VALUE))
        .when(~top.startswith("OBJECT"), F.lit(STATUS_MALFORMED))
        .when(unknown, F.lit(STATUS_UNKNOWN_FIELD))
        .when(bad, F.lit(STATUS_BAD_TYPE))
        .otherwise(F.lit(STATUS_OK))
    )


def _with_fields(df: DataFrame, raw: Column, names) -> tuple[DataFrame, dict[str, Field]]:
    """The frame with its payloads parsed (``__parsed``, ``__top``, ``__m``), and their fields."""
    staged = df.withColumn("__parsed", parse_payload(raw))
    staged = staged.withColumn("__top", F.schema_of_variant("__parsed")).withColumn("__m", json_members(F.col("__parsed")))
    staged = staged.select("*", *[F.col("__m").getItem(f).alias(f"__v_{f}") for f in names])
    staged = staged.select("*", *[c.alias(f"__{k}_{f}") for f in names for k, c in zip("ts", Field.of(F.col(f"__v_{f}")))])
    return staged, {f: Field(F.col(f"__t_{f}"), F.col(f"__s_{f}")) for f in names}


def decode_json(
    df: DataFrame,
    schema: T.StructType,
    defaults: dict | None = None,
    value: str = "value",
    kind: str = "json",
) -> DataFrame:
    """Add ``status`` and the fields of ``schema`` decoded from the JSON text column ``value``.

    ``schema`` is a flat record type of text, double and long fields;
    ``defaults`` gives a field's value when it is absent (and, for numbers,
    when it is null). Field names outside the schema make the record
    ``unknown_field``. The text column itself is kept; fields are null
    unless ``status`` is ok. Per-status counts are published as observed
    metrics named after ``kind``.
    """
    enable_json_duplicate_keys(df.sparkSession)
    raw = F.col(value)
    staged, fields = _with_fields(df, raw, schema.fieldNames())
    record, unknown, bad = _record_parts(F.col("__m"), fields, schema, defaults or {})
    status = _top_status(raw, F.col("__parsed"), F.col("__top"), unknown, bad)
    staged = staged.withColumn("status", status).withColumn("__rec", record)
    ok = F.col("status") == STATUS_OK
    out = staged.select(
        *[c for c in df.columns],
        "status",
        *[F.when(ok, F.col("__rec").getField(f)).alias(f) for f in schema.fieldNames()],
    )
    return _with_decode_metrics(out, kind)


def decode_purchases(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` and the decoded purchase fields for the JSON text column ``value``.

    Absent ``currency`` gives ``RUR``; absent or null numbers give 0.
    """
    return decode_json(df, PURCHASE_TYPE, PURCHASE_DEFAULTS, value, kind="purchase")


def decode_correlated(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` and the decoded correlation fields for the JSON text column ``value``.

    The status applies to the whole object and to each element of
    ``purchases``; elements decode as purchases, a null element stays null in
    place, and ``totalPrice`` is kept as sent. Fields are null unless ok.
    """
    enable_json_duplicate_keys(df.sparkSession)
    raw = F.col(value)
    staged, fields = _with_fields(df, raw, CORRELATED_FIELDS)
    first, first_bad = _long_value(fields["firstPurchaseDateTime"])
    second, second_bad = _long_value(fields["secondPurchaseDateTime"])
    total, total_bad = _double_value(fields["totalPrice"])
    listed = fields["purchases"]
    elements = F.try_variant_get(F.col("__v_purchases"), "$", "array<variant>")
    staged = staged.withColumn(
        "__parts",
        F.when(listed.missing, F.array()).otherwise(_element_purchases(elements)),
    )
    parts = F.col("__parts")
    list_bad = ~listed.missing & ~listed.type.startswith("ARRAY")
    unknown = _unknown_keys(F.col("__m"), CORRELATED_FIELDS) | _flag(F.exists(parts, lambda x: x["unknown"]))
    bad = first_bad | second_bad | total_bad | list_bad | _flag(F.exists(parts, lambda x: x["bad"]))
    status = _top_status(raw, F.col("__parsed"), F.col("__top"), unknown, bad)
    staged = staged.withColumn("status", status)
    ok = F.col("status") == STATUS_OK
    out = staged.select(
        *[c for c in df.columns],
        "status",
        F.when(ok, first).alias("firstPurchaseDateTime"),
        F.when(ok, second).alias("secondPurchaseDateTime"),
        F.when(ok, total).alias("totalPrice"),
        F.when(ok, F.transform(parts, lambda x: x["rec"])).alias("purchases"),
    )
    return _with_decode_metrics(out, "correlated")


def purchase_struct(prefix: str = "") -> Column:
    """The purchase fields of a frame (optionally prefixed) as one struct column."""
    return F.struct(*[F.col(prefix + f).alias(f) for f in PURCHASE_FIELDS])


def _numeric_prices(json: Column) -> Column:
    """Infinite prices as a number beyond the double range, which reads back as infinite, instead of text."""
    return F.regexp_replace(json, r'"(?<field>price|totalPrice)":"(?<sign>-?)Infinity"', '"${field}":${sign}1e999')


def purchase_json(purchase: Column) -> Column:
    """Compact JSON of a purchase struct: fields in model order, null fields left out."""
    return _numeric_prices(F.to_json(F.struct(*[purchase.getField(f).alias(f) for f in PURCHASE_FIELDS])))


def correlated_json(first: Column, second: Column, total: Column, purchases: Column) -> Column:
    """Compact JSON of a correlation record, purchases nested, null fields left out."""
    items = F.transform(purchases, lambda p: F.struct(*[p.getField(f).alias(f) for f in PURCHASE_FIELDS]))
    record = F.struct(
        first.alias("firstPurchaseDateTime"),
        second.alias("secondPurchaseDateTime"),
        total.alias("totalPrice"),
        items.alias("purchases"),
    )
    return _numeric_prices(F.to_json(record))
