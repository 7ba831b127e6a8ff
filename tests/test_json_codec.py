import json
import math

import pytest
from pyspark.sql import functions as F

from topicflow.functions.json_codec import decode_correlated, decode_purchases, purchase_json, purchase_struct

# (payload, status, expected fields or None) — payloads are made up for the test.
PURCHASE_CASES = [
    ("{}", "ok", dict(id=None, name=None, price=0.0, currency="RUR", timestamp=0)),
    ('{"currency":null}', "ok", dict(currency=None, price=0.0, timestamp=0)),
    ('{"price":null,"timestamp":null}', "ok", dict(price=0.0, timestamp=0, currency="RUR")),
    ('{"price":"12.5","timestamp":1.9}', "ok", dict(price=12.5, timestamp=1)),
    ('{"id":7}', "ok", dict(id="7")),
    ('{"id":7.50}', "ok", dict(id="7.50")),
    ('{"id":"a","id":"b"}', "ok", dict(id="b")),
    ('{"id":{},"id":0.0}', "ok", dict(id="0.0")),
    ('{"id":[{}],"id":7.50}', "ok", dict(id="7.50")),
    ('{"id":"-1","name":"a \\"2\\": 3, ","price":4.50,"currency":-0.0}', "ok", dict(id="-1", name='a "2": 3, ', price=4.5, currency="-0.0")),
    ('{1:2}', "malformed", None),
    ('{"price":01}', "malformed", None),
    ('{"price":1.}', "malformed", None),
    ('{"price":-}', "malformed", None),
    ('{"id":"a"} x', "ok", dict(id="a")),
    ('{"id":7} {"id":8}', "ok", dict(id="7")),
    ('{"id":7.50,"price":-0.0,"name":"} \\"{"} {"id":8,"price":0.0}', "ok", dict(id="7.50", price=-0.0, name='} "{')),
    ('{"name":"' + "long \\n" * 50_000 + '","id":7} {"id":8}', "ok", dict(id="7")),
    ('  {"id":"a"}\n', "ok", dict(id="a")),
    ('{"name":"straße","price":5.0E1,"timestamp":"1788230455361"}', "ok", dict(name="straße", price=50.0, timestamp=1788230455361)),
    ('{"price":-0.0}', "ok", dict(price=-0.0)),
    ('{"timestamp":-1.9}', "ok", dict(timestamp=-1)),
    ('{"currency":"usd"}', "ok", dict(currency="usd")),
    (None, "null_value", None),
    ("null", "null_value", None),
    ("  null ", "null_value", None),
    ('{"x":1}', "unknown_field", None),
    ('{"ID":"a"}', "unknown_field", None),
    ('{"x":1,"name":{"a":1}}', "unknown_field", None),
    ('{"price":"abc"}', "bad_type", None),
    ('{"name":{"en":"x"}}', "bad_type", None),
    ('{"id":["a"]}', "bad_type", None),
    ('{"price":true}', "bad_type", None),
    ("", "malformed", None),
    ("   ", "malformed", None),
    ("{bad", "malformed", None),
    ("{'id':'a'}", "malformed", None),
    ('[{"id":"a"}]', "malformed", None),
    ('{"price":NaN}', "malformed", None),
    ('{"id":"75138cfe-9e4e', "malformed", None),
    ('{"id":"a",}', "malformed", None),
    ("42", "malformed", None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(PURCHASE_CASES)], "i int, value string")
    return {r.i: r for r in decode_purchases(df).collect()}


@pytest.mark.parametrize("i", range(len(PURCHASE_CASES)))
def test_purchase_status_and_defaults(decoded, i):
    payload, status, fields = PURCHASE_CASES[i]
    row = decoded[i]
    assert row.status == status, payload
    if fields is None:
        assert all(row[f] is None for f in ("id", "name", "price", "currency", "timestamp"))
    else:
        for k, v in fields.items():
            got = row[k]
            if isinstance(v, float):
                assert got == v and math.copysign(1, got) == math.copysign(1, v), (payload, k, got)
            else:
                assert got == v, (payload, k, got)


def test_encode_then_decode_round_trip(spark):
    # Made-up purchases for the test.
    rows = [
        ("a", "Cola", 100.0, "USD", 1726458268937),
        ("b", None, 1e7, None, 0),
        ("c", 'quote " and \\ and ü 日本 <&>', 0.1 + 0.2, "RUR", -5),
        (None, "x", -0.0, "", 9007199254740993),
        ("e", "y", 135746.80024917756, " RUR", 1),
    ]
    df = spark.createDataFrame(rows, "id string, name string, price double, currency string, timestamp bigint")
    enc = df.select("*", purchase_json(purchase_struct()).alias("value"))
    back = decode_purchases(enc.select(*[F.col(c).alias("o_" + c) for c in df.columns], "value")).collect()
    for r in back:
        assert r.status == "ok"
        assert r.id == r.o_id and r.name == r.o_name and r.timestamp == r.o_timestamp
        assert r.price == r.o_price and math.copysign(1, r.price) == math.copysign(1, r.o_price)
        assert r.currency == (r.o_currency if r.o_currency is not None else "RUR")
        obj = json.loads(r.value)
        assert list(obj) == [f for f in ("id", "name", "price", "currency", "timestamp") if r["o_" + f] is not None]


CORRELATED_CASES = [
    (
        '{"firstPurchaseDateTime":"5","secondPurchaseDateTime":2.5,"totalPrice":"1.5",'
        '"purchases":[{"id":"a"},null,{"price":3}]}',
        "ok",
    ),
    ('{"purchases":{"id":"x"}}', "bad_type"),
    ('{"purchases":[{"id":"x","discount":1}]}', "unknown_field"),
    ('{"totalPrice":"lots"}', "bad_type"),
    ("{}", "ok"),
    ('{"purchases":[5]}', "bad_type"),
    ('{"purchases":null}', "ok"),
    ('{"a":1,"purchases":[{"name":{}}]}', "unknown_field"),
    ('{"purchases":[', "malformed"),
    (None, "null_value"),
]


def test_correlated_decode(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CORRELATED_CASES)], "i int, value string")
    rows = {r.i: r for r in decode_correlated(df).collect()}
    for i, (payload, status) in enumerate(CORRELATED_CASES):
        assert rows[i].status == status, payload
    first = rows[0]
    assert (first.firstPurchaseDateTime, first.secondPurchaseDateTime, first.totalPrice) == (5, 2, 1.5)
    assert first.purchases[1] is None
    assert first.purchases[0].id == "a" and first.purchases[0].currency == "RUR"
    assert first.purchases[2].price == 3.0
    assert rows[4].purchases == [] and rows[6].purchases == []


def test_nested_numbers_keep_their_text_and_sign(spark):
    # A made-up correlation record.
    payload = '{"totalPrice":-0.0,"purchases":[{"id":7.50,"price":-0.0},{"id":-1E2,"name":1.0,"price":"-0.0"}]}'
    row = decode_correlated(spark.createDataFrame([(payload,)], "value string")).first()
    assert [(p.id, p.name, math.copysign(1, p.price)) for p in row.purchases] == [("7.50", None, -1), ("-1E2", "1.0", -1)]
    assert math.copysign(1, row.totalPrice) == -1


def test_decode_json_with_a_custom_payload_type(spark):
    from pyspark.sql import types as T

    from topicflow.functions.json_codec import decode_json

    schema = T.StructType([T.StructField("sku", T.StringType()), T.StructField("qty", T.LongType()),
                           T.StructField("weight", T.DoubleType()), T.StructField("unit", T.StringType())])
    # Made-up payloads for the test, some with deliberately wrong fields or types.
    rows = [('{"sku":"a"}',), ('{"sku":1,"qty":"3","weight":null,"unit":null}',), ('{"sku":"a","id":1}',), ('{"qty":[1]}',)]
    out = decode_json(spark.createDataFrame(rows, "value string"), schema, {"qty": 1, "weight": 2.5, "unit": "kg"}).collect()
    assert [(r.status, r.sku, r.qty, r.weight, r.unit) for r in out] == [
        ("ok", "a", 1, 2.5, "kg"),
        ("ok", "1", 3, 2.5, None),
        ("unknown_field", None, None, None, None),
        ("bad_type", None, None, None, None),
    ]


def test_infinite_prices_are_written_as_numbers(spark):
    # Made-up payloads; the second holds text that looks like an infinite price.
    rows = [('{"id":"a","price":-1e999}',), ('{"id":"\\"price\\":\\"Infinity\\"","price":1}',)]
    decoded = decode_purchases(spark.createDataFrame(rows, "value string")).select(purchase_json(purchase_struct()).alias("value"))
    again = decode_purchases(decoded).collect()
    assert [json.loads(r.value)["price"] for r in again] == [-math.inf, 1.0]
    assert [(r.status, r.id, r.price) for r in again] == [("ok", "a", -math.inf), ("ok", '"price":"Infinity"', 1.0)]
