"""Generated payloads: the Spark decoder agrees with an independent stdlib reader."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import FIELDS, stdlib_decode, stdlib_decode_correlated
from topicflow.functions.json_codec import decode_purchases

# Made-up payload pieces for the test, including odd names and values.
NAMES = list(FIELDS) + ["ID", "Price", "extra", "currency "]
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**19, 10**19),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12),
    st.sampled_from(["12.5", "-0.0", "1e3", "abc", " 7 ", "NaN", "1.9", "5.0E1"]),
)
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(st.sampled_from(["en", "id"]), SCALARS, max_size=2))


@st.composite
def payloads(draw):
    pairs = draw(st.lists(st.tuples(st.sampled_from(NAMES), VALUES), max_size=7))
    body = "{" + ",".join(json.dumps(k) + ":" + json.dumps(v) for k, v in pairs) + "}"
    mutation = draw(st.sampled_from(["none", "none", "none", "space", "trail", "cut", "quote", "array", "null", "empty", "nan"]))
    if mutation == "space":
        body = " \n" + body.replace(":", " : ") + "\t"
    elif mutation == "trail":
        body = body + " x"
    elif mutation == "cut":
        body = body[: draw(st.integers(0, max(0, len(body) - 1)))]
    elif mutation == "quote":
        body = body.replace('"', "'")
    elif mutation == "array":
        body = "[" + body + "]"
    elif mutation == "null":
        body = " null "
    elif mutation == "empty":
        body = ""
    elif mutation == "nan":
        body = '{"price":NaN}'
    return body


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(payloads(), min_size=60, max_size=120))
def test_decoder_agrees_with_stdlib_reader(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i int, value string")
    rows = {r.i: r for r in decode_purchases(df).collect()}
    for i, payload in enumerate(batch):
        status, fields = stdlib_decode(payload.encode("utf-8"))
        r = rows[i]
        assert r.status == status, payload
        if fields:
            for f in FIELDS:
                assert _same(r[f], fields[f]), (payload, f, r[f], fields[f])


ITEM = st.one_of(st.none(), SCALARS, st.dictionaries(st.sampled_from(NAMES), VALUES, max_size=5))


@st.composite
def correlated_payloads(draw):
    fields = {
        "firstPurchaseDateTime": VALUES,
        "secondPurchaseDateTime": VALUES,
        "totalPrice": VALUES,
        "purchases": st.one_of(st.lists(ITEM, max_size=3), VALUES),
        "extra": VALUES,
    }
    names = draw(st.lists(st.sampled_from(list(fields)), max_size=5, unique=True))
    weights = [n for n in names if n != "extra" or draw(st.integers(0, 4)) == 0]
    body = "{" + ",".join(json.dumps(n) + ":" + json.dumps(draw(fields[n])) for n in weights) + "}"
    if draw(st.integers(0, 9)) == 0:
        body = body[: draw(st.integers(0, max(0, len(body) - 1)))]
    return body


@settings(max_examples=8, deadline=None)
@given(st.lists(correlated_payloads(), min_size=60, max_size=120))
def test_nested_decoder_agrees_with_stdlib_reader(spark, batch):
    from topicflow.functions.json_codec import decode_correlated

    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i int, value string")
    rows = {r.i: r for r in decode_correlated(df).collect()}
    for i, payload in enumerate(batch):
        status, fields = stdlib_decode_correlated(payload.encode("utf-8"))
        r = rows[i]
        assert r.status == status, payload
        if fields:
            assert r.firstPurchaseDateTime == fields["firstPurchaseDateTime"], payload
            assert r.secondPurchaseDateTime == fields["secondPurchaseDateTime"], payload
            assert _same(r.totalPrice, fields["totalPrice"]), payload
            assert len(r.purchases) == len(fields["purchases"]), payload
            for got, want in zip(r.purchases, fields["purchases"]):
                assert (got is None) == (want is None), payload
                if want is not None:
                    for f in ("id", "name", "currency"):
                        assert got[f] == want[f], (payload, f)
                    assert _same(got.price, want["price"]), payload
                    assert got.timestamp == want["timestamp"], payload
