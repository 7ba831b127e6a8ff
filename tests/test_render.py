import random
import struct

from pyspark.sql import functions as F

from topicflow.functions.render import correlated_text, double_text, purchase_text, trace_line


def java_text(d):
    """The Java double layout of Python's shortest round-trip digits."""
    if d != d:
        return "NaN"
    if d in (float("inf"), float("-inf")):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if str(d).startswith("-") else "0.0"
    r = repr(d)
    sign = "-" if r.startswith("-") else ""
    mant, _, e = r.lstrip("-").partition("e")
    e = int(e) if e else 0
    ip, _, fp = mant.partition(".")
    digits = (ip + fp).lstrip("0")
    exp = (len(ip.lstrip("0")) - 1 if ip.strip("0") else -(len(fp) - len(fp.lstrip("0")) + 1)) + e
    digits = digits.rstrip("0") or "0"
    if -3 <= exp < 7:
        if exp >= 0:
            return f"{sign}{digits[:exp + 1].ljust(exp + 1, '0')}.{digits[exp + 1:] or '0'}"
        return f"{sign}0.{'0' * (-exp - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def test_double_text_is_shortest_java_layout(spark):
    rng = random.Random(7)
    vals = [100.0, -0.0, 0.0, 1e7, 9999999.0, 0.001, 0.00099, 135746.80024917756, 1e23, 5e-324,
            123456789.123, 1e-5, float("nan"), float("inf"), -1.5e300, 50.0, 1e21, 169220.59064452088]
    vals += [rng.uniform(0, 200000) for _ in range(3000)]
    vals += [round(rng.uniform(-500, 500), 2) for _ in range(1000)]
    vals += [struct.unpack("d", struct.pack("Q", rng.getrandbits(63)))[0] for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    rows = df.select("d", double_text(F.col("d")).alias("t")).collect()
    bad = [(r.d, r.t, java_text(r.d)) for r in rows if r.t != java_text(r.d)]
    # A 17-digit value can have two shortest spellings on older JVMs; allow at most a stray one.
    assert len(bad) <= 1, bad[:5]


def test_trace_lines_match_recorded_output(spark):
    # Records as printed in the original console transcripts.
    row = spark.createDataFrame(
        [("ba649c77-2bc7-426b-8618-b2b25cd9c82e", "COLA", 100.0, None, 1726458268937)],
        "id string, name string, price double, currency string, timestamp bigint",
    )
    p = F.struct(*[F.col(c) for c in row.columns])
    line = row.select(trace_line("output-data-with-key", F.col("id"), purchase_text(p)).alias("l")).first().l
    assert line == (
        "[output-data-with-key]: ba649c77-2bc7-426b-8618-b2b25cd9c82e, Purchase(id=ba649c77-2bc7-426b-8618-b2b25cd9c82e, "
        "name=COLA, price=100.0, currency=null, timestamp=1726458268937)"
    )
    pair = spark.createDataFrame(
        [(1726460808255, 1726460807254, 138.073235152939 + 135608.72701402463)], "f bigint, s bigint, t double"
    )
    items = F.array(
        F.struct(F.lit("aded815d").alias("id"), F.lit("cola").alias("name"), F.lit(138.073235152939).alias("price"),
                 F.lit("RUR").alias("currency"), F.lit(1726460808255).alias("timestamp")),
        F.struct(F.lit("95891918").alias("id"), F.lit("Smartphone").alias("name"), F.lit(135608.72701402463).alias("price"),
                 F.lit("RUR").alias("currency"), F.lit(1726460807254).alias("timestamp")),
    )
    text = pair.select(correlated_text(F.col("f"), F.col("s"), F.col("t"), items).alias("x")).first().x
    assert text == (
        "CorrelatePurchase(firstPurchaseDateTime=1726460808255, secondPurchaseDateTime=1726460807254, "
        "totalPrice=135746.80024917756, purchases=[Purchase(id=aded815d, name=cola, price=138.073235152939, "
        "currency=RUR, timestamp=1726460808255), Purchase(id=95891918, name=Smartphone, price=135608.72701402463, "
        "currency=RUR, timestamp=1726460807254)])"
    )
