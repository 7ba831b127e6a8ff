"""Record schemas shared by the jobs.

A topic dump row is an *envelope*: key and value bytes plus where and when the
record was written. Payloads are purchases (flat JSON objects) or correlation
records (an object holding a list of purchases).
"""

from pyspark.sql import types as T

# Columns of a topic dump, as a topic reader returns them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Identity of a delivered record: re-read copies share all three.
RECORD_ID = ("topic", "partition", "offset")

# Purchase fields in declaration order; JSON output keeps this order.
PURCHASE_FIELDS = ("id", "name", "price", "currency", "timestamp")

PURCHASE_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Currency a purchase gets when its payload has no currency field at all.
DEFAULT_CURRENCY = "RUR"

# Correlation record fields in declaration order.
CORRELATED_FIELDS = ("firstPurchaseDateTime", "secondPurchaseDateTime", "totalPrice", "purchases")

CORRELATED_TYPE = T.StructType(
    [
        T.StructField("firstPurchaseDateTime", T.LongType()),
        T.StructField("secondPurchaseDateTime", T.LongType()),
        T.StructField("totalPrice", T.DoubleType()),
        T.StructField("purchases", T.ArrayType(PURCHASE_TYPE)),
    ]
)

# Payload classification, in the order the checks are applied.
STATUS_OK = "ok"
STATUS_NULL_VALUE = "null_value"
STATUS_MALFORMED = "malformed"
STATUS_UNKNOWN_FIELD = "unknown_field"
STATUS_BAD_TYPE = "bad_type"
# Set by the normalizing jobs for an ok purchase without a name.
STATUS_NULL_NAME = "null_name"
# Set where a job would have to write a number that JSON cannot hold.
STATUS_BAD_NUMBER = "bad_number"
