"""Fixed schemas of the logs as they arrive and of the typed tables built from them.

Readers always pass one of these schemas, so columns are bound by name and
nothing is inferred.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# In-store log: one line per coupon receipt or ordinary purchase; days are yyyyMMdd text.
STORE_RECEIPTS_RAW = _schema(
    ("row_id", LongType()),
    ("user_id", LongType()),
    ("merchant_id", LongType()),
    ("coupon_id", LongType()),
    ("discount_rate", StringType()),
    ("distance", IntegerType()),
    ("date_received", StringType()),
    ("date_used", StringType()),
)

STORE_RECEIPTS = _schema(
    ("row_id", LongType()),
    ("user_id", LongType()),
    ("merchant_id", LongType()),
    ("coupon_id", LongType()),
    ("discount_rate", StringType()),
    ("distance", IntegerType()),
    ("date_received", DateType()),
    ("date_used", DateType()),
)

# Online log: one line per click (0), purchase (1) or coupon claim (2); no line id.
WEB_ACTIONS_RAW = _schema(
    ("user_id", LongType()),
    ("merchant_id", LongType()),
    ("action", IntegerType()),
    ("coupon_id", StringType()),
    ("discount_rate", StringType()),
    ("date_received", StringType()),
    ("date_used", StringType()),
)

WEB_ACTIONS = _schema(
    ("user_id", LongType()),
    ("merchant_id", LongType()),
    ("action", IntegerType()),
    ("coupon_id", StringType()),
    ("discount_rate", StringType()),
    ("date_received", DateType()),
    ("date_used", DateType()),
)

# Receipts whose outcome is unknown and which are to be scored.
SCORE_RECEIPTS_RAW = _schema(
    ("row_id", LongType()),
    ("user_id", LongType()),
    ("merchant_id", LongType()),
    ("coupon_id", LongType()),
    ("discount_rate", StringType()),
    ("distance", IntegerType()),
    ("date_received", StringType()),
)

SCORE_RECEIPTS = _schema(
    ("row_id", LongType()),
    ("user_id", LongType()),
    ("merchant_id", LongType()),
    ("coupon_id", LongType()),
    ("discount_rate", StringType()),
    ("distance", IntegerType()),
    ("date_received", DateType()),
)

WORK_CALENDAR = _schema(("day", DateType()), ("is_workday", IntegerType()))

FEATURE_COLUMNS_PREBUILT = [f"f{i:02d}" for i in range(1, 41)]

TRAIN_FEATURES = _schema(
    ("user_id", LongType()),
    ("coupon_id", LongType()),
    ("date_received", IntegerType()),
    ("fold", IntegerType()),
    *[(c, DoubleType()) for c in FEATURE_COLUMNS_PREBUILT],
    ("label", IntegerType()),
)

SCORE_FEATURES = _schema(
    ("user_id", LongType()),
    ("coupon_id", LongType()),
    ("date_received", IntegerType()),
    *[(c, DoubleType()) for c in FEATURE_COLUMNS_PREBUILT],
)

# Headerless prediction file: user, coupon, yyyyMMdd day, score.
PREDICTIONS = _schema(
    ("user_id", LongType()),
    ("coupon_id", LongType()),
    ("date_received", IntegerType()),
    ("score", DoubleType()),
)

# The same file with its day kept as the text that was written.
PREDICTIONS_TEXT = _schema(
    ("user_id", StringType()),
    ("coupon_id", StringType()),
    ("date_received", StringType()),
    ("score", DoubleType()),
)

TABLES = {
    "store_receipts": STORE_RECEIPTS_RAW,
    "web_actions": WEB_ACTIONS_RAW,
    "score_receipts": SCORE_RECEIPTS_RAW,
    "work_calendar": WORK_CALENDAR,
    "train_features": TRAIN_FEATURES,
    "score_features": SCORE_FEATURES,
}
