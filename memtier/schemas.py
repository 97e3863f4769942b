"""Declared message and table schemas, and the fixed settings of the tiers."""

from pyspark.sql import types as T

# Declared members of a telemetry message, per level, in declared order.
MESSAGE_FIELDS = ("header", "value", "metadata")
HEADER_FIELDS = ("slot", "sensor_id", "pfe", "name", "length", "version", "fid")
VALUE_FIELDS = ("heap_info",)
POOL_FIELDS = ("allocated", "utilization", "name", "size")
METADATA_FIELDS = ("utctime", "ms", "localtime")

DECLARED_FIELDS = {
    "message": MESSAGE_FIELDS,
    "header": HEADER_FIELDS,
    "value": VALUE_FIELDS,
    "heap_info": POOL_FIELDS,
    "metadata": METADATA_FIELDS,
}

# Window sizes of the streaming tiers (1 s, 30 s, 1 min) and of the roll-up (5 min).
STREAM_TIER_SIZES_MS = (1000, 30000, 60000)
MINUTE_MS = 60000
ROLLUP_BUCKET_MS = 300000

# Names of the statistics inside a stored tier's map column.
STAT_KEYS = ("min", "max", "avg")

CORRUPT_COLUMN = "_corrupt"

_TEXT = T.StringType()


def _text(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.VariantType() if n == "ms" else _TEXT) for n in names])


def message_text(header=HEADER_FIELDS, pool=POOL_FIELDS, metadata=METADATA_FIELDS) -> T.StructType:
    """Parsing schema for message text, with the members asked for at each level.

    Leaves are read as text, so that quoted, fractional or non-numeric numbers
    never spoil the record; the text is converted leniently afterwards. ``ms``
    keeps its JSON type, as only an integer is an event time. Turning a leaf
    into text takes longer than passing over it, so ask for those in use only.
    """
    value = T.StructType([T.StructField("heap_info", T.ArrayType(_text(pool)))])
    levels = {"header": _text(header), "value": value, "metadata": _text(metadata)}
    return T.StructType([T.StructField(n, level) for n, level in levels.items() if len(level)])


def enclosed_message(name: str, message: T.StructType) -> T.StructType:
    """An object whose member ``name`` holds two lists, with the text of payloads that do not fit.

    The message stands alone in the first list; the second one marks the end
    (see ``operators.messages``).
    """
    lists = T.StructField(name, T.ArrayType(T.ArrayType(message)))
    return T.StructType([lists, T.StructField(CORRUPT_COLUMN, _TEXT)])


# Typed message, as landed in a table.
POOL = T.StructType(
    [
        T.StructField("allocated", T.LongType()),
        T.StructField("utilization", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.LongType()),
    ]
)
HEADER = T.StructType([T.StructField(n, T.LongType()) for n in HEADER_FIELDS])
VALUE = T.StructType([T.StructField("heap_info", T.ArrayType(POOL))])
METADATA = T.StructType(
    [
        T.StructField("utctime", T.StringType()),
        T.StructField("ms", T.LongType()),
        T.StructField("localtime", T.StringType()),
    ]
)
MESSAGE = T.StructType(
    [T.StructField("header", HEADER), T.StructField("value", VALUE), T.StructField("metadata", METADATA)]
)

# Raw topic records as landed (or as delivered by a Kafka source after a cast).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

# Rejected records and readings, and readings won back from them.
_RECORD_ID = [f for f in TOPIC_RECORD if f.name in ("topic", "kafka_partition", "kafka_offset")]
QUARANTINE = T.StructType(
    [
        *_RECORD_ID,
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)
READING = T.StructType(
    [
        *_RECORD_ID,
        T.StructField("pos", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("v", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Stored tier: an append log of point versions; the greatest written_at wins.
TIER = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("agg_values", T.MapType(T.StringType(), T.LongType())),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Stored summaries of windows, written like a tier.
SUMMARY_TIER = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField(
            "summary",
            T.ArrayType(T.StructType([T.StructField("v", T.LongType()), T.StructField("n", T.LongType())])),
        ),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)

# Flat statistics columns shared by the tiers.
STATS_COLUMNS = ("key", "time", "min_value", "max_value", "avg_value")
