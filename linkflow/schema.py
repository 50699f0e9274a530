"""Fixed schemas of every table the package reads or writes.

Every field is nullable: position records come from an untyped JSON topic and
the stored tables keep whatever the decoder produced.
"""

from pyspark.sql import types as T

# The nine fields of one position record, in the order producers write them.
POSITION_FIELDS = ("name", "dn", "orig", "dest", "t", "link", "x", "s", "v")

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dn", T.IntegerType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)

# Columns as a topic source (Kafka or an archived topic log) delivers them.
MESSAGE_SCHEMA = T.StructType(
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

RAW_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
    + list(POSITION_SCHEMA.fields)
)

# The four speed measures every statistics table carries.
MEASURES = ("vcount", "vspeed", "min_speed", "max_speed")

STEP_STATS_SCHEMA = T.StructType(
    [
        T.StructField("t", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("vspeed", T.DoubleType()),
        T.StructField("min_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
    ]
)

WINDOW_STATS_SCHEMA = T.StructType(
    [T.StructField("window_start", T.LongType())] + list(STEP_STATS_SCHEMA.fields[1:])
)

STEP_LOG_SCHEMA = T.StructType(
    list(STEP_STATS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())]
)

WINDOW_LOG_SCHEMA = T.StructType(
    list(WINDOW_STATS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("min_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
        T.StructField("vehicle_records", T.LongType()),
    ]
)

ROAD_LINKS_SCHEMA = T.StructType(
    [
        T.StructField("link_id", T.StringType()),
        T.StructField("from_node", T.StringType()),
        T.StructField("to_node", T.StringType()),
        T.StructField("length_m", T.DoubleType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("jam_density", T.DoubleType()),
        T.StructField("signal_group", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "road_links": ROAD_LINKS_SCHEMA,
    "trajectories": POSITION_SCHEMA,
    "position_messages": MESSAGE_SCHEMA,
    "raw_positions": RAW_SCHEMA,
    "step_stats_log": STEP_LOG_SCHEMA,
    "window_stats_log": WINDOW_LOG_SCHEMA,
}
