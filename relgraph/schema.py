"""Column names and schemas shared by the whole package."""

from pyspark.sql import types as T

# Header of a converted crawl CSV file, in column order.
CSV_HEADER = "video ID,uploader,age,category,length,views,rate,ratings,comments,related IDs"

# Names of the ten crawl fields as stored on a vertex, in crawl order.
CRAWL_FIELDS = [
    "video_id", "uploader", "age", "category", "length",
    "views", "rate", "ratings", "comments", "related_ids",
]

# The fields that hold whole numbers, and the one that holds a decimal rating.
INTEGER_FIELDS = ["age", "length", "views", "ratings", "comments"]
FLOAT_FIELDS = ["rate"]
NUMERIC_FIELDS = ["age", "length", "views", "rate", "ratings", "comments"]

# Text fields that stay text on a vertex.
TEXT_FIELDS = ["video_id", "uploader", "category", "related_ids"]

# The columns that a load replaces on a vertex (all crawl fields but the key).
VERTEX_PROPERTIES = CRAWL_FIELDS[1:]

VERTEX_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType(), False),
    T.StructField("uploader", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("ratings", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("related_ids", T.StringType()),
])

STORED_VERTEX_SCHEMA = T.StructType(
    VERTEX_SCHEMA.fields + [T.StructField("page_rank", T.DoubleType())]
)

EDGE_SCHEMA = T.StructType([
    T.StructField("src", T.StringType(), False),
    T.StructField("dst", T.StringType(), False),
])

CRAWL_LINE_SCHEMA = T.StructType([
    T.StructField("file_seq", T.IntegerType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("line", T.StringType(), False),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_seq", T.IntegerType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

CRAWL_FILE_SCHEMA = T.StructType([
    T.StructField("file_seq", T.IntegerType(), False),
    T.StructField("depth", T.IntegerType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("crawl", T.StringType(), False),
    T.StructField("format", T.StringType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType()),
])

DEGREE_COLUMNS = ["outgoing_degree", "incoming_degree", "total_degree"]
