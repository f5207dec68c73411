"""Declared schemas of every table the jobs read or write.

Nothing is inferred: each read states its schema so that a malformed file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

# Raw captured feed: one row per captured frame.
FEED_FRAMES = T.StructType([
    T.StructField("frame_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

# Flat page-creation records, one row per delivery.
PAGE_CREATIONS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
])

# On-demand questions as asked.
LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("question", T.StringType()),
    T.StructField("parameter", T.StringType()),
])

# Feed messages that capture sessions received.
FEED_CAPTURES = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.LongType()),
    T.StructField("topic_offset", T.LongType()),
])

# Stored page-title state.
KNOWN_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("message_id", T.StringType()),
])

# Page titles with the date of the batch that wrote them and the number of
# batches that held the page.
KEPT_TITLES = T.StructType([
    *KNOWN_PAGES.fields,
    T.StructField("last_batch", T.DateType()),
    T.StructField("batches", T.LongType()),
])

# Stored report rows in their text form.
STORED_REPORTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("report", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("time_start", T.StringType()),
    T.StructField("time_end", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("statistics", T.StringType()),
])

# The eight fields an event must carry to be kept.
EVENT_FIELDS = ["message_id", "event_ts", "domain", "user_id", "user_name",
                "user_is_bot", "page_id", "page_title"]

# The clean, de-duplicated page event.
PAGE_EVENT_COLUMNS = ["message_id", "event_ts", "hour_start", "event_date", "day", "hour",
                      "domain", "user_id", "user_name", "user_is_bot", "page_id", "page_title"]

PAGE_EVENTS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("domain", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
])

# Decoded frame: a page-creation record that still knows its frame.
DECODED_FRAME_COLUMNS = ["frame_seq", "received_at", "message_id", "event_ts", "domain",
                         "user_id", "user_name", "user_is_bot", "page_id", "page_title"]

# Parts of the frame payload the decoder needs; other fields are ignored.
FRAME_ID_LIST = T.ArrayType(T.StructType([T.StructField("timestamp", T.LongType())]))

FRAME_PAYLOAD = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("domain", T.StringType()),
    ])),
    T.StructField("performer", T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("user_text", T.StringType()),
        T.StructField("user_is_bot", T.BooleanType()),
    ])),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

# Entries written by the hourly report job, one row per report entry.
REPORT_ENTRY_COLUMNS = ["report", "window_start", "window_end", "time_start", "time_end",
                        "rank", "domain", "user_id", "user_name", "value", "page_titles"]

REPORT_ENTRIES = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("time_start", T.StringType()),
    T.StructField("time_end", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("domain", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("page_titles", T.ArrayType(T.StringType())),
])
