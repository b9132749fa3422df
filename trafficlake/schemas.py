"""Fixed schemas of the log record and of every stored table.

Nothing is inferred from data: readers apply these schemas and writers
produce exactly these columns, in this order.
"""

from pyspark.sql import types as T

DATE_TYPE = T.DecimalType(13, 3)
"""Request time: epoch seconds with a millisecond fraction."""

LINES = T.StructType([
    T.StructField("numproxy", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
"""Raw log lines, one row per line of a log file."""

RECORD_COLUMNS = ["date", "ipaddress", "httpstatus", "sizeinbytes", "method",
                  "site", "login", "mime"]

PARSED = T.StructType([
    T.StructField("numproxy", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("date", DATE_TYPE),
    T.StructField("ipaddress", T.StringType()),
    T.StructField("httpstatus", T.StringType()),
    T.StructField("sizeinbytes", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("login", T.StringType()),
    T.StructField("mime", T.StringType()),
])
"""Accepted log lines as typed request records."""

REJECTS = T.StructType([
    T.StructField("numproxy", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
"""Unusable log lines with the reason they were not loaded."""

QUARANTINE = T.StructType([
    *REJECTS.fields,
    T.StructField("file_key", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("loaded", T.LongType()),
    T.StructField("day", T.DateType()),
])
"""Rejected lines as stored, with the start of the load (epoch seconds) and the
log file's day.  Lines of a live file have no number; the file's key and the
line's byte offset tell them apart (null for numbered lines)."""

STAGING = T.StructType([
    T.StructField("date", DATE_TYPE),
    T.StructField("ipaddress", T.StringType()),
    T.StructField("httpstatus", T.StringType()),
    T.StructField("sizeinbytes", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("login", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("mime", T.StringType()),
    T.StructField("numproxy", T.IntegerType()),
])
"""A frozen batch of new records, before dictionary encoding."""

DICTIONARY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
"""Login, client-address and status dictionaries."""

TRAFFIC = T.StructType([
    T.StructField("date", DATE_TYPE),
    T.StructField("ipaddress", T.LongType()),
    T.StructField("login", T.LongType()),
    T.StructField("httpstatus", T.LongType()),
    T.StructField("sizeinbytes", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("mime", T.StringType()),
    T.StructField("numproxy", T.IntegerType()),
    T.StructField("day", T.DateType()),
])
"""Dictionary-encoded request facts, partitioned by numproxy and day."""

ROLLUP = T.StructType([
    T.StructField("date", DATE_TYPE),
    T.StructField("login", T.LongType()),
    T.StructField("ipaddress", T.LongType()),
    T.StructField("sizeinbytes", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("httpstatus", T.LongType()),
    T.StructField("par", T.IntegerType()),
    T.StructField("numproxy", T.IntegerType()),
    T.StructField("day", T.DateType()),
])
"""Traffic summaries; par 1 is the user-hour grain, par 2 the site grain."""

RUN_LOG = T.StructType([
    T.StructField("datestart", T.LongType()),
    T.StructField("dateend", T.LongType()),
    T.StructField("message", T.StringType()),
])
"""One row per load: start, end and a sentence with its counts."""

CURSORS = T.StructType([
    T.StructField("numproxy", T.IntegerType()),
    T.StructField("watermark", DATE_TYPE),
])
"""Each proxy's newest fact, kept so that loads need not search all facts."""

CORRECTIONS = T.StructType([
    T.StructField("numproxy", T.IntegerType()),
    T.StructField("since", DATE_TYPE),
])
"""Proxies whose facts changed from a date on, until their summaries follow."""

GIVEN_IDS = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("id", T.LongType()),
])
"""Per dictionary, ids up to which none may be given again: the largest one
before entries were removed."""

REWRITES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("merge", T.BooleanType()),
])
"""The table that is being rewritten, the folder of its new rows, and whether they
are merged into few files."""

STORE_TABLES = {
    "traffic": TRAFFIC,
    "quick_rollup": ROLLUP,
    "dim_login": DICTIONARY,
    "dim_ipaddress": DICTIONARY,
    "dim_httpstatus": DICTIONARY,
    "run_log": RUN_LOG,
    "staging": STAGING,
    "cursors": CURSORS,
    "corrections": CORRECTIONS,
    "given_ids": GIVEN_IDS,
    "rewrites": REWRITES,
    "rejects": QUARANTINE,
}

PARTITIONING = {
    "traffic": ["numproxy", "day"],
    "quick_rollup": ["numproxy", "day"],
    "staging": ["numproxy"],
    "rejects": ["numproxy"],
}
"""Partition columns of the stored tables; the others are flat."""

DICTIONARY_OF = {
    "login": "dim_login",
    "ipaddress": "dim_ipaddress",
    "httpstatus": "dim_httpstatus",
}
"""The fact column that each dictionary encodes."""


def columns(schema):
    return [f.name for f in schema.fields]
