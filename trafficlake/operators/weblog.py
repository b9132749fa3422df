"""Requests from lines in the common format of web servers.

A proxy whose logging was switched to that format fills the quarantine with
lines such as (made up)::

    10.0.0.1 - ann [02/Mar/2026:08:00:05 +0100] "GET http://a.test/x HTTP/1.1" 200 512 TCP_MISS:HIER_DIRECT
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.functions import escape_quotes, split_fields

FIELDS = 11
TIME_PATTERN = (r"^\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
                r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]\z")


def web_requests(lines: DataFrame) -> DataFrame:
    """Request records (as staged for a load) of the lines that have exactly the
    format above; all others are left out.  A line stored several times, equal in
    proxy, file, number and text, is one request."""
    lines = lines.select("numproxy", "file_name", "line_no", "value").distinct()
    # A generator keeps the filters below from splitting each line again.
    split = lines.select("numproxy", F.explode(F.array(split_fields(F.col("value")))).alias("f"))

    def field(i):
        return F.get("f", F.lit(i))

    time = F.concat(field(3), F.lit(" "), field(4))
    stamp = F.try_to_timestamp(F.when(time.rlike(TIME_PATTERN), F.substring(time, 2, 26)), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    size = F.when(field(9).rlike(r"^[0-9]+\z"), field(9).try_cast("bigint"))
    usable = ((F.size("f") == FIELDS) & stamp.isNotNull() & size.isNotNull() & field(5).rlike(r'^".') & field(7).rlike(r'."\z')
              & field(8).rlike(r"^[0-9]{3}\z") & field(10).rlike("^[^:]+:"))
    return split.where(usable).select(
        F.unix_seconds(stamp).cast(schemas.DATE_TYPE).alias("date"),
        escape_quotes(field(0)).alias("ipaddress"),
        F.concat_ws("/", F.substring_index(field(10), ":", 1), field(8)).alias("httpstatus"),
        size.alias("sizeinbytes"),
        escape_quotes(field(6)).alias("site"),
        escape_quotes(field(2)).alias("login"),
        escape_quotes(F.substring(field(5), 2, 1 << 30)).alias("method"),
        F.lit("-").alias("mime"), "numproxy")
