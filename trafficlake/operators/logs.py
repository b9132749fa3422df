"""From raw log lines to typed request records.

All the checks of a line happen in one projection (``classify_lines``), so a
batch of log text is parsed once however many of the outputs (records,
rejects, counts) a job needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.functions import escape_quotes, split_fields, strip_final_cr

MIN_FIELDS = 10
"""A usable line has at least ten fields; later ones are ignored."""

DATE_PATTERN = r"^[0-9]{1,10}(\.[0-9]{1,3})?\z"
"""Field 1: epoch seconds, 1-10 digits, optionally a dot and 1-3 digits."""

SIZE_PATTERN = r"^-?[0-9]+\z"
"""Field 5: an optional minus sign and digits (must also fit a bigint)."""

BLANK, REJECTED, ACCEPTED = "blank", "rejected", "accepted"
TOO_FEW_FIELDS, BAD_DATE, BAD_SIZE = "too_few_fields", "bad_date", "bad_size"
NO_PROXY = "no_proxy"

FIELD_POSITIONS = {
    "date": 0, "ipaddress": 2, "httpstatus": 3, "sizeinbytes": 4,
    "method": 5, "site": 6, "login": 7, "mime": 9,
}
"""0-based positions of the stored fields; field 1 (elapsed) and field 8
(hierarchy/peer) are dropped."""

LINE_KEYS = ["numproxy", "file_name", "line_no"]
LIVE_KEYS = ["file_key", "offset"]
"""What tells the lines of live files apart; other lines lack these columns."""


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Remove one final CR from each line and drop the lines then empty.
    Lines of only blanks are kept; they are rejected later."""
    return (lines.withColumn("value", strip_final_cr(F.col("value")))
            .where(F.col("value") != ""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its fate and, when accepted, its typed fields.

    Output columns: the line keys, ``value`` (final CR removed, quotes as
    logged), ``status`` (``blank``, ``rejected`` or ``accepted``),
    ``reason`` (set for rejected lines) and the eight record columns (set
    for accepted lines).  Quotes in fields are stored as ``&quot``.
    """
    keys = [c for c in LINE_KEYS + LIVE_KEYS if c in lines.columns]
    stripped = lines.select(*keys, F.coalesce(strip_final_cr(F.col("value")), F.lit("")).alias("value"))
    # The split is produced by a one-row generator: filters on the result
    # (accepted, rejected) cannot be pushed below a generator, so the regular
    # expression runs once per line instead of once per reference.
    split = stripped.select(*keys, "value",
                            F.explode(F.array(split_fields(escape_quotes(F.col("value"))))).alias("_fields"))

    def field(name):
        return F.get(F.col("_fields"), FIELD_POSITIONS[name])

    size_text = field("sizeinbytes")
    size = F.when(size_text.rlike(SIZE_PATTERN), size_text.try_cast("bigint"))
    date_text = field("date")
    # Every stored table is kept by proxy, so a line without one cannot be loaded.
    lost = F.col("numproxy").isNull() if "numproxy" in keys else F.lit(False)
    reason = (F.when(F.col("value") == "", F.lit(None).cast("string"))
              .when(lost, F.lit(NO_PROXY))
              .when(F.size("_fields") < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
              .when(~date_text.rlike(DATE_PATTERN), F.lit(BAD_DATE))
              .when(size.isNull(), F.lit(BAD_SIZE)))
    typed = split.select(
        *keys, "value", reason.alias("reason"),
        date_text.try_cast(schemas.DATE_TYPE).alias("date"),
        field("ipaddress").alias("ipaddress"),
        field("httpstatus").alias("httpstatus"),
        size.alias("sizeinbytes"),
        field("method").alias("method"),
        field("site").alias("site"),
        field("login").alias("login"),
        field("mime").alias("mime"),
    )
    status = (F.when(F.col("value") == "", F.lit(BLANK))
              .when(F.col("reason").isNotNull(), F.lit(REJECTED))
              .otherwise(F.lit(ACCEPTED)))
    return typed.withColumn("status", status)


def accepted_records(classified: DataFrame) -> DataFrame:
    """The accepted lines of ``classify_lines`` as typed records."""
    cols = [c for c in schemas.columns(schemas.PARSED) if c in classified.columns]
    return classified.where(F.col("status") == ACCEPTED).select(*cols)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines of ``classify_lines`` with their reason."""
    cols = [c for c in schemas.columns(schemas.QUARANTINE) if c in classified.columns]
    return classified.where(F.col("status") == REJECTED).select(*cols)


def quarantine_rows(rejects: DataFrame, loaded: int | None = None) -> DataFrame:
    """Rejected lines with all columns of the stored quarantine.  A log file's
    day is the ``yyyymmdd`` at the end of its name, or the day of the load."""
    load_day = F.date_from_unix_date(F.floor(F.lit(loaded) / 86400).cast("int"))
    file_day = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{8})(\.gz)?\z", 1), "yyyyMMdd")
    rejects = rejects.withColumns({"loaded": F.lit(loaded).cast("long"), "day": F.coalesce(file_day, load_day)})
    missing = [f for f in schemas.QUARANTINE.fields if f.name not in rejects.columns]
    return rejects.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed request records of the usable lines (see ``classify_lines``)."""
    return accepted_records(classify_lines(lines))


def split_rejects(lines: DataFrame) -> DataFrame:
    """Unusable, non-empty lines with the first failed check as ``reason``:
    ``no_proxy``, ``too_few_fields``, ``bad_date`` or ``bad_size``."""
    return rejected_lines(classify_lines(lines))


def split_fields_of_lines(lines: DataFrame) -> DataFrame:
    """Each line's fields (quotes not escaped) and their number."""
    fields = split_fields(F.col("value"))
    return lines.select(*LINE_KEYS, fields.alias("fields"), F.size(fields).alias("n_fields"))


def escape_quotes_of_lines(lines: DataFrame) -> DataFrame:
    """Each line with quotes replaced by ``&quot``, as the loader stores it."""
    return lines.select(*LINE_KEYS, escape_quotes(F.col("value")).alias("value"))
