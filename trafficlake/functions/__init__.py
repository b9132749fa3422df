"""Column expressions.  Each takes and returns a ``Column`` and compiles to
built-in Spark expressions, so it stays inside whole-stage code generation."""

from trafficlake.functions.text import escape_quotes, split_fields, strip_final_cr
from trafficlake.functions.sites import host_part, looks_like_hostname, site_hash, site_key
from trafficlake.functions.timeparts import (
    day_floor, epoch_seconds, hour_bucket, hour_index, hour_of_day, utc_day,
)

__all__ = [
    "escape_quotes", "split_fields", "strip_final_cr",
    "host_part", "looks_like_hostname", "site_hash", "site_key",
    "day_floor", "epoch_seconds", "hour_bucket", "hour_index", "hour_of_day", "utc_day",
    
]
