"""Site keys: the grouping key of the traffic summaries.

The key is the text before the first ``/`` of the logged site.  When that
host part looks like a domain name it is shortened to its last two
dot-separated labels, so ``www.example.com:443`` and ``api.example.com:443``
both count under ``example.com:443``.  The rule keeps case and ports, and a
URL with a scheme gets the key ``http:`` or ``https:``, because the cut at
the first ``/`` comes first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_CUT_PATTERN = "(?s)[-.]{2}.*"
"""The host test only looks at the text before the first pair of adjacent
dots or hyphens."""

HOSTNAME_PATTERN = "(?s)^[a-zA-Z0-9]([a-zA-Z0-9.-]*[a-zA-Z0-9])?.[a-zA-Z]{2}"
"""A domain-like prefix: an ASCII letter or digit, optionally more letters,
digits, dots or hyphens ending in a letter or digit, then any one character,
then two ASCII letters.  Written without nested repetition so that hosts of
any length are matched in linear time without deep recursion."""


def host_part(site: Column) -> Column:
    """Text before the first ``/`` (all of it when there is none)."""
    return F.substring_index(site, "/", 1)


def looks_like_hostname(host: Column) -> Column:
    """True when ``host`` starts like a domain name (see HOSTNAME_PATTERN)."""
    return F.regexp_replace(host, HOST_CUT_PATTERN, "").rlike(HOSTNAME_PATTERN)


def site_key(site: Column) -> Column:
    """Site key of a logged URL or ``host:port``."""
    host = host_part(site)
    return F.when(looks_like_hostname(host), F.substring_index(host, ".", -2)).otherwise(host)


def site_hash(key: Column) -> Column:
    """CRC-32 (IEEE, as in zip) of the UTF-8 bytes, unsigned, as ``bigint``.
    Only for audits: summaries group on the key itself, never on its hash."""
    return F.crc32(key)
