"""Reports over the stored facts, summaries, dictionaries and run log.

Reports that show names aggregate the facts by dictionary id first and only
then look the ids up, so the join touches one row per group instead of one
per request; ids that share a name are merged by a second, small
aggregation.  Dictionaries join by broadcast when their size allows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.functions import (
    NEVER_ENDED, day_floor, hour_bucket, hour_of_day, host_part, looks_like_hostname,
    parse_run_message, site_hash, site_key, utc_day,
)
from trafficlake.operators.dimensions import decode
from trafficlake.operators.joins import broadcast_if_small

TOP_N = 10
LARGEST_N = 100

ANONYMOUS_LOGIN = "-"
"""The login the proxy writes when a request carries no user."""

DENIED_PREFIX = "TCP_DENIED/"
"""Status tokens of refused requests start with this text (exact case)."""

HIT_MARKER = "HIT"
"""A status whose cache-result part (before the first ``/``) contains this
text, in any case, was served from the cache (TCP_HIT, TCP_MEM_HIT, ...)."""


def _day(df: DataFrame) -> F.Column:
    return utc_day(F.col("date")).alias("day")


def _ids_where(dim: DataFrame, condition: F.Column) -> DataFrame:
    """Ids of dictionary entries whose name satisfies ``condition``."""
    return broadcast_if_small(dim.where(condition).select("id").distinct())


# --- plain aggregates of the facts -------------------------------------

def method_summary(traffic: DataFrame) -> DataFrame:
    """Requests and bytes per proxy and HTTP method, as logged."""
    return traffic.groupBy("numproxy", "method").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes"))


def mime_summary(traffic: DataFrame) -> DataFrame:
    """Requests and bytes per proxy and content type, as logged."""
    return traffic.groupBy("numproxy", "mime").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes"))


def hourly_load_profile(traffic: DataFrame) -> DataFrame:
    """Requests, bytes and active days per proxy and UTC hour of day."""
    keyed = traffic.select("numproxy", "sizeinbytes", hour_of_day(F.col("date")).alias("hour"), _day(traffic))
    return keyed.groupBy("numproxy", "hour").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes"),
        F.count_distinct("day").alias("days"))


def proxy_day_summary(traffic: DataFrame) -> DataFrame:
    """Daily requests, bytes, users, client addresses and site keys per proxy."""
    keyed = traffic.select("numproxy", "sizeinbytes", "login", "ipaddress",
                           site_key(F.col("site")).alias("site"), _day(traffic))
    return keyed.groupBy("numproxy", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes"),
        F.count_distinct("login").alias("logins"), F.count_distinct("ipaddress").alias("addresses"),
        F.count_distinct("site").alias("sites"))


def site_first_seen(traffic: DataFrame) -> DataFrame:
    """First and last request, active days, proxies and requests per site key."""
    keyed = traffic.select("numproxy", "date", site_key(F.col("site")).alias("site"), _day(traffic))
    return keyed.groupBy("site").agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"),
        F.count_distinct("day").alias("days_active"), F.count_distinct("numproxy").alias("proxies"),
        F.count(F.lit(1)).alias("requests"))


def largest_transfers(traffic: DataFrame, n: int = LARGEST_N) -> DataFrame:
    """Every fact at least as large as the n-th largest transfer (ties kept).

    Each task keeps only its n largest sizes; the threshold is one number,
    and the final filter on it is pushed down to the scan."""
    top = traffic.select("sizeinbytes").where(F.col("sizeinbytes").isNotNull()) \
        .orderBy(F.col("sizeinbytes").desc()).limit(n)
    threshold = top.agg(F.min("sizeinbytes").alias("v")).first()["v"]
    if threshold is None:
        return traffic.limit(0)
    return traffic.where(F.col("sizeinbytes") >= F.lit(threshold))


def approx_distinct_users_per_site(traffic: DataFrame, log_registers: int = 14) -> DataFrame:
    """Sketched number of distinct logins per site key, with exact request
    counts.  A sketch of few users lists them, so it is small and all but
    exact; ``2 ** log_registers`` registers keep large ones well within 5%."""
    keyed = traffic.select("login", site_key(F.col("site")).alias("site"))
    return keyed.groupBy("site").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("login", log_registers)).cast("double").alias("distinct_logins"),
        F.count(F.lit(1)).alias("requests"))


def approx_size_quantiles(traffic: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of transfer size per
    site key (rank error at most 1/accuracy of the key's rows)."""
    keyed = traffic.select("sizeinbytes", site_key(F.col("site")).alias("site"))
    q = F.percentile_approx("sizeinbytes", [0.5, 0.95, 0.99], accuracy)
    return (keyed.groupBy("site").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("site", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


# --- reports by name -----------------------------------------------------

def status_summary(traffic: DataFrame, dim_httpstatus: DataFrame) -> DataFrame:
    """Requests and bytes per proxy and status token (ids sharing a name
    are one group, an unknown or null id is the null group)."""
    by_id = traffic.groupBy("numproxy", "httpstatus").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes"))
    named = decode(by_id, {"httpstatus": dim_httpstatus})
    return named.groupBy("numproxy", "httpstatus").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("sizeinbytes").cast("bigint").alias("sizeinbytes"))


def user_daily_bytes(traffic: DataFrame, dim_login: DataFrame) -> DataFrame:
    """Requests and bytes per proxy, UTC day and login name."""
    by_id = traffic.groupBy("numproxy", _day(traffic), "login").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes"))
    named = decode(by_id, {"login": dim_login})
    return named.groupBy("numproxy", "day", "login").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("sizeinbytes").cast("bigint").alias("sizeinbytes"))


def login_ip_pairs(traffic: DataFrame, dim_login: DataFrame, dim_ipaddress: DataFrame) -> DataFrame:
    """Which login worked from which client address: requests, first and
    last request time and the number of proxies, over all proxies."""
    by_id = traffic.groupBy("login", "ipaddress", "numproxy").agg(
        F.count(F.lit(1)).alias("requests"), F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"))
    named = decode(by_id, {"login": dim_login, "ipaddress": dim_ipaddress})
    return named.groupBy("login", "ipaddress").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.count_distinct("numproxy").alias("proxies"))


def anonymous_traffic(traffic: DataFrame, dim_login: DataFrame, dim_ipaddress: DataFrame) -> DataFrame:
    """Requests and bytes without an authenticated user (login ``-``) per
    proxy, UTC day and client address."""
    anonymous = _ids_where(dim_login, F.col("name") == F.lit(ANONYMOUS_LOGIN))
    rows = traffic.join(anonymous, traffic["login"] == anonymous["id"], "left_semi")
    by_id = rows.groupBy("numproxy", _day(rows), "ipaddress").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes"))
    named = decode(by_id, {"ipaddress": dim_ipaddress})
    return named.groupBy("numproxy", "day", "ipaddress").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("sizeinbytes").cast("bigint").alias("sizeinbytes"))


def cache_hit_ratio(traffic: DataFrame, dim_httpstatus: DataFrame) -> DataFrame:
    """Share of requests and bytes served from the cache per proxy and day."""
    result_part = F.substring_index(F.col("name"), "/", 1)
    hit_ids = _ids_where(dim_httpstatus, F.upper(result_part).contains(HIT_MARKER)) \
        .withColumn("_hit", F.lit(True))
    flagged = traffic.join(hit_ids, traffic["httpstatus"] == hit_ids["id"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    agg = flagged.groupBy("numproxy", _day(flagged)).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(hit).alias("hits"),
        F.sum("sizeinbytes").alias("sizeinbytes"),
        F.coalesce(F.sum(F.when(hit, F.col("sizeinbytes"))), F.lit(0).cast("bigint")).alias("hit_bytes"))
    return agg.select(
        "numproxy", "day", "requests", "hits", "sizeinbytes", "hit_bytes",
        (F.col("hits") / F.col("requests")).cast("double").alias("hit_ratio"),
        F.when(F.col("sizeinbytes") != 0, F.col("hit_bytes") / F.col("sizeinbytes"))
        .cast("double").alias("byte_hit_ratio"))


def denied_requests(traffic: DataFrame, dim_httpstatus: DataFrame, dim_login: DataFrame) -> DataFrame:
    """Refused requests per proxy, UTC day, login name and site key."""
    denied = _ids_where(dim_httpstatus, F.col("name").startswith(DENIED_PREFIX))
    rows = traffic.join(denied, traffic["httpstatus"] == denied["id"], "left_semi")
    by_id = rows.groupBy("numproxy", _day(rows), "login", site_key(F.col("site")).alias("site")) \
        .agg(F.count(F.lit(1)).alias("denied"))
    named = decode(by_id, {"login": dim_login})
    return named.groupBy("numproxy", "day", "login", "site").agg(
        F.sum("denied").cast("bigint").alias("denied"))


def _top(ranked_input: DataFrame, key: str, n: int) -> DataFrame:
    """The n keys with the largest byte sums per proxy and day, ties broken
    by key.  The rank filter lets Spark keep only n rows per group in each
    task before the shuffle."""
    w = Window.partitionBy("numproxy", "day").orderBy(F.col("sizeinbytes").desc(), F.col(key).asc())
    return (ranked_input.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("numproxy", "day", F.col("rank").cast("int"), key, "sizeinbytes", "requests"))


def top_sites_daily(traffic: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n site keys with most bytes per proxy and UTC day."""
    per_site = traffic.groupBy("numproxy", _day(traffic), site_key(F.col("site")).alias("site")).agg(
        F.sum("sizeinbytes").alias("sizeinbytes"), F.count(F.lit(1)).alias("requests"))
    return _top(per_site, "site", n)


def top_users_daily(traffic: DataFrame, dim_login: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n login names with most bytes per proxy and UTC day; facts with a
    null or unknown login id are left out."""
    by_id = traffic.where(F.col("login").isNotNull()).groupBy("numproxy", _day(traffic), "login").agg(
        F.sum("sizeinbytes").alias("sizeinbytes"), F.count(F.lit(1)).alias("requests"))
    named = decode(by_id, {"login": dim_login}).where(F.col("login").isNotNull())
    per_login = named.groupBy("numproxy", "day", "login").agg(
        F.sum("sizeinbytes").cast("bigint").alias("sizeinbytes"),
        F.sum("requests").cast("bigint").alias("requests"))
    return _top(per_login, "login", n)


# --- summaries read back --------------------------------------------------

def login_daily_from_rollup(rollup: DataFrame) -> DataFrame:
    """Daily bytes and stored rows per proxy and login id, from the
    user-hour summaries (``par`` 1) as stored."""
    rows = rollup.where(F.col("par") == 1)
    return rows.groupBy("numproxy", _day(rows), "login").agg(
        F.sum("sizeinbytes").alias("sizeinbytes"), F.count(F.lit(1)).alias("entries"))


def login_site_daily_from_rollup(rollup: DataFrame) -> DataFrame:
    """Daily bytes and stored rows per proxy, login id and site key, from
    the user-hour summaries (``par`` 1) as stored: which sites each user
    used on a day, without touching the facts."""
    rows = rollup.where(F.col("par") == 1)
    return rows.groupBy("numproxy", _day(rows), "login", "site").agg(
        F.sum("sizeinbytes").alias("sizeinbytes"), F.count(F.lit(1)).alias("entries"))


def site_daily_from_rollup(rollup: DataFrame) -> DataFrame:
    """Daily bytes and stored rows per proxy and site key, from the site
    summaries (``par`` 2) as stored."""
    rows = rollup.where(F.col("par") == 2)
    return rows.groupBy("numproxy", _day(rows), "site").agg(
        F.sum("sizeinbytes").alias("sizeinbytes"), F.count(F.lit(1)).alias("entries"))


def rollup_reconcile(traffic: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per proxy and UTC day: bytes in the facts and in each summary grain,
    and whether the three agree."""
    zero = F.lit(0).cast("bigint")
    facts = traffic.select("numproxy", _day(traffic), F.col("sizeinbytes").alias("traffic_bytes"),
                           zero.alias("par1_bytes"), zero.alias("par2_bytes"))
    sums = rollup.select(
        "numproxy", _day(rollup), zero.alias("traffic_bytes"),
        F.when(F.col("par") == 1, F.col("sizeinbytes")).otherwise(zero).alias("par1_bytes"),
        F.when(F.col("par") == 2, F.col("sizeinbytes")).otherwise(zero).alias("par2_bytes"))
    both = facts.unionByName(sums).groupBy("numproxy", "day").agg(
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c)
          for c in ("traffic_bytes", "par1_bytes", "par2_bytes")])
    return both.withColumn(
        "consistent",
        (F.col("traffic_bytes") == F.col("par1_bytes")) & (F.col("par1_bytes") == F.col("par2_bytes")))


def run_history(run_log: DataFrame) -> DataFrame:
    """One row per load from the run log: rows sharing start and message
    are one run (an unfinished row and its finished twin)."""
    read, added = parse_run_message(F.col("message"))
    ended = F.when(F.col("dateend") != F.lit(NEVER_ENDED), F.col("dateend"))
    runs = run_log.groupBy("datestart", "message").agg(
        F.max(ended).alias("dateend"), F.count(F.lit(1)).alias("rows"))
    return runs.select(
        "datestart", "message", "dateend", (F.col("dateend") - F.col("datestart")).alias("seconds"),
        read.alias("entries_read"), added.alias("entries_added"), "rows")


def reject_report(rejects: DataFrame) -> DataFrame:
    """Rejected lines per proxy, file and reason, with their line range."""
    return rejects.groupBy("numproxy", "file_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"))


# --- audits of the key functions -------------------------------------------

def site_keys(traffic: DataFrame) -> DataFrame:
    """Each distinct logged site with its site key."""
    sites = traffic.select("site").distinct()
    return sites.select("site", site_key(F.col("site")).alias("site_key"))


def hostname_test(traffic: DataFrame) -> DataFrame:
    """Each distinct host part with the outcome of the host-name test."""
    hosts = traffic.select(host_part(F.col("site")).alias("host")).distinct()
    return hosts.select("host", looks_like_hostname(F.col("host")).alias("is_hostname"))


def hour_buckets(traffic: DataFrame) -> DataFrame:
    """Each distinct request time with its UTC clock-hour label."""
    return traffic.select("date").distinct().select("date", hour_bucket(F.col("date")).alias("hour_bucket"))


def day_floors(traffic: DataFrame) -> DataFrame:
    """Each distinct request time with the epoch second of its UTC midnight."""
    return traffic.select("date").distinct().select("date", day_floor(F.col("date")).alias("day_start"))


def site_hashes(traffic: DataFrame) -> DataFrame:
    """Each distinct site key with its CRC-32."""
    keys = traffic.select(site_key(F.col("site")).alias("site_key")).distinct()
    return keys.select("site_key", site_hash(F.col("site_key")).alias("crc32"))


def crc_collision_audit(traffic: DataFrame) -> DataFrame:
    """Checksums shared by two or more distinct site keys: the keys that a
    checksum-based grouping would merge.  The lists are tiny, since few
    distinct keys share a checksum."""
    return (site_hashes(traffic).groupBy("crc32").agg(
        F.array_sort(F.collect_list("site_key")).alias("keys"),
        F.count(F.lit(1)).cast("int").alias("n")).where("n > 1"))


def rejects_trend(rejects: DataFrame) -> DataFrame:
    """Rejected lines per proxy, day of the log file and reason.  A line that
    repeated loads stored again counts once.  Lines of live files have no number
    and are told apart by their place in the file."""
    place = [name for name in ("file_name", "line_no", "file_key", "offset") if name in rejects.columns]
    lines = rejects.select("numproxy", "day", "reason", *place).distinct()
    return lines.groupBy("numproxy", "day", "reason").agg(F.count(F.lit(1)).alias("rejected"))


SESSION_GAP = 1800
"""Seconds without a request after which the next one starts a session."""


def user_sessions(traffic: DataFrame, dim_login: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Browsing sessions per user over all proxies and client addresses.

    Requests are first joined into sessions within each day, which splits busy
    users over tasks; then a user's neighbouring sessions are joined."""
    names = dim_login.where("name != '-'").select(F.col("id").alias("login"), F.col("name"))
    requests = (traffic.join(broadcast_if_small(names), "login")
                .groupBy("name", "date").agg(F.count(F.lit(1)).alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes"))
                .withColumn("day", _day_of_date()))
    first = requests.select("name", "day", F.col("date").alias("session_start"), F.col("date").alias("session_end"),
                            "requests", "sizeinbytes")
    found = _join_sessions(_join_sessions(first, ["name", "day"], gap), ["name"], gap)
    return found.select(
        F.col("name").alias("login"), "session_start", "session_end",
        (F.col("session_end") - F.col("session_start")).cast("decimal(13,3)").alias("seconds"),
        "requests", "sizeinbytes")


def _day_of_date() -> F.Column:
    return F.floor(F.col("date") / 86400)


def _join_sessions(parts: DataFrame, keys: list, gap: int) -> DataFrame:
    """Sessions of the same ``keys`` at most ``gap`` seconds apart as one."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    apart = F.col("session_start") - F.lag("session_end").over(order) > gap
    numbered = parts.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("sizeinbytes").alias("sizeinbytes")).drop("_session")


HOST_PATTERNS = [r"^[hH][tT][tT][pP][sS]?://", r"/(?s:.)*", r":[0-9]+\z"]
"""What is cut from a logged site to get its host: scheme, path and port."""


def regular_contacts(traffic: DataFrame, dim_ipaddress: DataFrame) -> DataFrame:
    """How regularly each client address contacts each host, over all proxies:
    programs that call home do so at even intervals.

    ``gaps`` counts the intervals between different request times, at least two;
    ``usual_gap`` is their lower median and ``regular_gaps`` the number within a
    tenth of it.  Intervals are found day by day and then counted by length, so
    a busy pair is spread over tasks until few distinct lengths are left."""
    host = F.col("site")
    for pattern in HOST_PATTERNS:
        host = F.regexp_replace(host, pattern, "")
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    names = dim_ipaddress.select(F.col("id").alias("ipaddress"), "name")
    times = (traffic.select("ipaddress", "site", "date").join(broadcast_if_small(names), "ipaddress")
             .select("name", host.alias("host"), "date").distinct().withColumn("day", _day_of_date()))
    pair = ["name", "host"]

    within = F.lag("date").over(Window.partitionBy(*pair, "day").orderBy("date"))
    ends = times.groupBy(*pair, "day").agg(F.min("date").alias("date"), F.max("date").alias("last"))
    between = F.lag("last").over(Window.partitionBy(*pair).orderBy("day"))
    gap = F.col("date") - F.col("before")
    gaps = (times.withColumn("before", within).select(*pair, gap.alias("gap"))
            .unionByName(ends.withColumn("before", between).select(*pair, gap.alias("gap"))).where("gap is not null"))

    counted = gaps.groupBy(*pair, "gap").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*pair)
    counted = counted.withColumn("gaps", F.sum("n").over(whole)).withColumn("reached", F.sum("n").over(whole.orderBy("gap")))
    usual = F.min(F.when(F.col("reached") * 2 >= F.col("gaps"), F.col("gap"))).over(whole)
    near = F.abs(F.col("gap") - F.col("usual_gap")) * 10 <= F.col("usual_gap")
    return (counted.where("gaps >= 2").withColumn("usual_gap", usual)
            .groupBy(F.col("name").alias("ipaddress"), "host", "gaps", F.col("usual_gap").cast("decimal(13,3)").alias("usual_gap"))
            .agg(F.coalesce(F.sum(F.when(near, F.col("n"))), F.lit(0)).alias("regular_gaps")))


DAILY_QUOTA = 100_000_000
"""Bytes per user and UTC day."""


def quota_overruns(traffic: DataFrame, dim_login: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """Users who had more than ``quota`` bytes on a UTC day over all proxies: the
    time from which access should have been blocked, the day's bytes, and the
    requests and bytes after that time.  Traffic without a user is left out."""
    names = dim_login.where("name != '-'").select(F.col("id").alias("login"), "name")
    times = (traffic.join(broadcast_if_small(names), "login").groupBy("name", "date")
             .agg(F.count("*").alias("requests"), F.sum("sizeinbytes").alias("bytes"))
             .withColumn("day", utc_day(F.col("date"))))
    used = F.sum("bytes").over(Window.partitionBy("name", "day").orderBy("date"))
    over = F.col("used") > quota
    found = times.withColumn("used", used).groupBy("name", "day").agg(
        F.min(F.when(over, F.col("date"))).alias("blocked_from"), F.sum("bytes").alias("sizeinbytes"),
        F.min_by(F.struct("requests", "bytes"), F.when(over, F.col("date"))).alias("first"),
        F.sum(F.when(over, F.col("requests"))).alias("requests"), F.sum(F.when(over, F.col("bytes"))).alias("bytes"))
    return found.where("blocked_from is not null").select(
        F.col("name").alias("login"), "day", "blocked_from", "sizeinbytes",
        (F.col("requests") - F.col("first.requests")).alias("late_requests"),
        (F.col("bytes") - F.col("first.bytes")).alias("late_bytes"))
