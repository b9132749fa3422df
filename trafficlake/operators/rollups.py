"""Traffic summaries.

Two grains are stored in one summary table, told apart by ``par``:

* ``par = 1``: bytes per proxy, site key, UTC clock hour, login, client
  address and status (the user-hour grain);
* ``par = 2``: bytes per proxy, exact request time and full URL, labelled
  with the URL's site key (the site grain).

Both carry the full byte total, so readers must filter on ``par``.  Groups
use the site-key string itself, never a checksum of it, and the hour as an
integer, so the hash aggregation compares plain values.  Partial (map-side)
aggregation collapses hot keys such as the anonymous login before the
shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.functions import host_part, hour_index, site_key, utc_day

USER_HOUR, SITE = 1, 2

FACTS_PER_TASK = 200_000
"""Facts that one task summarises, about."""


def rollup_user_hour(traffic: DataFrame) -> DataFrame:
    """Bytes per proxy, site key, hour, login, address and status (``par`` 1).
    ``date`` is the earliest request time of the group."""
    keyed = traffic.select(
        "numproxy", "date", "login", "ipaddress", "httpstatus", "sizeinbytes",
        site_key(F.col("site")).alias("site"), hour_index(F.col("date")).alias("_hour"))
    return (keyed.groupBy("numproxy", "site", "_hour", "login", "ipaddress", "httpstatus")
            .agg(F.min("date").alias("date"), F.sum("sizeinbytes").alias("sizeinbytes"))
            .select("numproxy", "date", "site", "login", "ipaddress", "httpstatus",
                    "sizeinbytes", F.lit(USER_HOUR).alias("par")))


def rollup_site(traffic: DataFrame) -> DataFrame:
    """Bytes per proxy, exact request time and full URL (``par`` 2), with
    the URL's site key as ``site``; login and address are 0, status null.
    Two URLs with the same key and time give two rows."""
    grouped = (traffic.groupBy("numproxy", "date", "site")
               .agg(F.sum("sizeinbytes").alias("sizeinbytes")))
    return grouped.select(
        "numproxy", "date", site_key(F.col("site")).alias("site"),
        F.lit(0).cast("bigint").alias("login"), F.lit(0).cast("bigint").alias("ipaddress"),
        F.lit(None).cast("bigint").alias("httpstatus"), "sizeinbytes",
        F.lit(SITE).alias("par"))


def rollup_site_hour(traffic: DataFrame) -> DataFrame:
    """Bytes per proxy, site key and clock hour; ``date`` is the group's
    earliest request time."""
    keyed = traffic.select("numproxy", "date", "sizeinbytes",
                           site_key(F.col("site")).alias("site"),
                           hour_index(F.col("date")).alias("_hour"))
    return (keyed.groupBy("numproxy", "site", "_hour")
            .agg(F.min("date").alias("date"), F.sum("sizeinbytes").alias("sizeinbytes"))
            .select("numproxy", "date", "site", "sizeinbytes"))


def combine_rollups(user_hour: DataFrame, site: DataFrame) -> DataFrame:
    """Both grains in the stored summary layout, with the ``day`` partition."""
    cols = [c for c in schemas.columns(schemas.ROLLUP) if c != "day"]
    both = user_hour.select(*cols).unionByName(site.select(*cols))
    return both.withColumn("day", utc_day(F.col("date")))


def _tasks_of_days(facts: DataFrame) -> tuple[DataFrame, int]:
    """``_proxy, _day, _first, _tasks``: which tasks, from ``_first`` on, summarise
    the facts of a proxy's day, so that each has about FACTS_PER_TASK; and the
    number of all tasks."""
    sizes = facts.groupBy("numproxy", "_day").agg(F.count("*").alias("_n"))
    listed, before = [], 0
    for proxy, day, n in sizes.orderBy("numproxy", "_day").collect():  # one row per proxy and day
        first, last = before // FACTS_PER_TASK, (before + n - 1) // FACTS_PER_TASK
        listed.append((proxy, day, first, last - first + 1))
        before += n
    tasks = facts.sparkSession.createDataFrame(listed, "_proxy int, _day long, _first int, _tasks int")
    return tasks, before // FACTS_PER_TASK + 1


def rollups_of(traffic: DataFrame) -> DataFrame:
    """Both summary grains of a set of facts, ready to store.

    Equal to ``combine_rollups(rollup_user_hour(f), rollup_site(f))``, but the
    facts are shuffled once.  A task gets the facts of few days, so storing the rows
    needs no further shuffle, and their number bounds its memory.  The facts of a day
    with many are dealt by hour and site, so each group of either grain lies in
    one task."""
    hour = hour_index(F.col("date"))
    facts = traffic.select("numproxy", "date", "site", "sizeinbytes", "login", "ipaddress", "httpstatus",
                           F.floor(hour / 24).alias("_day"))
    tasks, number = _tasks_of_days(facts)
    same_day = facts["numproxy"].eqNullSafe(tasks["_proxy"]) & facts["_day"].eqNullSafe(tasks["_day"])
    # Sites with the same key have the same last two labels, which are found faster.
    labels = F.substring_index(host_part(F.col("site")), ".", -2)
    part = F.when(F.col("_tasks") > 1, F.pmod(F.xxhash64(hour, labels), "_tasks")).otherwise(0)
    dealt = facts.join(F.broadcast(tasks), same_day).select(
        *[c for c in facts.columns if c != "_day"], (F.col("_first") + part).cast("int").alias("_task"))

    def grain(par, time, name, login, ipaddress, httpstatus):
        return F.struct(F.lit(par).alias("par"), time.cast(schemas.DATE_TYPE).alias("_time"), name.alias("_name"),
                        login.alias("login"), ipaddress.alias("ipaddress"), httpstatus.alias("httpstatus"))
    # Both grains share their columns, so that a group takes little memory.
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    keyed = dealt.repartitionById(number, F.col("_task")).select("_task", "numproxy", "date", "sizeinbytes", F.inline(F.array(
        grain(USER_HOUR, hour, site_key(F.col("site")), F.col("login"), F.col("ipaddress"), F.col("httpstatus")),
        grain(SITE, F.col("date"), F.col("site"), zero, zero, none))))
    both = keyed.groupBy("_task", "numproxy", "par", "_time", "_name", "login", "ipaddress", "httpstatus").agg(
        F.min("date").alias("date"), F.sum("sizeinbytes").alias("sizeinbytes"))
    site = F.when(F.col("par") == SITE, site_key(F.col("_name"))).otherwise(F.col("_name"))
    out = both.select("date", "login", "ipaddress", "sizeinbytes", site.alias("site"), "httpstatus", "par", "numproxy")
    return out.withColumn("day", utc_day(F.col("date")))


def user_site_hour_from_logs(records: DataFrame) -> DataFrame:
    """User-hour bytes straight from parsed log records, grouped by names
    (no dictionaries and no store)."""
    keyed = records.select(
        "numproxy", "date", "login", "ipaddress", "httpstatus", "sizeinbytes",
        site_key(F.col("site")).alias("site"), hour_index(F.col("date")).alias("_hour"))
    return (keyed.groupBy("numproxy", "site", "_hour", "login", "ipaddress", "httpstatus")
            .agg(F.min("date").alias("date"), F.sum("sizeinbytes").alias("sizeinbytes"))
            .select("numproxy", "date", "site", "login", "ipaddress", "httpstatus", "sizeinbytes"))
