"""Corrections of a store's history.

A normal load only adds what is newer than the store.  The jobs here mend what
such loads cannot: requests that arrived too late, days that were loaded in part
or twice, summaries that faulty runs stored twice, and facts that are no longer
needed.

Summaries follow from facts, so a job that changes facts first notes per proxy
from which date on they change (the table ``corrections``), and clears the note
when the summaries are right again.  A job that stopped in between is completed
by the next one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.functions import utc_day
from trafficlake.operators import dimensions, incremental, logs, rotation, weblog
from trafficlake.operators.joins import broadcast_if_rows, broadcast_if_small
from trafficlake.operators.rollups import rollups_of
from trafficlake.plans import loader
from trafficlake.sources.store import Store
from trafficlake.sources.workspace import write_once


def finish_corrections(store: Store) -> None:
    """Complete what a stopped job left: files half replaced, and summaries
    behind their facts."""
    store.finish_rewrite()
    noted = store.read("corrections").groupBy("numproxy").agg(F.min("since").alias("since"))
    since = incremental.collect_cursor(noted, "since")
    if since:
        loader.refresh_rollups(store, proxies=since, since=since)
        store.overwrite("corrections", store.spark.createDataFrame([], schemas.CORRECTIONS))


def _change_facts(store: Store, rows: DataFrame, write) -> None:
    """Write ``rows`` with ``write`` and correct the summaries of their proxies
    from the first day they change."""
    first = rows.groupBy("numproxy").agg(F.min("date").alias("since")).collect()  # one row per proxy
    if not first:
        return
    store.overwrite("corrections", store.spark.createDataFrame(first, schemas.CORRECTIONS))
    loader.keep_watermarks(store, {})
    write(rows)
    finish_corrections(store)


def one_id_per_name(dims: dict) -> dict:
    """Per fact column ``id, kept``: every id of a dictionary and the smallest
    one with the same name."""
    def kept(dim):
        dim = dimensions.lookup_by_id(dim)
        return dim.join(dimensions.lookup_by_name(dim).withColumnRenamed("id", "kept"), "name").select("id", "kept")
    return {column: kept(dim) for column, dim in dims.items()}


def with_one_id_per_name(facts: DataFrame, dims: dict) -> DataFrame:
    """``facts`` with the smallest id of each name; ids without a name are null."""
    sizes = dimensions.dictionary_stats(dims)
    for column, ids in one_id_per_name(dims).items():
        ids = broadcast_if_rows(ids, sizes[column][1]).select(F.col("id").alias("_id"), F.col("kept").alias("_kept"))
        facts = facts.join(ids, facts[column] == F.col("_id"), "left").withColumn(column, F.col("_kept")).drop("_id", "_kept")
    return facts


def add_missing_requests(store: Store, records: DataFrame) -> DataFrame:
    """Append the requests (as staged for a load) that the store lacks, however
    old, and correct the summaries.  Returns the appended facts.

    Requests are compared by time, size, site, method, content type and names:
    one that occurs ``b`` times in ``records`` and ``s`` times in the store is
    appended ``b - s`` times.  So a second run appends nothing."""
    finish_corrections(store)
    records = write_once(records.select(*schemas.columns(schemas.STAGING)), "missing-requests")
    first, last = records.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return store.spark.createDataFrame([], schemas.TRAFFIC)
    # Read before names are added: an id without a name must not get one now.
    stored = with_one_id_per_name(store.read("traffic").where(
        F.col("date").between(F.lit(first), F.lit(last))), store.dictionaries())
    loader.extend_dictionaries(store, records, dimensions.DICTIONARY_COLUMNS)
    encoded = dimensions.encode_traffic(records, store.dictionaries())
    missing = write_once(incremental.replay_guard(encoded, stored, first), "missing-facts")
    _change_facts(store, missing, lambda rows: store.append("traffic", rows))
    return missing


def backfill_late_requests(store: Store, lines: DataFrame) -> DataFrame:
    """Recover from raw lines the requests that earlier loads dropped because
    they were older than their proxy's newest fact.  Newer ones are left to the
    next load.  Returns the appended facts."""
    classified = loader.classify_batch(lines, store.read("traffic"))
    return add_missing_requests(store, classified.where(F.col("status") == loader.LATE))


def recover_rejects(store: Store, rejects: DataFrame) -> DataFrame:
    """Load the quarantined lines that are in the common web-server format.  The
    quarantine stays as it is.  Returns the appended facts."""
    return add_missing_requests(store, weblog.web_requests(rejects))


def reload_days(store: Store, lines: DataFrame) -> None:
    """Replace the facts of whole days by what archived logs say.

    A proxy's day is reloaded if the archive has a file of that day (its name
    ends in ``yyyymmdd``) and usable lines dated on it.  Its facts are then one
    per usable line with that date from any of the proxy's files, apart from
    copies made at log rotation.  All other days keep their facts."""
    finish_corrections(store)
    lines = rotation.remove_rotation_copies(lines)
    day = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{8})\z", 1), "yyyyMMdd")
    archived = lines.select("numproxy", day.alias("day")).distinct().where("day is not null")
    records = logs.parse_access_log(lines).withColumn("day", utc_day(F.col("date")))
    # One row per proxy and day.
    records = write_once(records.join(broadcast_if_small(archived), ["numproxy", "day"], "left_semi")
                         .select(*schemas.columns(schemas.STAGING)), "archived-requests")
    loader.extend_dictionaries(store, records, dimensions.DICTIONARY_COLUMNS)
    facts = write_once(dimensions.encode_traffic(records, store.dictionaries()), "archived-facts")

    def replace(rows):
        days = broadcast_if_small(rows.select(F.col("numproxy").alias("_proxy"), F.col("day").alias("_day"), F.lit(True).alias("_drop")).distinct())
        stored = store.read("traffic")
        old = (stored["numproxy"] == days["_proxy"]) & (utc_day(stored["date"]) == days["_day"])
        marked = stored.join(days, old, "left").drop("_proxy", "_day").fillna(False, ["_drop"])
        store.change_rows("traffic", marked, rows)
    _change_facts(store, facts, replace)


def repair_rollups(store: Store) -> None:
    """Repair summaries after faulty runs.  A proxy's day that has facts is
    summarised anew.  A day without facts loses half of its rows if every one is
    stored an even number of times; otherwise it stays as it is.  Other stored
    partitions are not touched."""
    store.finish_rewrite()
    traffic, stored = store.read("traffic"), store.read("quick_rollup")
    day = [F.col("numproxy").alias("_proxy"), utc_day(F.col("date")).alias("_day")]
    rows = stored.groupBy(*stored.columns).agg(F.count("*").alias("_copies")).select("*", *day)
    present = traffic.select(*day).distinct().withColumn("_new", F.lit(True))
    doubled = rows.groupBy("_proxy", "_day").agg((F.max(F.col("_copies") % 2) == 0).alias("_twice"))
    # Both have one row per proxy and day.
    marked = (rows.join(broadcast_if_small(present), ["_proxy", "_day"], "left")
              .join(broadcast_if_small(doubled), ["_proxy", "_day"]).fillna(False, ["_new"]))
    marked = write_once(marked, "judged-summaries")
    halved = marked.where("_twice and not _new").withColumn("_copies", F.expr("_copies div 2"))
    added = rollups_of(traffic).unionByName(incremental.expand_counts(halved, stored.columns, "_copies"))
    all_rows = incremental.expand_counts(marked.withColumn("_drop", F.expr("_new or _twice")), [*stored.columns, "_drop"], "_copies")
    changed = present.union(halved.select("_proxy", "_day", "_new")).toDF("numproxy", "day", "_new")
    store.change_rows("quick_rollup", all_rows, added, changed)


def expire_facts(store: Store, keep_days: int) -> None:
    """Delete facts older than the last ``keep_days`` days of their proxy, which
    end with the day of its newest fact.  Summaries are brought up to date first,
    so their traffic stays in the reports."""
    if keep_days < 1:
        raise ValueError("the newest day is needed to resume loads")
    finish_corrections(store)
    loader.refresh_rollups(store)
    facts = store.read("traffic")
    newest = facts.groupBy("numproxy").agg(utc_day(F.max("date")).alias("_newest"))  # one row per proxy
    expired = utc_day(F.col("date")) <= F.date_sub("_newest", keep_days)
    store.change_rows("traffic", facts.join(broadcast_if_small(newest), "numproxy")
                      .withColumn("_drop", expired).drop("_newest"))
