"""The incremental loader.

One run takes a batch of raw log lines for any number of proxies and brings
the store up to date:

1. finish a batch that an interrupted run left in staging;
2. read the per-proxy watermark; classify every line as blank, rejected,
   late or new, and quarantine the rejected ones;
3. stage the new records (a frozen copy, partitioned by proxy);
4. extend the three dictionaries with unseen names;
5. encode the staged records, drop rows an earlier load already stored
   (the replay guard) and append the rest to the facts;
6. recompute every proxy's summaries from its last summarised day on and
   replace those day partitions;
7. append one run-log row, then clear staging.

Each step is idempotent given the store, so a run that stops anywhere is
completed by the next run: staged rows are loaded before new lines are
read, the replay guard keeps a batch from being appended twice, dictionary
updates skip known names, and the summary cursor comes from the summaries
themselves.

``plan_load`` computes the outcome of a run without writing anything; the
read-only reports about a batch (new names, encodings, counts) use it.
"""

import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.functions import run_message
from trafficlake.operators import dimensions, incremental, logs
from trafficlake.operators.rollups import rollups_of
from trafficlake.sources.store import Store
from trafficlake.sources.workspace import write_once

LATE, NEW = "late", "new"
COUNT_COLUMNS = ["lines_read", "blank", "rejected", "late", "replayed", "added"]


def classify_batch(lines: DataFrame, traffic: DataFrame, marks: dict | None = None) -> DataFrame:
    """``classify_lines`` with accepted lines split into ``late`` (older
    than the proxy's watermark) and ``new``.  ``marks`` are the collected
    watermarks, read from ``traffic`` when not given."""
    if marks is None:
        marks = incremental.latest_watermarks(traffic)
    # One row per proxy.
    cursors = F.broadcast(incremental.watermark_rows(lines.sparkSession, marks))
    classified = logs.classify_lines(lines).join(cursors, "numproxy", "left")
    status = F.when(F.col("status") != logs.ACCEPTED, F.col("status")) \
        .when(incremental.is_new(), F.lit(NEW)).otherwise(F.lit(LATE))
    return classified.withColumn("status", status).drop("watermark")


def as_if_file_by_file(classified: DataFrame, turns: DataFrame) -> DataFrame:
    """``classified``, but ``late`` are also new lines older than a usable line of
    an earlier file of their proxy, as if each file had been loaded by itself.
    ``turns`` has a ``file_name`` and its ``turn`` for each file."""
    usable = classified.where(F.col("status").isin(LATE, NEW))
    newest = usable.groupBy("numproxy", "file_name").agg(F.max("date").alias("_newest")).join(turns, "file_name")
    earlier = Window.partitionBy("numproxy").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    seen = newest.select("numproxy", "file_name", F.max("_newest").over(earlier).alias("_seen"))
    overtaken = (F.col("status") == NEW) & (F.col("date") < F.col("_seen"))
    # One row per file.
    return (classified.join(F.broadcast(seen), ["numproxy", "file_name"], "left")
            .withColumn("status", F.when(overtaken, F.lit(LATE)).otherwise(F.col("status"))).drop("_seen"))


def without_repeats_of_files(classified: DataFrame) -> DataFrame:
    """``new_records``, but a record that several files hold is kept as often as
    the file with most copies has it: loaded one by one, the files would only add
    copies that the store lacks."""
    columns = schemas.columns(schemas.STAGING)
    copies = classified.where(F.col("status") == NEW).groupBy(*columns, "file_name").agg(F.count("*").alias("_n"))
    return incremental.expand_counts(copies.groupBy(*columns).agg(F.max("_n").alias("_n")), columns, "_n")


def new_records(classified: DataFrame) -> DataFrame:
    """The staged form of the new lines: record columns and ``numproxy``."""
    return classified.where(F.col("status") == NEW).select(*schemas.columns(schemas.STAGING))


def line_counts(classified: DataFrame) -> DataFrame:
    """Per proxy: lines read, blank, rejected, late and new, and the dates
    of the earliest and the newest new record."""
    s = F.col("status")
    return classified.groupBy("numproxy").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(s == logs.BLANK).alias("blank"),
        F.count_if(s == logs.REJECTED).alias("rejected"), F.count_if(s == LATE).alias("late"),
        F.count_if(s == NEW).alias("new"), F.min(F.when(s == NEW, F.col("date"))).alias("first_new"),
        F.max(F.when(s == NEW, F.col("date"))).alias("last_new"))


def extended_dictionaries(batch: DataFrame, dims: dict) -> tuple[dict, dict]:
    """``(added, after)`` per fact column: new entries and whole dictionaries.
    One pass over the batch finds the new names of all dictionaries."""
    entries = write_once(dimensions.new_dictionary_entries(batch, dims), "new-names")
    added = {column: entries.where(F.col("column_name") == column).select("id", "name") for column in dims}
    return added, {column: dim.select("id", "name").unionByName(added[column]) for column, dim in dims.items()}


@dataclass
class LoadPlan:
    """What a run would do, as DataFrames, without writing anything."""
    classified: DataFrame
    batch: DataFrame
    added_names: dict
    dictionaries: dict
    encoded: DataFrame
    appended: DataFrame

    def run_stats(self) -> DataFrame:
        """Per proxy: lines read, blank, rejected, late, replayed and added;
        lines_read = blank + rejected + late + replayed + added."""
        added = self.appended.groupBy("numproxy").agg(F.count(F.lit(1)).alias("added"))
        return (line_counts(self.classified).join(added, "numproxy", "left")
                .select("numproxy", "lines_read", "blank", "rejected", "late",
                        (F.col("new") - F.coalesce(F.col("added"), F.lit(0))).alias("replayed"),
                        F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added")))


def plan_load(lines: DataFrame, traffic: DataFrame, dims: dict) -> LoadPlan:
    """The outcome of loading ``lines`` into a store holding ``traffic`` and
    the dictionaries ``dims`` (keyed by fact column).  The lines are split once
    and written; all else starts from there."""
    classified = write_once(classify_batch(lines, traffic), "classified-lines")
    batch = new_records(classified)
    added, after = extended_dictionaries(batch, dims)
    encoded = dimensions.encode_traffic(batch, after)
    appended = incremental.replay_guard(encoded, traffic)
    return LoadPlan(classified, batch, added, after, encoded, appended)


@dataclass
class LoadReport:
    """Outcome of one run."""
    started: int
    ended: int
    counts: dict = field(default_factory=dict)
    appended: DataFrame | None = None

    @property
    def lines_read(self) -> int:
        return sum(c["lines_read"] for c in self.counts.values())

    @property
    def added(self) -> int:
        return sum(c["added"] for c in self.counts.values())


class IncrementalLoader:
    """Runs loads against one store.  Only one loader may write a store at a
    time, because all proxies share the dictionaries."""

    def __init__(self, spark: SparkSession, store: Store):
        self.spark = spark
        self.store = store
        self._earliest = None

    # --- the whole run --------------------------------------------------

    def run(self, lines: DataFrame, turns: DataFrame | None = None, proxies=None) -> LoadReport:
        """Load a batch of raw lines (``numproxy, file_name, line_no, value``,
        and for lines of live files ``file_key, offset``).  With ``turns``
        (``file_name, turn``), the facts are those of loading file by file.  Summaries
        are brought up to date for all proxies, or only for ``proxies``."""
        started = int(time.time())
        self.store.finish_rewrite()
        self.finish_held_batch()
        marks = watermarks(self.store)
        classified, counts = self.stage(lines, marks, started, turns)
        classified.unpersist()
        staged = {proxy: c["last_new"] for proxy, c in counts.items() if c["new"]}
        if staged:
            appended, added = self.load_staged()
        else:
            appended, added = self.spark.createDataFrame([], schemas.TRAFFIC), {}
        # The newest staged request is stored now, if it was not before.
        marks |= {proxy: max(last, marks.get(proxy, last)) for proxy, last in staged.items()}
        refresh_rollups(self.store, proxies=[p for p in marks if proxies is None or p in proxies])
        keep_watermarks(self.store, marks)
        for proxy, n in added.items():
            counts.setdefault(proxy, _zero_counts())["added"] = n
        for c in counts.values():
            c.pop("last_new", None)
            c["replayed"] = c.pop("new", 0) - c["added"]
        ended = int(time.time())
        report = LoadReport(started, ended, counts, appended)
        self.append_run_log(started, ended, report.lines_read, report.added)
        if staged:
            self.store.overwrite("staging", self.spark.createDataFrame([], schemas.STAGING))
        return report

    # --- steps ------------------------------------------------------------

    def finish_held_batch(self) -> bool:
        """Load rows an interrupted run left in staging; True if there were any."""
        if not self.store.exists("staging"):
            return False
        staged = self.store.read("staging")
        earliest = incremental.collect_cursor(
            staged.groupBy("numproxy").agg(F.min("date").alias("first")), "first")
        if not earliest:
            return False
        self.load_staged()
        # The interrupted run may have replaced only some days' summaries.
        refresh_rollups(self.store, since=earliest)
        self.store.overwrite("staging", self.spark.createDataFrame([], schemas.STAGING))
        return True

    def stage(self, lines: DataFrame, marks: dict | None = None, started: int | None = None,
              turns: DataFrame | None = None) -> tuple[DataFrame, dict]:
        """Classify the lines, quarantine rejects and stage the new records.

        Returns the classified lines (cached) and per-proxy counts of lines
        read, blank, rejected, late and new, with the newest new date."""
        classified = classify_batch(lines, self.store.read("traffic"), marks)
        if turns is not None:
            classified = as_if_file_by_file(write_once(classified, "classified-lines"), turns)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        rows = line_counts(classified).collect()
        counts = {r["numproxy"]: {k: r[k] for k in ("lines_read", "blank", "rejected", "late", "new", "last_new")}
                  for r in rows}
        for c in counts.values():
            c["added"] = 0
        # the earliest new record per proxy starts the replay guard's window
        self._earliest = {r["numproxy"]: r["first_new"] for r in rows
                          if r["numproxy"] is not None and r["first_new"] is not None}
        if any(c["rejected"] for c in counts.values()):
            append_rejects(self.store, logs.rejected_lines(classified), started,
                           [proxy for proxy, c in counts.items() if c["rejected"]])
        if any(c["new"] for c in counts.values()):
            records = new_records(classified) if turns is None else without_repeats_of_files(classified)
            # Lines come file by file, so a task has records of few proxies.
            self.store.append("staging", records, laid_out=turns is None)
        return classified, counts

    def extend_dictionaries(self, staged: DataFrame) -> tuple[dict, dict]:
        """Append unseen names of the staged batch; returns the dictionaries
        and their row counts."""
        _, sizes = extend_dictionaries(self.store, staged, dimensions.DICTIONARY_COLUMNS)
        return self.store.dictionaries(), sizes

    def load_staged(self) -> tuple[DataFrame, dict]:
        """Encode the staged batch, apply the replay guard and append the
        facts.  Returns the appended rows and their count per proxy."""
        staged = self.store.read("staging")
        earliest = self._earliest or incremental.collect_cursor(
            staged.groupBy("numproxy").agg(F.min("date").alias("first")), "first")
        self._earliest = None
        dims, sizes = self.extend_dictionaries(staged)
        encoded = dimensions.encode_traffic(staged, dims, sizes)
        # Facts older than their proxy's first staged record match none.
        stored = self.store.read("traffic").where(incremental.since_condition(earliest, False))
        guarded = incremental.replay_guard(encoded, stored, min(earliest.values(), default=None))
        return append_facts(self.store, guarded)

    def refresh_rollups(self) -> None:
        """Recompute each proxy's summaries from its last summarised day on
        (all days for a proxy without summaries) and replace those days."""
        refresh_rollups(self.store)

    def append_run_log(self, started: int, ended: int, lines_read: int, added: int) -> None:
        row = self.spark.createDataFrame([(started, ended, lines_read, added)],
                                         "datestart long, dateend long, r long, a long")
        self.store.append("run_log", row.select(
            "datestart", "dateend", run_message(F.col("r"), F.col("a")).alias("message")))

    def clear_staging(self, proxies) -> None:
        for proxy in sorted(set(p for p in proxies if p is not None)):
            self.store.clear_partition("staging", {"numproxy": proxy})


def watermarks(store: Store) -> dict:
    """``{numproxy: date of its newest fact}``, as the last load kept them; found
    from all facts when facts were written since."""
    kept = incremental.collect_cursor(store.read("cursors"), "watermark")
    return kept or incremental.latest_watermarks(store.read("traffic"))


def keep_watermarks(store: Store, marks: dict) -> None:
    """Keep the watermarks for the next load; without any, it finds them anew.
    Whoever writes facts other than by this package has to clear them."""
    store.overwrite("cursors", incremental.watermark_rows(store.spark, marks).coalesce(1))


def append_rejects(store: Store, rejects: DataFrame, loaded: int | None = None, proxies=None) -> None:
    """Quarantine rejected lines, except those that an earlier load stored.
    ``loaded`` is the start of the load; ``proxies``, if known, are those of the
    lines, and no others' quarantine is read."""
    stored, rejects = store.read("rejects"), logs.quarantine_rows(rejects, loaded or int(time.time()))
    if proxies is not None:
        known = [proxy for proxy in proxies if proxy is not None]
        stored = stored.where(F.col("numproxy").isin(known) | F.col("numproxy").isNull())
    same = [rejects[c].eqNullSafe(stored[c]) for c in [*logs.LINE_KEYS, *logs.LIVE_KEYS, "value"]]
    # Written first: the rows depend on the table they are added to.
    store.append("rejects", write_once(rejects.join(stored, same, "left_anti"), "new-rejects"))


def _zero_counts() -> dict:
    return {"lines_read": 0, "blank": 0, "rejected": 0, "late": 0, "new": 0, "added": 0}


def extend_dictionaries(store: Store, batch: DataFrame, columns) -> tuple[DataFrame, dict]:
    """Append the batch's unseen values of ``columns`` to their dictionaries
    with fresh ids.  Returns the appended ``column_name, id, name`` rows and
    the dictionaries' row counts afterwards.  Known names are skipped, so
    repeating the step adds nothing.  New names of all dictionaries are found
    and numbered in one pass."""
    dims = {column: store.read(schemas.DICTIONARY_OF[column]) for column in columns}
    stats = dimensions.dictionary_stats(dims)
    removed = dict(store.read("given_ids").groupBy("column_name").agg(F.max("id")).collect())
    stats = {column: (max(largest, removed.get(column, 0)), rows) for column, (largest, rows) in stats.items()}
    # Checkpointed: the rows are derived from the dictionaries they extend.
    added = dimensions.new_dictionary_entries(batch, dims, stats).checkpoint(eager=True)
    counts = {r["column_name"]: r["n"] for r in
              added.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for column in columns:
        if counts.get(column):
            store.append(schemas.DICTIONARY_OF[column],
                         added.where(F.col("column_name") == column).select("id", "name"))
    sizes = {column: stats[column][1] + counts.get(column, 0) for column in columns}
    return added, sizes


def extend_dictionary(store: Store, batch: DataFrame, column: str) -> DataFrame:
    """``extend_dictionaries`` for one column; returns ``id, name`` rows."""
    return extend_dictionaries(store, batch, [column])[0].select("id", "name")


def append_facts(store: Store, rows: DataFrame) -> tuple[DataFrame, dict]:
    """Append encoded facts, partitioned by proxy and day.

    The rows are written to a folder of their own first: they are usually
    derived from the fact table itself (the replay guard reads it), and a
    recomputation after the append must not see the new files.  Returns those
    rows and their count per proxy."""
    rows = write_once(rows.select(*schemas.columns(schemas.TRAFFIC)), "new-facts")
    added = {r["numproxy"]: r["n"] for r in
             rows.groupBy("numproxy").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(added.values()):
        if store.exists("cursors"):
            keep_watermarks(store, {})
        store.append("traffic", rows)
    return rows, added


def _day_literal(epoch_day_start: int) -> F.Column:
    return F.date_from_unix_date(F.lit(int(epoch_day_start) // 86400).cast("int"))


def replace_rollup_tail(store: Store, rows: DataFrame, last_days: dict, proxies,
                        covered: DataFrame | None = None) -> None:
    """Write recomputed summaries over the given proxies' latest days.

    ``rows`` are the summaries of each proxy's facts from its cursor
    ``last_days[proxy]`` on (all days for a proxy without one).  Exactly the
    ``(numproxy, day)`` partitions that ``rows`` covers are overwritten,
    both ``par`` values in one write; a stored partition on or after the
    cursor that ``rows`` does not cover is emptied.  Other proxies and
    earlier days are not touched.  ``covered`` lists the partitions of
    ``rows`` when they can be found more cheaply (e.g. from the facts)."""
    proxies = sorted(set(p for p in proxies if p is not None))
    if not proxies:
        return
    stored = store.read("quick_rollup")
    tail = stored.where(F.col("numproxy").isin(proxies) & incremental.per_proxy(
        last_days, lambda d: F.col("day") >= _day_literal(d), True))
    if covered is None:
        covered = rows = write_once(rows, "new-summaries")
    # both lists hold at most one entry per proxy and day since the cursor
    fresh = {(r["numproxy"], r["day"]) for r in covered.select("numproxy", "day").distinct().collect()}
    stale = {(r["numproxy"], r["day"]) for r in tail.select("numproxy", "day").distinct().collect()} - fresh
    store.replace_partitions("quick_rollup", rows, laid_out=True)
    for proxy, day in sorted(stale):
        store.clear_partition("quick_rollup", {"numproxy": proxy, "day": day.isoformat()})


def refresh_rollups(store: Store, proxies=None, since: dict | None = None) -> None:
    """Replace each proxy's summaries from its last summarised day on by
    ``combine_rollups`` over its facts from that day.  ``proxies`` are the
    proxies with facts (found from the facts when not given); proxies
    without facts keep their summaries.  ``since`` names a date per proxy from
    whose day on summaries are recomputed even if later ones exist."""
    rollup = store.read("quick_rollup")
    traffic = store.read("traffic")
    last_days = incremental.latest_rollup_days(rollup)
    for proxy, date in (since or {}).items():
        if proxy in last_days:
            last_days[proxy] = min(last_days[proxy], int(date) // 86400 * 86400)
    if proxies is None:
        proxies = [r["numproxy"] for r in traffic.select("numproxy").distinct().collect()]
    proxies = sorted(set(p for p in proxies if p is not None))
    if not proxies:
        return
    facts = traffic.where(F.col("numproxy").isin(proxies)
                          & incremental.rollup_window_condition(last_days))
    replace_rollup_tail(store, rollups_of(facts), last_days, proxies, covered=facts)
