"""Upkeep of a store that has been in use for long.

Loads leave many small files, and loads that ran at the same time may have
stored a name under several ids.  Users ask to be forgotten, and installations
are merged.  The jobs here take care of that.  Each can be repeated after a stop,
and repeating a finished one changes nothing.  As for loads, only one job may
write a store at a time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.functions import escape_quotes, split_fields
from trafficlake.operators import dimensions
from trafficlake.operators.joins import broadcast_if_small
from trafficlake.plans import loader, repairs
from trafficlake.sources.store import Store
from trafficlake.sources.workspace import write_once

ENCODED_TABLES = ["traffic", "quick_rollup"]
"""Tables that hold dictionary ids."""

GROWING_TABLES = [*ENCODED_TABLES, *schemas.DICTIONARY_OF.values(), "run_log", "rejects", "given_ids"]
"""Tables to which loads add files."""

NO_USER = "-"
"""The login of requests without a user."""


def compact_store(store: Store) -> None:
    """Merge the small files of every table, without changing a row.

    Facts and summaries are merged within each proxy and day.  Afterwards a
    partition has one file per started ``ROWS_PER_FILE`` rows.  Partitions that
    have no more files than that are not rewritten."""
    store.finish_rewrite()
    for name in GROWING_TABLES:
        scattered = store.scattered(name)
        if name in schemas.PARTITIONING or not scattered.isEmpty():
            store.rewrite(name, store.read(name), scattered, keeps_rows=True, merge=True)


def with_new_ids(rows: DataFrame, new_ids: dict) -> DataFrame:
    """``rows`` with a column ``_new_<column>`` for each fact column of
    ``new_ids``: the ``kept`` id of its ``id``, or null if there is none."""
    for column, ids in new_ids.items():
        ids = broadcast_if_small(ids).select(F.col("id").alias("_id"), F.col("kept").alias(f"_new_{column}"))
        rows = rows.join(ids, rows[column] == F.col("_id"), "left").drop("_id")
    return rows


def replace_ids(store: Store, new_ids: dict) -> None:
    """Replace ids by ``kept`` ones in facts and summaries, then remove them from
    their dictionaries for good.  Other ids, known or not, stay.  Partitions
    without a replaced id are not rewritten."""
    new_ids = {column: ids for column, ids in new_ids.items() if not ids.isEmpty()}
    if not new_ids:
        return
    largest = dimensions.largest_ids({column: store.read(schemas.DICTIONARY_OF[column]) for column in new_ids})
    store.append("given_ids", store.spark.createDataFrame(list(largest.items()), schemas.GIVEN_IDS).coalesce(1))
    for name in ENCODED_TABLES:
        rows = with_new_ids(store.read(name), new_ids)
        changed = rows.where(F.coalesce(*[F.col(f"_new_{column}") for column in new_ids]).isNotNull())
        rows = rows.withColumns({column: F.coalesce(f"_new_{column}", column) for column in new_ids})
        store.rewrite(name, rows, changed, keeps_rows=True)
    for column, ids in new_ids.items():
        table = schemas.DICTIONARY_OF[column]
        store.rewrite(table, store.read(table).join(ids, "id", "left_anti"))


def merge_duplicate_names(store: Store) -> None:
    """Keep one id per name: the smallest.  Facts and summaries get it in place
    of the others, which leave the dictionaries.  Summary rows are not added up."""
    store.finish_rewrite()
    ids = repairs.one_id_per_name(store.dictionaries())
    replace_ids(store, {column: write_once(pairs.where("id != kept"), "replaced-ids") for column, pairs in ids.items()})


def forget_users(store: Store, names: DataFrame) -> None:
    """Erase users from the store, but keep their traffic as traffic of no user.

    ``names`` has the logins to forget in its column ``name``; they compare
    exactly.  Quarantined lines with such a name among their fields are deleted.
    Names inside logged addresses of sites stay.  Earlier jobs may have left
    working copies in the session's checkpoint folder; those have to be cleared
    by whoever runs the cluster."""
    repairs.finish_corrections(store)
    loader.IncrementalLoader(store.spark, store).finish_held_batch()
    names = names.select("name").where(F.col("name") != NO_USER).distinct()
    rejects = store.read("rejects")
    fields = rejects.select("value", F.explode(split_fields(escape_quotes(F.col("value")))).alias("name"))
    found = fields.join(names, "name", "left_semi").select("value", F.lit(True).alias("_drop")).distinct()
    store.change_rows("rejects", rejects.join(broadcast_if_small(found), "value", "left").fillna(False, ["_drop"]))
    nobody = store.spark.createDataFrame([(NO_USER,)], "login string")
    loader.extend_dictionary(store, nobody, "login")
    logins = store.read("dim_login")
    kept = logins.where(F.col("name") == NO_USER).agg(F.min("id")).first()[0]
    gone = logins.join(names, "name", "left_semi").select("id", F.lit(kept).alias("kept"))
    replace_ids(store, {"login": write_once(gone, "forgotten-ids")})


def merge_stores(store: Store, other: Store, number: Callable[[Column], Column]) -> None:
    """Add the facts and summaries of another store, which is only read.

    ``number`` turns the other store's proxy numbers into ones that this store
    does not use yet.  Names get this store's ids; ids without a name become
    null, and 0 stays.  Days that this store already has under a new number are
    left alone, so later loads of these proxies are safe when the job is
    repeated.  If such a day has fewer rows than the other store's, the number
    belongs to another proxy or the other store has grown since; then nothing is
    added, and a ``ValueError`` names the day."""
    repairs.finish_corrections(store)
    lacking = {}
    for name in ENCODED_TABLES:
        parts = schemas.PARTITIONING[name]
        stored = store.read(name).groupBy(*parts).agg(F.count("*").alias("_stored"))
        given = _renumbered(other.read(name), number).groupBy(*parts).agg(F.count("*").alias("_given"))
        days = write_once(given.join(stored, parts, "left"), "days-to-merge")
        short = days.where("_stored < _given").first()
        if short:
            raise ValueError(f"{name} of proxy {short['numproxy']} on {short['day']} has {short['_stored']} rows, "
                             f"the other store has {short['_given']}")
        lacking[name] = days.where("_stored is null")
    theirs = other.dictionaries()
    names = [dim.select(*[(F.col("name") if c == column else F.lit(None)).cast("string").alias(c) for c in theirs])
             for column, dim in theirs.items()]
    loader.extend_dictionaries(store, names[0].unionByName(names[1]).unionByName(names[2]), list(theirs))
    new_ids = {}
    for column, ours in store.dictionaries().items():
        ours = dimensions.lookup_by_name(ours).withColumnRenamed("id", "kept")
        new_ids[column] = write_once(dimensions.lookup_by_id(theirs[column]).join(ours, "name").select("id", "kept"), "new-ids")
    for name, days in lacking.items():
        rows = with_new_ids(_renumbered(other.read(name), number), new_ids)
        rows = rows.withColumns({c: F.coalesce(f"_new_{c}", F.when(F.col(c) == 0, F.col(c))) for c in new_ids})
        store.rewrite(name, rows, days)
    loader.keep_watermarks(store, {})


def _renumbered(rows: DataFrame, number) -> DataFrame:
    return rows.withColumn("numproxy", number(F.col("numproxy")).cast("int"))
