"""Dictionaries of logins, client addresses and status tokens.

Facts store dictionary ids instead of these strings.  Dictionaries are
append-only: a stored id never changes and is never reused, and new names get
ids above every stored id.  Names compare exactly (case, Unicode and white
space matter).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.operators.joins import broadcast_if_rows

DICTIONARY_COLUMNS = ["httpstatus", "ipaddress", "login"]

ID_BUCKETS = 1024
"""New names are numbered within this many hash buckets, so id assignment
never funnels all new names through one task."""


def distinct_values(batch: DataFrame, columns=DICTIONARY_COLUMNS) -> DataFrame:
    """Distinct values of the dictionary-encoded columns of a batch:
    ``column_name, value`` - one scan and one aggregation for all three."""
    return (batch.unpivot([], list(columns), "column_name", "value")
            .where(F.col("value").isNotNull())
            .distinct())


def new_names(batch: DataFrame, column: str, dim: DataFrame) -> DataFrame:
    """Distinct values of ``column`` in the batch that no dictionary row has."""
    values = batch.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    return values.join(dim.select("name"), "name", "left_anti")


def dictionary_stats(dims: dict) -> dict:
    """``{column: (largest id, rows)}`` of several dictionaries, in one job."""
    tagged = None
    for column, dim in dims.items():
        part = dim.select(F.lit(column).alias("column_name"), "id")
        tagged = part if tagged is None else tagged.unionByName(part)
    rows = tagged.groupBy("column_name").agg(F.max("id").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    found = {r["column_name"]: (r["m"], r["n"]) for r in rows}
    return {column: (max(int((found.get(column) or (0, 0))[0] or 0), 0), int((found.get(column) or (0, 0))[1]))
            for column in dims}


def largest_ids(dims: dict) -> dict:
    """``{column: largest stored id}`` of several dictionaries, in one job."""
    return {column: stats[0] for column, stats in dictionary_stats(dims).items()}


def number_new_names(names: DataFrame, bases: dict) -> DataFrame:
    """Ids for new names of several dictionaries at once.

    ``names`` has ``column_name, name`` (distinct); ``bases`` maps each
    column to the largest id stored in its dictionary.  Within a dictionary,
    names are hashed into ID_BUCKETS buckets and numbered by name inside
    their bucket; a bucket's ids start after the names of all lower buckets.
    The same names and dictionaries always give the same ids, and no single
    task sees all new names.
    """
    bucketed = names.select("column_name", "name",
                            F.pmod(F.xxhash64("name"), F.lit(ID_BUCKETS)).alias("_bucket"))
    sizes = bucketed.groupBy("column_name", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("column_name").orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # at most ID_BUCKETS rows per dictionary: a bounded broadcast
    offsets = sizes.select("column_name", "_bucket",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("column_name", "_bucket").orderBy("name")))
    base = F.lit(0).cast("bigint")
    for column, value in sorted(bases.items()):
        base = F.when(F.col("column_name") == F.lit(column), F.lit(int(value)).cast("bigint")).otherwise(base)
    return (ranked.join(F.broadcast(offsets), ["column_name", "_bucket"])
            .select("column_name", (base + F.col("_offset") + F.col("_rank")).cast("bigint").alias("id"), "name"))


def assign_ids(names: DataFrame, dim: DataFrame) -> DataFrame:
    """Ids for new names (``name``), each above the largest stored id of
    ``dim`` (from 1 on); see ``number_new_names``."""
    bases = largest_ids({"_": dim})
    tagged = names.select(F.lit("_").alias("column_name"), "name")
    return number_new_names(tagged, bases).select("id", "name")


def new_dictionary_entries(batch: DataFrame, dims: dict, stats: dict | None = None) -> DataFrame:
    """``column_name, id, name`` for every value of the batch's encoded
    columns that its dictionary lacks; one aggregation finds the new values
    of all dictionaries together.  ``stats`` (``dictionary_stats``) may be
    passed when already known."""
    values = distinct_values(batch, list(dims)).withColumnRenamed("value", "name")
    known = None
    for column, dim in dims.items():
        part = dim.select(F.lit(column).alias("column_name"), "name")
        known = part if known is None else known.unionByName(part)
    new = values.join(known, ["column_name", "name"], "left_anti")
    stats = stats or dictionary_stats(dims)
    return number_new_names(new, {column: stats[column][0] for column in dims})


def upsert_dim(batch: DataFrame, column: str, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New dictionary rows for the batch's unseen values of ``column``.

    Returns ``(added, updated)``: the rows to append and the whole
    dictionary after the append.  Running it again on the same batch with
    the updated dictionary adds nothing.
    """
    dim = dim.select("id", "name")
    added = assign_ids(new_names(batch, column, dim), dim)
    return added, dim.unionByName(added)


def lookup_by_name(dim: DataFrame) -> DataFrame:
    """One id per name: the smallest, for names stored under several ids."""
    return dim.groupBy("name").agg(F.min("id").alias("id"))


def lookup_by_id(dim: DataFrame) -> DataFrame:
    """One name per id (ids are unique in a dictionary)."""
    return dim.groupBy("id").agg(F.min("name").alias("name"))


def batch_lookup(batch: DataFrame, column: str, dim: DataFrame) -> DataFrame:
    """The dictionary narrowed to the values of ``column`` in the batch:
    every dictionary row whose name occurs, and a null-id row per value
    that no dictionary row has."""
    values = batch.select(F.col(column).alias("name")).distinct()
    return dim.select("id", "name").join(values, "name", "right").select("id", "name")


def encode_traffic(batch: DataFrame, dims: dict, sizes: dict | None = None) -> DataFrame:
    """Replace login, client address and status text by dictionary ids.

    Keeps every batch row (an unknown name gives a null id).  ``dims`` maps
    ``login``, ``ipaddress`` and ``httpstatus`` to their dictionaries;
    ``sizes`` (their row counts), when known, decide the broadcasts without
    counting again.
    """
    out = batch
    if not sizes:
        sizes = {column: stats[1] for column, stats in
                 dictionary_stats({c: dims[c] for c in DICTIONARY_COLUMNS}).items()}
    for column in DICTIONARY_COLUMNS:
        lookup = broadcast_if_rows(lookup_by_name(dims[column]), sizes[column])
        lookup = lookup.select(F.col("name").alias(f"_{column}_name"), F.col("id").alias(f"_{column}_id"))
        out = out.join(lookup, out[column] == lookup[f"_{column}_name"], "left")
    return out.select(
        "date",
        F.col("_ipaddress_id").alias("ipaddress"),
        F.col("_login_id").alias("login"),
        F.col("_httpstatus_id").alias("httpstatus"),
        "sizeinbytes", "site", "method", "mime",
        F.col("numproxy").cast("int").alias("numproxy"),
        F.date_from_unix_date(F.floor(F.col("date") / 86400).cast("int")).alias("day"),
    )


def decode(facts: DataFrame, dims: dict, columns=None) -> DataFrame:
    """Replace dictionary ids by names in the given columns of ``facts``
    (null when the id is null or no dictionary row has it).  Keeps every
    row; the dictionaries are broadcast when their size (measured for all
    of them in one job) allows."""
    out = facts
    columns = list(columns or dims)
    sizes = {column: stats[1] for column, stats in
             dictionary_stats({c: dims[c] for c in columns}).items()}
    for column in columns:
        lookup = broadcast_if_rows(lookup_by_id(dims[column]), sizes[column])
        lookup = lookup.select(F.col("id").alias(f"_{column}_id"), F.col("name").alias(f"_{column}_name"))
        out = (out.join(lookup, out[column] == lookup[f"_{column}_id"], "left")
               .withColumn(column, F.col(f"_{column}_name"))
               .drop(f"_{column}_id", f"_{column}_name"))
    return out


def decode_traffic(traffic: DataFrame, dims: dict) -> DataFrame:
    """Stored facts with names in place of ids, one row per fact."""
    return decode(traffic, dims).select(
        "date", "numproxy", "day", "ipaddress", "login", "httpstatus",
        "sizeinbytes", "site", "method", "mime")


def dictionary_audit(traffic: DataFrame, dims: dict) -> DataFrame:
    """Per dictionary: entries, names held by several ids, facts with a
    null id, facts with an id no entry has, and entries no fact uses.

    Facts are first counted per id (partial aggregation absorbs hot ids),
    then matched with the dictionary's ids; every figure is a sum over those
    per-id rows, so the whole audit ends in one small aggregation."""
    zero = F.lit(0).cast("bigint")
    parts = []
    for column in ("login", "ipaddress", "httpstatus"):
        dim = dims[column].select("id", "name")
        refs = traffic.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("_refs"))
        entries = dim.groupBy("id").agg(F.count(F.lit(1)).alias("_entries"))
        per_id = refs.join(entries, "id", "full")
        parts.append(per_id.select(
            F.lit(column).alias("dictionary"),
            F.coalesce(F.col("_entries"), zero).alias("entries"),
            zero.alias("duplicated_names"),
            F.when(F.col("id").isNull(), F.col("_refs")).otherwise(zero).alias("null_refs"),
            F.when(F.col("id").isNotNull() & F.col("_entries").isNull(), F.col("_refs"))
            .otherwise(zero).alias("orphan_refs"),
            F.when(F.col("_refs").isNull(), F.col("_entries")).otherwise(zero).alias("unused_entries")))
        shared = dim.groupBy("name").agg(F.count_distinct("id").alias("_ids"))
        parts.append(shared.select(
            F.lit(column).alias("dictionary"), zero.alias("entries"),
            F.when(F.col("_ids") > 1, F.lit(1)).otherwise(zero).alias("duplicated_names"),
            zero.alias("null_refs"), zero.alias("orphan_refs"), zero.alias("unused_entries")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    figures = ["entries", "duplicated_names", "null_refs", "orphan_refs", "unused_entries"]
    return union.groupBy("dictionary").agg(*[F.sum(c).cast("bigint").alias(c) for c in figures])
