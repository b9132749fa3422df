"""Join helpers that only broadcast a side whose size has been measured."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
"""Largest lookup side (in rows) that is shipped to every executor.  Lookup
sides here are dictionaries or per-proxy cursors: a few columns per row."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs as a small job of its own; ``bound`` is a cheaper frame
    with at least as many rows (for example the table that ``df``
    aggregates), counted instead.  A larger side is returned unmarked, so the
    join falls back to a shuffle join, where adaptive execution splits skewed
    partitions.
    """
    measured = df if bound is None else bound
    if measured.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_if_rows(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is at most
    ``max_rows`` (for example a dictionary whose size was just measured)."""
    return F.broadcast(df) if rows <= max_rows else df


def per_proxy(bounds: dict, make_condition, otherwise) -> F.Column:
    """A ``CASE numproxy WHEN p THEN condition(p, bound) ... END`` column.

    Used with per-proxy cursors (a handful of values collected to the
    driver): filters written this way reference only literals, so filters on
    partition columns prune partitions and the rest are pushed to the scan.
    """
    expr = None
    for proxy, bound in sorted(bounds.items(), key=lambda kv: kv[0]):
        cond = make_condition(bound)
        test = F.col("numproxy") == F.lit(proxy)
        expr = F.when(test, cond) if expr is None else expr.when(test, cond)
    other = otherwise if isinstance(otherwise, F.Column) else F.lit(otherwise)
    if expr is None:
        return other
    return expr.otherwise(other)
