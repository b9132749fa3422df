"""Partition semantics of the Parquet store."""

from decimal import Decimal

from trafficlake.operators.incremental import day_of
from trafficlake.sources.store import Store

FACTS = ("date decimal(13,3), ipaddress long, login long, httpstatus long, sizeinbytes long, "
         "site string, method string, mime string, numproxy int")


def facts(spark, rows):
    return day_of(spark.createDataFrame(rows, FACTS))


def fact(day, size, proxy=1):
    return (Decimal(f"{1704067200 + day * 86400 + 60}.000"), 1, 1, 1, size, "s", "GET", "-", proxy)


def content(store, name):
    return sorted((r["numproxy"], str(r["day"]), r["sizeinbytes"]) for r in store.read(name).collect())


def test_append_keeps_stored_partitions(spark, scratch):
    store = Store(spark, scratch)
    store.append("traffic", facts(spark, [fact(0, 1), fact(1, 2)]))
    store.append("traffic", facts(spark, [fact(1, 3), fact(2, 4, proxy=2)]))
    assert content(store, "traffic") == [(1, "2024-01-01", 1), (1, "2024-01-02", 2), (1, "2024-01-02", 3),
                                         (2, "2024-01-03", 4)]


def test_replace_rewrites_only_covered_partitions(spark, scratch):
    store = Store(spark, scratch)
    store.overwrite("traffic", facts(spark, [fact(0, 1), fact(1, 2), fact(1, 2), fact(1, 5, proxy=2)]))
    store.replace_partitions("traffic", facts(spark, [fact(1, 9)]))
    assert content(store, "traffic") == [(1, "2024-01-01", 1), (1, "2024-01-02", 9), (2, "2024-01-02", 5)]


def test_clear_partition_empties_one_partition(spark, scratch):
    store = Store(spark, scratch)
    store.overwrite("traffic", facts(spark, [fact(0, 1), fact(1, 2), fact(1, 5, proxy=2)]))
    store.clear_partition("traffic", {"numproxy": 1, "day": "2024-01-02"})
    store.clear_partition("traffic", {"numproxy": 7, "day": "2024-01-02"})
    assert content(store, "traffic") == [(1, "2024-01-01", 1), (2, "2024-01-02", 5)]
    staging = facts(spark, [fact(0, 1), fact(0, 2, proxy=2)]).drop("day")
    store.append("staging", staging.withColumn("ipaddress", staging["ipaddress"].cast("string"))
                 .withColumn("login", staging["login"].cast("string"))
                 .withColumn("httpstatus", staging["httpstatus"].cast("string")))
    store.clear_partition("staging", {"numproxy": 1})
    store.clear_partition("staging", {"numproxy": 1})
    assert [r["numproxy"] for r in store.read("staging").collect()] == [2]
