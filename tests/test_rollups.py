from decimal import Decimal

from pyspark.sql import functions as F

from trafficlake.operators import dimensions, logs, rollups
from trafficlake.operators.incremental import day_of
from tests.fixtures import GOLDEN_LOG, lines_df


def _facts(spark):
    records = logs.parse_access_log(lines_df(spark, GOLDEN_LOG))
    empty = spark.createDataFrame([], "id long, name string")
    _, login = dimensions.upsert_dim(records, "login", empty)
    _, ip = dimensions.upsert_dim(records, "ipaddress", empty)
    _, status = dimensions.upsert_dim(records, "httpstatus", empty)
    dims = {"login": login, "ipaddress": ip, "httpstatus": status}
    return dimensions.encode_traffic(records, dims), dims


def test_user_hour_rollup_of_golden_log(spark):
    facts, dims = _facts(spark)
    out = dimensions.decode(rollups.rollup_user_hour(facts), dims)
    got = sorted((str(r["date"]), r["site"], r["login"], r["ipaddress"], r["httpstatus"], r["sizeinbytes"])
                 for r in out.collect())
    assert got == [
        ("1704067200.000", "example.com:443", "alice", "10.0.0.1", "TCP_TUNNEL/200", 300),
        ("1704067260.500", "example.com:443", "bob", "10.0.0.2", "TCP_TUNNEL/200", 400),
        ("1704070800.000", "example.com:443", "alice", "10.0.0.1", "TCP_TUNNEL/200", 800),
        ("1704153600.000", "http:", "bob", "10.0.0.2", "TCP_MISS/200", 1600),
        ("1704153700.250", "192.0.2.7:443", "-", "10.0.0.3", "TCP_DENIED/403", 3200),
    ]


def test_site_rollups_of_golden_log(spark):
    facts, _ = _facts(spark)
    site = sorted((str(r["date"]), r["site"], r["sizeinbytes"], r["login"], r["ipaddress"], r["httpstatus"], r["par"])
                  for r in rollups.rollup_site(facts).collect())
    assert [s[2] for s in site] == [100, 600, 800, 1600, 3200]
    assert {s[3:] for s in site} == {(0, 0, None, 2)}
    hourly = sorted(r["sizeinbytes"] for r in rollups.rollup_site_hour(facts).collect())
    assert hourly == [700, 800, 1600, 3200]


def test_combined_rollups_carry_full_bytes(spark):
    facts, _ = _facts(spark)
    both = rollups.rollups_of(facts)
    sums = {r["par"]: r["s"] for r in both.groupBy("par").agg(F.sum("sizeinbytes").alias("s")).collect()}
    assert sums == {1: 6300, 2: 6300}
    assert both.where(F.col("day") != F.to_date(F.timestamp_seconds("date"))).count() == 0


def test_checksum_collisions_stay_apart(spark):
    rows = [(Decimal("1704067200.000"), 1, 1, 1, 10, "plumless.com:443", "GET", "-", 1),
            (Decimal("1704067201.000"), 1, 1, 1, 20, "buckeroo.com:443", "GET", "-", 1)]
    facts = day_of(spark.createDataFrame(
        rows, "date decimal(13,3), ipaddress long, login long, httpstatus long, sizeinbytes long, "
              "site string, method string, mime string, numproxy int"))
    out = sorted((r["site"], r["sizeinbytes"]) for r in rollups.rollup_user_hour(facts).collect())
    assert out == [("buckeroo.com:443", 20), ("plumless.com:443", 10)]


def test_ranges_of_facts_keep_groups_whole(spark, monkeypatch):
    monkeypatch.setattr("trafficlake.operators.rollups.FACTS_PER_TASK", 5)
    facts = day_of(spark.range(60).selectExpr(
        "cast(1704067200 + id % 7 * 1800 as decimal(13,3)) as date", "id % 3 as ipaddress",
        "if(id % 5 = 0, null, id % 2) as login", "1L as httpstatus", "id as sizeinbytes",
        "if(id % 11 = 0, null, concat('http://host', id % 4, '.test/', id % 3)) as site",
        "'GET' as method", "'-' as mime", "cast(id % 2 as int) as numproxy"))
    found = rollups.rollups_of(facts)
    want = rollups.combine_rollups(rollups.rollup_user_hour(facts), rollups.rollup_site(facts))
    assert found.rdd.getNumPartitions() > 5
    assert sorted(map(str, found.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_facts_are_shuffled_once_and_without_their_keys(spark, monkeypatch):
    monkeypatch.setattr("trafficlake.operators.rollups.FACTS_PER_TASK", 2)
    facts, _ = _facts(spark)
    facts = spark.createDataFrame(facts.collect(), facts.schema)
    plan = rollups.rollups_of(facts)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange " in line and "BroadcastExchange" not in line]
    assert len(shuffles) == 1 and "_key" not in shuffles[0]
    assert "rangepartitioning" not in plan  # it would read all facts twice


def test_facts_are_dealt_without_matching_their_sites(spark):
    facts, _ = _facts(spark)
    facts = spark.createDataFrame(facts.collect(), facts.schema)
    plan = rollups.rollups_of(facts)._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split(" Exchange ")
    assert "RLIKE" in after and "RLIKE" not in before
