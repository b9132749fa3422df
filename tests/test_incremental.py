from decimal import Decimal

from pyspark.sql import functions as F

from trafficlake.operators import incremental
from trafficlake.operators.incremental import day_of

FACT_SCHEMA = ("date decimal(13,3), ipaddress long, login long, httpstatus long, sizeinbytes long, "
               "site string, method string, mime string, numproxy int")


def facts(spark, rows):
    return day_of(spark.createDataFrame(rows, FACT_SCHEMA))


def row(date, size=1, proxy=1, login=1):
    return (Decimal(date), 1, login, 1, size, "s", "GET", "-", proxy)


def test_watermark_keeps_ties_and_drops_older(spark):
    stored = facts(spark, [row("100.500"), row("90.000"), row("50.000", proxy=2)])
    records = spark.createDataFrame(
        [(1, Decimal("100.499")), (1, Decimal("100.500")), (1, Decimal("101.000")), (2, Decimal("10.000")),
         (3, Decimal("1.000"))], "numproxy int, date decimal(13,3)")
    kept = sorted((r["numproxy"], str(r["date"])) for r in incremental.filter_new_records(records, stored).collect())
    assert kept == [(1, "100.500"), (1, "101.000"), (3, "1.000")]
    report = {r["numproxy"]: (r["accepted"], r["late"], r["watermark"])
              for r in incremental.late_rows_report(records, stored).collect()}
    assert report == {1: (3, 1, Decimal("100.500")), 2: (1, 1, Decimal("50.000")), 3: (1, 0, None)}


def test_replay_guard_is_a_multiset_difference(spark):
    stored = facts(spark, [row("10.000"), row("10.000"), row("5.000"), row("20.000", proxy=2)])
    batch = facts(spark, [row("10.000")] * 3 + [row("11.000")] * 2 + [row("5.000")] + [row("20.000", proxy=2)]
                  + [row("1.000", proxy=3)] * 2)
    out = sorted((r["numproxy"], str(r["date"])) for r in incremental.replay_guard(batch, stored).collect())
    # proxy 1: E = 5.000, so S holds 5.000 once and 10.000 twice
    assert out == [(1, "10.000"), (1, "11.000"), (1, "11.000"), (3, "1.000"), (3, "1.000")]


def test_replay_guard_expands_hot_rows_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(incremental, "REPLICATE_CHUNK", 7)
    batch = facts(spark, [row("10.000")] * 50 + [row("11.000", login=None)] * 3)
    stored = facts(spark, [row("10.000")] * 4 + [row("11.000", login=None)])
    out = incremental.replay_guard(batch, stored)
    counts = {(str(r["date"]), r["login"]): r["n"] for r in out.groupBy("date", "login").agg(F.count("*").alias("n")).collect()}
    assert counts == {("10.000", 1): 46, ("11.000", None): 2}


def test_rollup_window_takes_whole_days(spark):
    stored = facts(spark, [row("86399.999"), row("86400.000"), row("90000.000"), row("3.000", proxy=2)])
    rollup = spark.createDataFrame([(Decimal("100000.000"), 1)], "date decimal(13,3), numproxy int")
    last = {r["numproxy"]: r["last_day"] for r in incremental.last_rollup_day(rollup).collect()}
    assert last == {1: 86400}
    kept = sorted(str(r["date"]) for r in incremental.filter_rollup_window(stored, rollup).collect())
    assert kept == ["3.000", "86400.000", "90000.000"]


def test_cursors_from_partitions_equal_full_scans(spark):
    from tests.conftest import data_dir
    from trafficlake.sources.store import Store
    given = Store(spark, f"{data_dir()}/sf0.01")
    traffic, rollup = given.read("traffic"), given.read("quick_rollup")
    full = incremental.collect_cursor(incremental.high_watermark(traffic), "watermark")
    assert incremental.latest_watermarks(traffic) == full
    days = incremental.collect_cursor(incremental.last_rollup_day(rollup), "last_day")
    assert incremental.latest_rollup_days(rollup) == days
