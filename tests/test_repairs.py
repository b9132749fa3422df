"""Corrections of a store's history.  All log lines are made up."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import lines_df
from trafficlake import schemas
from trafficlake.operators import dimensions, reports
from trafficlake.operators.incremental import day_of
from trafficlake.operators.rollups import rollups_of
from trafficlake.plans import loader, repairs
from trafficlake.sources.store import Store

DAY = 86400


def line(time, size=1, site="a.test:443", login="ann", ip="10.0.0.1"):
    return f"{time:.3f} 5 {ip} TCP_MISS/200 {size} GET {site} {login} DIRECT/- -"


@pytest.fixture
def store(spark, scratch):
    return Store(spark, scratch + "/store")


def load(spark, store, values, proxy=1):
    return loader.IncrementalLoader(spark, store).run(lines_df(spark, values, proxy))


def facts(store):
    decoded = dimensions.decode(store.read("traffic"), store.dictionaries())
    return Counter((r.numproxy, float(r.date), r.login, r.sizeinbytes) for r in decoded.collect())


def summaries(rows):
    return Counter(tuple(r) for r in rows.select(*schemas.columns(schemas.ROLLUP)).collect())


def test_backfill_adds_what_is_missing_once(spark, store):
    load(spark, store, [line(5 * DAY), line(5 * DAY), line(6 * DAY), line(6 * DAY + 1, login="bob")])
    load(spark, store, [line(9 * DAY)], proxy=2)
    late = [line(5 * DAY)] * 3 + [line(3 * DAY, login="new"), line(6 * DAY, size=2), line(7 * DAY)]
    before = store.read("quick_rollup").where("numproxy = 2").collect()
    added = repairs.backfill_late_requests(store, lines_df(spark, late))
    assert sorted((float(r.date), r.sizeinbytes) for r in added.collect()) == [(3 * DAY, 1), (5 * DAY, 1), (6 * DAY, 2)]
    assert facts(store)[1, 3 * DAY, "new", 1] == 1 and facts(store)[1, 5 * DAY, "ann", 1] == 3
    assert summaries(store.read("quick_rollup")) == summaries(rollups_of(store.read("traffic")))
    assert store.read("quick_rollup").where("numproxy = 2").collect() == before
    assert loader.watermarks(store) == {1: Decimal(6 * DAY + 1), 2: Decimal(9 * DAY)}
    assert repairs.backfill_late_requests(store, lines_df(spark, late)).count() == 0


def test_a_stopped_backfill_is_completed(spark, store, monkeypatch):
    load(spark, store, [line(5 * DAY)])
    with monkeypatch.context() as patch:
        patch.setattr(repairs.loader, "refresh_rollups", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repairs.backfill_late_requests(store, lines_df(spark, [line(2 * DAY)]))
    assert repairs.backfill_late_requests(store, lines_df(spark, [line(2 * DAY)])).count() == 0
    assert sum(facts(store).values()) == 2
    assert summaries(store.read("quick_rollup")) == summaries(rollups_of(store.read("traffic")))


def test_names_stored_twice_and_ids_without_a_name(spark, store):
    """Facts under another id of the same name are known; an id that no name has
    is no request's."""
    load(spark, store, [line(5 * DAY), line(5 * DAY + 1), line(8 * DAY)])
    login = store.read("dim_login").first()["id"]
    store.append("dim_login", spark.createDataFrame([(login + 5, "ann")], schemas.DICTIONARY))
    rows = [tuple(r) for r in store.read("traffic").collect()]
    rows = [(r[0], r[1], {5 * DAY: login + 5, 5 * DAY + 1: login + 6}.get(int(r[0]), r[2]), *r[3:]) for r in rows]
    store.overwrite("traffic", spark.createDataFrame(rows, schemas.TRAFFIC))
    late = [line(5 * DAY), line(5 * DAY + 1), line(5 * DAY + 1, login="next")]
    added = repairs.backfill_late_requests(store, lines_df(spark, late))
    assert sorted(float(r.date) for r in added.collect()) == [5 * DAY + 1] * 2


def test_recovered_web_server_lines(spark, store):
    good = '10.0.0.1 - ann [02/Mar/2026:08:00:05 +0100] "GET http://a.test/it\'s HTTP/1.1" 200 512 TCP_MISS:HIER_DIRECT'
    changes = [("02/Mar", "30/Feb"), ("Mar", "mar"), ("+0100", "CET"), ("200", "20"), ("512", "-"), ("512", "9" * 19), ("MISS:", "MISS;"),
               ('"GET', "GET"), ('1.1"', "1.1"), (" - ", " "), ("DIRECT", "DIRECT x"), ("08:00", "25:00")]
    bad = [good.replace(*change) for change in changes]
    rows = [(1, "f", 1, good), (1, "f", 1, good), (1, "f", 2, good)] + [(1, "f", 3, value) for value in bad]
    rejects = spark.createDataFrame(rows, schemas.LINES)
    found = repairs.recover_rejects(store, rejects).collect()
    assert [(str(r.date), r.site, r.sizeinbytes, r.method, r.mime) for r in found] == [
        ("1772434805.000", "http://a.test/it&quots", 512, "GET", "-")] * 2
    assert {r.name for r in store.read("dim_httpstatus").collect()} == {"TCP_MISS/200"}
    assert repairs.recover_rejects(store, rejects).count() == 0


def test_reloaded_days_equal_the_archive(spark, store):
    load(spark, store, [line(5 * DAY), line(5 * DAY), line(6 * DAY), line(7 * DAY)])
    archive = lines_df(spark, [line(5 * DAY), line(5 * DAY + 9), line(6 * DAY)], file_name="/proxy1/log-19700106")
    for _ in range(2):
        repairs.reload_days(store, archive)
        assert facts(store) == {(1, 5.0 * DAY, "ann", 1): 1, (1, 5.0 * DAY + 9, "ann", 1): 1, (1, 6.0 * DAY, "ann", 1): 1,
                                (1, 7.0 * DAY, "ann", 1): 1}
        assert summaries(store.read("quick_rollup")) == summaries(rollups_of(store.read("traffic")))


def summary(day, size, status=None):
    return (Decimal(day * DAY + 5), 0, 0, size, "a.test", status, 2, 1)


def test_summaries_stored_twice_are_halved(spark, store):
    rows = [summary(1, 1)] * 4 + [summary(1, 2, 3)] * 2 + [summary(2, 1)] * 2 + [summary(2, 7)] + [summary(3, 5)] * 2
    columns = [c for c in schemas.columns(schemas.ROLLUP) if c != "day"]
    store.append("quick_rollup", day_of(spark.createDataFrame(rows, ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.ROLLUP.fields if f.name != "day"))))
    encoded = day_of(spark.createDataFrame([(Decimal(3 * DAY), 1, 1, 1, 9, "b.test", "GET", "-", 1)], ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRAFFIC.fields if f.name != "day")))
    store.append("traffic", encoded)
    repairs.repair_rollups(store)
    got = Counter(tuple(r) for r in store.read("quick_rollup").select(*columns).collect())
    want = Counter(tuple(r) for r in rollups_of(encoded).select(*columns).collect())
    assert got == want + Counter([summary(1, 1)] * 2 + [summary(1, 2, 3)] + [summary(2, 1)] * 2 + [summary(2, 7)])


def test_expired_facts_stay_in_the_summaries(spark, store):
    load(spark, store, [line(day * DAY) for day in range(1, 12)])
    load(spark, store, [line(2 * DAY)], proxy=2)
    before, marks = summaries(store.read("quick_rollup")), loader.watermarks(store)
    for _ in range(2):
        repairs.expire_facts(store, 7)
        assert sorted(k[:2] for k in facts(store)) == [(1, float(day * DAY)) for day in range(5, 12)] + [(2, 2.0 * DAY)]
        assert summaries(store.read("quick_rollup")) == before
    loader.keep_watermarks(store, {})
    assert loader.watermarks(store) == marks
    assert load(spark, store, [line(11 * DAY), line(12 * DAY)]).added == 1


def test_rejects_of_two_loads_are_counted_once(spark, store):
    lines = lines_df(spark, ["made-up bad line", "another one", "made-up bad line"],
                     file_name="/proxy1/log-19700106")
    loader.IncrementalLoader(spark, store).run(lines)
    live = lines.select("numproxy", "file_name", F.lit(None).cast("long").alias("line_no"), "value",
                        F.lit("key").alias("file_key"), (F.col("line_no") * 100).alias("offset"))
    for batch in (lines, live, live):
        loader.IncrementalLoader(spark, store).run(batch)
    rows = reports.rejects_trend(store.read("rejects")).collect()
    assert [(r.numproxy, str(r.day), r.reason, r.rejected) for r in rows] == [(1, "1970-01-06", "too_few_fields", 6)]
