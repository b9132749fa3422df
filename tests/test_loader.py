import pytest
from pyspark.sql import functions as F

from trafficlake.operators import dimensions, incremental
from trafficlake.plans.loader import IncrementalLoader
from trafficlake.sources.store import Store
from tests.fixtures import GOLDEN_LOG, lines_df


def load(spark, store, values, proxy=1):
    return IncrementalLoader(spark, store).run(lines_df(spark, values, proxy=proxy))


def by_name(store):
    decoded = dimensions.decode(store.read("traffic"), store.dictionaries())
    return sorted(tuple(str(v) for v in r) for r in decoded.drop("day").collect())


def rollup_bytes(store):
    return {r["par"]: r["s"] for r in store.read("quick_rollup").groupBy("par")
            .agg(F.sum("sizeinbytes").alias("s"), F.count("*").alias("n")).collect()}


def rollups_by_name(store):
    rollup = store.read("quick_rollup")
    decoded = dimensions.decode(rollup, {k: v for k, v in store.dictionaries().items()})
    return sorted(tuple(str(v) for v in r) for r in decoded.drop("day").collect())


@pytest.fixture
def store(spark, scratch):
    return Store(spark, scratch + "/store")


def test_a_load_for_one_proxy_leaves_other_summaries_alone(spark, store):
    load(spark, store, GOLDEN_LOG, proxy=2)
    load(spark, store, GOLDEN_LOG, proxy=1)
    store.overwrite("quick_rollup", store.read("quick_rollup").withColumn("sizeinbytes", F.lit(7)).checkpoint())
    IncrementalLoader(spark, store).run(lines_df(spark, GOLDEN_LOG, proxy=1), proxies=[1])
    sizes = store.read("quick_rollup").groupBy("numproxy").agg(F.max("sizeinbytes"))
    assert dict(sizes.collect())[2] == 7 and dict(sizes.collect())[1] > 7


def test_first_load(spark, store):
    report = load(spark, store, GOLDEN_LOG)
    assert report.added == 6 and report.lines_read == 6
    assert store.read("traffic").count() == 6
    assert rollup_bytes(store) == {1: 6300, 2: 6300}
    assert store.read("quick_rollup").where("par = 1").count() == 5
    assert store.read("quick_rollup").where("par = 2").count() == 5
    for table in ("dim_login", "dim_ipaddress", "dim_httpstatus"):
        assert store.read(table).count() == 3
    assert [r["message"] for r in store.read("run_log").collect()] == ["6 entries read, of which new 6 added"]
    assert store.read("staging").count() == 0
    site = store.read("traffic").where(F.col("sizeinbytes") == 1600).first()["site"]
    assert site == "http://www.example.org/it&quots"


def test_rerun_changes_only_the_run_log(spark, store):
    load(spark, store, GOLDEN_LOG)
    facts, rollups = by_name(store), rollups_by_name(store)
    report = load(spark, store, GOLDEN_LOG)
    assert report.added == 0
    assert by_name(store) == facts and rollups_by_name(store) == rollups
    messages = sorted(r["message"] for r in store.read("run_log").collect())
    assert messages == ["6 entries read, of which new 0 added", "6 entries read, of which new 6 added"]
    counts = report.counts[1]
    assert counts["lines_read"] == counts["blank"] + counts["rejected"] + counts["late"] + counts["replayed"] + counts["added"]


def test_prefix_then_whole_log_equals_one_load(spark, store, scratch):
    load(spark, store, GOLDEN_LOG[:2])
    load(spark, store, GOLDEN_LOG)
    single = Store(spark, scratch + "/single")
    load(spark, single, GOLDEN_LOG)
    assert by_name(store) == by_name(single)
    assert rollups_by_name(store) == rollups_by_name(single)


def test_identical_requests_survive(spark, store):
    values = GOLDEN_LOG + [GOLDEN_LOG[5]]
    load(spark, store, values)
    load(spark, store, values)
    traffic = store.read("traffic")
    assert traffic.count() == 7
    assert traffic.agg(F.sum("sizeinbytes")).first()[0] == 9500


def test_late_line_is_dropped_and_new_day_rewrites_only_its_partition(spark, store):
    load(spark, store, GOLDEN_LOG)
    late = GOLDEN_LOG[0].replace("1704067200.000", "1704067300.000")
    report = load(spark, store, [late])
    assert report.counts[1]["late"] == 1 and report.added == 0
    day1 = sorted(tuple(r) for r in store.read("quick_rollup").where("day = '2024-01-01'").collect())
    nxt = GOLDEN_LOG[5].replace("1704153700.250", "1704153800.000")
    load(spark, store, [nxt])
    assert store.read("traffic").count() == 7
    assert sorted(tuple(r) for r in store.read("quick_rollup").where("day = '2024-01-01'").collect()) == day1
    assert rollup_bytes(store) == {1: 9500, 2: 9500}


def test_second_proxy_shares_dictionaries(spark, store):
    load(spark, store, GOLDEN_LOG, proxy=1)
    before = sorted(tuple(r) for r in store.read("dim_login").collect())
    load(spark, store, GOLDEN_LOG, proxy=2)
    assert store.read("traffic").count() == 12
    assert sorted(tuple(r) for r in store.read("dim_login").collect()) == before
    per_proxy = {r["numproxy"]: r["n"] for r in store.read("traffic").groupBy("numproxy")
                 .agg(F.count("*").alias("n")).collect()}
    assert per_proxy == {1: 6, 2: 6}


def test_empty_log(spark, store):
    report = IncrementalLoader(spark, store).run(spark.createDataFrame([], "numproxy int, file_name string, line_no long, value string"))
    assert report.added == 0 and report.lines_read == 0
    assert store.read("traffic").count() == 0 and store.read("quick_rollup").count() == 0
    assert [r["message"] for r in store.read("run_log").collect()] == ["0 entries read, of which new 0 added"]


def test_failure_after_fact_append_is_finished_by_next_run(spark, store, scratch):
    lines = lines_df(spark, GOLDEN_LOG)
    loader = IncrementalLoader(spark, store)
    classified, _ = loader.stage(lines)
    loader.load_staged()
    classified.unpersist()
    assert store.read("staging").count() == 6
    IncrementalLoader(spark, store).run(lines)
    single = Store(spark, scratch + "/single")
    load(spark, single, GOLDEN_LOG)
    assert by_name(store) == by_name(single)
    assert rollups_by_name(store) == rollups_by_name(single)
    assert store.read("staging").count() == 0
    assert store.read("run_log").count() == 1


def test_quarantine_and_counts(spark, store):
    values = GOLDEN_LOG + ["", "garbage line", "abc 1 2 3 4 5 6 7 8 9"]
    report = load(spark, store, values)
    assert report.counts[1] == {"lines_read": 9, "blank": 1, "rejected": 2, "late": 0, "replayed": 0, "added": 6}
    reasons = sorted(r["reason"] for r in store.read("rejects").collect())
    assert reasons == ["bad_date", "too_few_fields"]


def test_rerun_keeps_the_quarantine(spark, store):
    values = GOLDEN_LOG[:2] + ["made-up bad line"] + GOLDEN_LOG[2:]
    for _ in range(3):
        load(spark, store, values)
    assert [r["value"] for r in store.read("rejects").collect()] == ["made-up bad line"]


def test_lines_without_a_proxy_are_quarantined_once(spark, store):
    for _ in range(2):
        load(spark, store, GOLDEN_LOG, proxy=None)
        load(spark, store, GOLDEN_LOG, proxy=2)
    assert {r["reason"] for r in store.read("rejects").collect()} == {"no_proxy"}
    assert store.read("rejects").count() == 6 and store.read("staging").count() == 0
    assert {r["numproxy"] for r in store.read("traffic").collect()} == {2} and store.read("traffic").count() == 6


def test_summaries_cut_short_are_completed(spark, store, scratch):
    whole = Store(spark, scratch + "/whole")
    load(spark, whole, GOLDEN_LOG)
    loader = IncrementalLoader(spark, store)
    loader.stage(lines_df(spark, GOLDEN_LOG))
    loader.load_staged()
    newest = whole.read("quick_rollup").agg(F.max("day")).first()[0]
    store.append("quick_rollup", whole.read("quick_rollup").where(F.col("day") == newest))
    load(spark, store, GOLDEN_LOG)
    assert rollup_bytes(store) == rollup_bytes(whole)


def test_new_records_are_staged_without_a_shuffle(spark, store, monkeypatch):
    writer, laid_out = Store._writer, {}
    monkeypatch.setattr(Store, "_writer", lambda self, name, rows, as_laid=False: (
        laid_out.setdefault(name, as_laid), writer(self, name, rows, as_laid))[1])
    load(spark, store, GOLDEN_LOG)
    assert laid_out["staging"] and not laid_out["traffic"]


def test_records_are_compared_only_with_facts_of_their_proxy_since_its_first(spark, store, monkeypatch):
    load(spark, store, GOLDEN_LOG)
    guard, compared = incremental.replay_guard, []
    monkeypatch.setattr(incremental, "replay_guard", lambda encoded, stored, first: compared.append(
        stored.count()) or guard(encoded, stored, first))
    report = IncrementalLoader(spark, store).run(
        lines_df(spark, GOLDEN_LOG[-1:]).unionByName(lines_df(spark, GOLDEN_LOG, proxy=2)))
    assert compared == [1] and report.added == 6
