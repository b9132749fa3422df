"""Upkeep of a store.  All log lines, logins and ids are made up."""

from collections import Counter

import pytest

from tests.fixtures import lines_df
from tests.test_repairs import DAY, facts, line, load, store
from trafficlake import schemas
from trafficlake.operators import dimensions
from trafficlake.plans import loader, upkeep
from trafficlake.sources.store import Store, in_large_files


def contents(store):
    return {name: Counter(tuple(r) for r in store.read(name).collect()) for name in upkeep.GROWING_TABLES}


def files(store, name):
    return set(store.read(name).inputFiles())


def names_of(store, rows):
    decoded = dimensions.decode(rows, store.dictionaries())
    return Counter(tuple(r) for r in decoded.select(sorted(decoded.columns)).collect())


def stopped(self):
    raise InterruptedError


def test_merging_files_changes_no_row(spark, store):
    for day in (5, 6, 7):
        load(spark, store, [line(day * DAY + day), line(day * DAY + day, login=f"user{day}"), "bad"])
    for name in upkeep.ENCODED_TABLES:
        store.append(name, store.read(name))
    before, scattered = contents(store), files(store, "traffic")
    upkeep.compact_store(store)
    assert contents(store) == before
    merged = {name: files(store, name) for name in upkeep.GROWING_TABLES}
    assert len(merged["traffic"]) == 3 < len(scattered)
    assert max(len(merged[name]) for name in ("dim_login", "run_log", "rejects")) == 1
    upkeep.compact_store(store)
    assert {name: files(store, name) for name in upkeep.GROWING_TABLES} == merged


def test_large_partitions_keep_several_files(spark, store, monkeypatch):
    monkeypatch.setattr("trafficlake.sources.store.ROWS_PER_FILE", 50)
    load(spark, store, [line(5 * DAY)] * 300)
    store.append("traffic", store.read("traffic"))
    for _ in range(8):
        store.append("traffic", store.read("traffic").limit(1))
    before = contents(store)
    upkeep.compact_store(store)
    assert contents(store) == before and 2 < len(files(store, "traffic")) <= 13
    assert store.scattered("traffic").isEmpty()


def test_a_stopped_rewrite_is_completed(spark, store, monkeypatch):
    load(spark, store, [line(5 * DAY), line(6 * DAY)])
    store.append("traffic", store.read("traffic"))
    before = contents(store)
    with monkeypatch.context() as patch:
        patch.setattr(Store, "finish_rewrite", lambda self: stopped(self) if self.read("rewrites").count() else None)
        with pytest.raises(InterruptedError):
            upkeep.compact_store(store)
    # As if the stop came after old files went and before new ones were there.
    store.clear_partition("traffic", {"numproxy": 1})
    upkeep.compact_store(store)
    assert contents(store) == before


def test_a_copy_with_other_rows_is_refused(spark, store):
    load(spark, store, [line(5 * DAY), line(6 * DAY)])
    before = contents(store)
    with pytest.raises(RuntimeError, match="2 rows"):
        rows = store.read("traffic")
        store.rewrite("traffic", rows.where("date > 450000"), rows, keeps_rows=True)
    assert contents(store) == before


@pytest.fixture
def doubled(spark, store):
    """A store with two ids for ``ann`` (the second one is the largest) and facts
    with either, with an unknown id and without one."""
    load(spark, store, [line(day * DAY, login=login) for day in (5, 6) for login in ("ann", "bob", "-")])
    ids = {r.name: r.id for r in store.read("dim_login").collect()}
    store.append("dim_login", spark.createDataFrame([(90, "ann")], schemas.DICTIONARY))
    for name in upkeep.ENCODED_TABLES:
        rows = store.read(name).where("day = '1970-01-07'").collect()
        columns = schemas.columns(schemas.STORE_TABLES[name])
        more = [tuple(value if c == "login" else r[c] for c in columns) for r in rows for value in (90, 55, None)]
        store.append(name, spark.createDataFrame(more, schemas.STORE_TABLES[name]))
    return store, ids


def test_one_id_stays_per_name(spark, doubled):
    store, ids = doubled
    before = [names_of(store, store.read(name)) for name in upkeep.ENCODED_TABLES]
    untouched = {f for f in files(store, "traffic") if "day=1970-01-06" in f}
    for _ in range(2):
        upkeep.merge_duplicate_names(store)
        assert [names_of(store, store.read(name)) for name in upkeep.ENCODED_TABLES] == before
        assert {r.name: r.id for r in store.read("dim_login").collect()} == ids and store.read("dim_login").count() == 3
        logins = {r.login for r in store.read("traffic").collect()}
        assert logins == {*ids.values(), 55, None}
    assert untouched <= files(store, "traffic")
    load(spark, store, [line(8 * DAY, login="next")])
    assert store.read("dim_login").where("name = 'next'").first().id == 91


def test_forgotten_users_leave_only_traffic(spark, doubled):
    store, ids = doubled
    bad = ["x ann y", "x\tann", "x anna y", "ann's", "x 'bob"]
    loader.IncrementalLoader(spark, store).run(lines_df(spark, bad))
    size = {name: store.read(name).groupBy("day").sum("sizeinbytes").collect() for name in upkeep.ENCODED_TABLES}
    want = Counter()
    for (proxy, date, login, count), n in facts(store).items():
        want[proxy, date, "-" if login == "ann" else login, count] += n
    names = spark.createDataFrame([("ann",), ("ann",), ("nobody",), (None,), ("-",)], "name string")
    for _ in range(2):
        upkeep.forget_users(store, names)
        assert facts(store) == want
        assert {r.name: r.id for r in store.read("dim_login").collect()} == {n: i for n, i in ids.items() if n != "ann"}
        assert sorted(r.value for r in store.read("rejects").collect()) == ["ann's", "x 'bob", "x anna y"]
        assert sorted(map(str, size["traffic"])) == sorted(map(str, store.read("traffic").groupBy("day").sum("sizeinbytes").collect()))
    load(spark, store, [line(8 * DAY, login="ann")])
    assert store.read("dim_login").where("name = 'ann'").first().id == 91


def test_forgetting_gives_no_user_an_id(spark, store):
    load(spark, store, [line(5 * DAY)])
    upkeep.forget_users(store, spark.createDataFrame([("ann",)], "name string"))
    assert facts(store) == {(1, 5.0 * DAY, "-", 1): 1}
    assert [(r.id, r.name) for r in store.read("dim_login").collect()] == [(2, "-")]


def test_merged_stores_keep_names_and_totals(spark, store, scratch):
    other = Store(spark, scratch + "/other")
    load(spark, store, [line(5 * DAY, login="bob"), line(5 * DAY, login="cid")])
    load(spark, other, [line(4 * DAY), line(5 * DAY), line(5 * DAY), line(5 * DAY, login="bob")])
    other.append("traffic", other.read("traffic").where("day = '1970-01-05'").selectExpr(
        "date", "ipaddress", "77L login", "httpstatus", "sizeinbytes", "site", "method", "mime", "numproxy", "day"))
    before, theirs, kept = facts(store), facts(other), contents(other)
    ids = {tuple(r) for r in store.read("dim_login").collect()}
    want = before + Counter({(11, *key[1:]): n for key, n in theirs.items()})
    for _ in range(2):
        upkeep.merge_stores(store, other, lambda proxy: proxy + 10)
        assert facts(store) == want and contents(other) == kept
        assert ids <= {tuple(r) for r in store.read("dim_login").collect()} and store.read("dim_login").count() == 3
        merged = names_of(store, store.read("quick_rollup").where("numproxy = 11").drop("numproxy"))
        assert merged == names_of(other, other.read("quick_rollup").drop("numproxy"))
        assert store.read("quick_rollup").where("numproxy = 11 and par = 2 and login != 0").isEmpty()
    assert load(spark, store, [line(5 * DAY), line(6 * DAY)], proxy=11).added == 1
    with pytest.raises(ValueError, match="proxy 1 on 1970-01-06 has 2 rows"):
        upkeep.merge_stores(store, other, lambda proxy: proxy)


def test_upkeep_of_an_empty_store(spark, store, scratch):
    upkeep.compact_store(store)
    upkeep.merge_duplicate_names(store)
    upkeep.forget_users(store, spark.createDataFrame([], "name string"))
    upkeep.merge_stores(store, Store(spark, scratch + "/none"), lambda proxy: proxy)
    assert store.read("traffic").isEmpty()


def test_each_task_of_a_merge_writes_one_file(spark, scratch, monkeypatch):
    monkeypatch.setattr("trafficlake.sources.store.ROWS_PER_FILE", 50)
    spark.range(600).selectExpr("id", "id % 7 as day").write.parquet(scratch + "/rows")
    dealt = in_large_files(spark.read.parquet(scratch + "/rows"), ["day"])
    tasks = [task for task in dealt.rdd.glom().collect() if task]
    assert len(tasks) == 14 and all(len({row.day for row in task}) == 1 for task in tasks)
    assert sorted(row.id for task in tasks for row in task) == list(range(600))
