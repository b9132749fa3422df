"""Physical plans: pruning, pushdown, top-k limits and no Python in the
hot paths."""

import contextlib
import io
from decimal import Decimal

import pytest

from trafficlake.operators import dimensions, incremental, logs, reports, rollups
from trafficlake.operators.incremental import day_of
from trafficlake.sources.store import Store
from tests.fixtures import GOLDEN_LOG, lines_df

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("plans")))
    rows = [(Decimal(f"{1704067200 + day * 86400}.000"), 1, 1, 1, 10, "www.example.com:443", "GET", "-", proxy)
            for day in range(5) for proxy in (1, 2)]
    facts = day_of(spark.createDataFrame(
        rows, "date decimal(13,3), ipaddress long, login long, httpstatus long, sizeinbytes long, "
              "site string, method string, mime string, numproxy int"))
    store.overwrite("traffic", facts)
    store.overwrite("quick_rollup", rollups.rollups_of(facts.where("day <= '2024-01-03'")))
    return store


def test_rollup_window_prunes_partitions(store):
    window = incremental.filter_rollup_window(store.read("traffic"), store.read("quick_rollup"))
    text = plan(window)
    assert "PartitionFilters: [CASE WHEN" in text
    assert window.count() == 6


def test_replay_guard_scans_only_recent_days(spark, store):
    batch = store.read("traffic").where("day = '2024-01-05'")
    guarded = incremental.replay_guard(batch, store.read("traffic"))
    text = plan(guarded)
    assert "PartitionFilters: [isnotnull(day" in text and ">= 2024-01-05)" in text
    assert "GreaterThanOrEqual(date," in text
    assert guarded.count() == 0


def test_top_k_is_limited_before_the_shuffle(store):
    text = plan(reports.top_sites_daily(store.read("traffic")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(store):
    text = plan(rollups.rollup_user_hour(store.read("traffic")))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "method" not in read_schema and "mime" not in read_schema


def test_lines_are_split_once(spark):
    text = plan(logs.parse_access_log(lines_df(spark, GOLDEN_LOG)))
    assert text.count("regexp_extract_all(") == 1


def test_no_python_in_hot_paths(spark, store):
    frames = [
        rollups.rollup_user_hour(store.read("traffic")),
        logs.parse_access_log(lines_df(spark, GOLDEN_LOG)),
        dimensions.decode_traffic(store.read("traffic"), store.dictionaries()),
        reports.top_users_daily(store.read("traffic"), store.read("dim_login")),
    ]
    for df in frames:
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_a_load_reads_kept_watermarks_instead_of_facts(spark, scratch, monkeypatch):
    from trafficlake.plans.loader import IncrementalLoader, watermarks
    from tests.fixtures import GOLDEN_LOG, lines_df
    store = Store(spark, scratch + "/kept")
    IncrementalLoader(spark, store).run(lines_df(spark, GOLDEN_LOG))
    found = incremental.latest_watermarks(store.read("traffic"))
    monkeypatch.setattr(incremental, "latest_watermarks", None)  # it reads all facts
    assert watermarks(store) == found == {1: Decimal("1704153700.250")}
    late = IncrementalLoader(spark, store).run(lines_df(spark, GOLDEN_LOG[:3])).counts[1]
    assert late["late"] == 3


def test_lines_are_marked_without_a_branch_per_proxy(spark):
    from trafficlake.plans.loader import classify_batch
    from tests.fixtures import GOLDEN_LOG, lines_df
    lines = lines_df(spark, GOLDEN_LOG)
    few, many = (len(plan(classify_batch(lines, None, {p: Decimal(1) for p in range(n)}))) for n in (1, 500))
    assert many < few * 1.1


def test_broadcast_only_below_the_size_check(spark):
    from trafficlake.operators.joins import broadcast_if_rows, broadcast_if_small
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(big.join(broadcast_if_small(small, max_rows=100), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(broadcast_if_small(small, max_rows=5), "k"))
        assert "BroadcastHashJoin" in plan(big.join(broadcast_if_rows(small, 10, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(broadcast_if_rows(small, 11, max_rows=10), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
