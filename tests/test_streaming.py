import os

import pytest
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.operators import dimensions
from trafficlake.operators.rollups import user_site_hour_from_logs
from trafficlake.operators.logs import parse_access_log
from trafficlake.plans.loader import IncrementalLoader
from trafficlake.sources.store import Store
from trafficlake.streaming.rollup import read_user_hour_rollup, start_user_hour_rollup
from trafficlake.streaming.tail import TAIL_SCHEMA, LogTailReader, load_tail_batch, start_tail_load
from tests.fixtures import GOLDEN_LOG, lines_df


def _write(path, values, mode="wb", mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as fh:
        fh.write(("\n".join(values) + "\n").encode())
    if mtime:
        os.utime(path, (mtime, mtime))


def _facts(store):
    decoded = dimensions.decode(store.read("traffic"), store.dictionaries())
    return sorted(tuple(str(v) for v in r) for r in decoded.drop("day").collect())


def test_streaming_rollup_counts_each_line_once(spark, scratch):
    source = scratch + "/lines"
    # the later lines arrive first
    lines_df(spark, GOLDEN_LOG[3:], first_line=4).write.parquet(source + "/a")
    sink, checkpoint = scratch + "/sink", scratch + "/ckpt"
    stream = lambda: spark.readStream.schema(schemas.LINES).parquet(source + "/*")
    start_user_hour_rollup(stream(), sink, checkpoint, available_now=True).awaitTermination()
    lines_df(spark, GOLDEN_LOG[:3]).write.parquet(source + "/b")
    start_user_hour_rollup(stream(), sink, checkpoint, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in read_user_hour_rollup(spark, sink).collect())
    want = sorted(tuple(r) for r in user_site_hour_from_logs(parse_access_log(lines_df(spark, GOLDEN_LOG))).collect())
    assert got == want


def test_same_bad_line_of_two_polls_is_quarantined_twice(spark, scratch):
    live, bad = scratch + "/live/proxy3/access.log", "made-up bad line"
    reader = LogTailReader({"path": scratch + "/live/**/access.log", "root": scratch + "/live"})
    loader = IncrementalLoader(spark, Store(spark, scratch + "/store"))
    poll = _polls(reader)
    for stored in (1, 2):
        _write(live, [bad], mode="ab")
        rows = spark.createDataFrame(poll(), TAIL_SCHEMA)
        for _ in range(2):  # the second time as a replayed micro-batch
            load_tail_batch(loader, rows)
            assert [r["value"] for r in loader.store.read("rejects").collect()] == [bad] * stored


def test_tail_picks_up_appended_lines(spark, scratch):
    live = scratch + "/live/proxy3/access.log"
    _write(live, GOLDEN_LOG[:2])
    with open(live, "ab") as fh:
        fh.write(GOLDEN_LOG[2][:20].encode())  # a line still being written
    store = Store(spark, scratch + "/store")
    checkpoint = scratch + "/ckpt"
    query = start_tail_load(spark, scratch + "/live/**/access.log", store.root, checkpoint,
                            root=scratch + "/live", processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    assert store.read("traffic").count() == 2
    with open(live, "ab") as fh:
        fh.write((GOLDEN_LOG[2][20:] + "\n" + "\n".join(GOLDEN_LOG[3:]) + "\n").encode())
    query = start_tail_load(spark, scratch + "/live/**/access.log", store.root, checkpoint,
                            root=scratch + "/live", processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    traffic = store.read("traffic")
    assert traffic.count() == 6 and traffic.agg(F.sum("sizeinbytes")).first()[0] == 6300
    assert {r["numproxy"] for r in traffic.collect()} == {3}


def _rows(reader, parts):
    return [tuple(row.values()) for part in parts for batch in reader.read(part) for row in batch.to_pylist()]


@pytest.mark.parametrize("polled_between", [True, False])
def test_tail_loses_no_line_when_the_log_is_rotated(scratch, polled_between):
    folder = scratch + "/r/proxy5"
    live = folder + "/access.log"
    _write(folder + "/access.log-1", ["archived before the tail began"])
    _write(live, [f"old {i}" for i in range(10)])
    reader = LogTailReader({"path": scratch + "/r/**/access.log", "root": scratch + "/r"})
    seen, at = [], reader.initialOffset()

    def poll():
        nonlocal at
        end = reader.latestOffset()
        seen.extend(_rows(reader, reader.partitions(at, end)))
        at = end

    poll()
    _write(live, [f"old {i}" for i in range(10, 30)], mode="ab")
    planned = reader.partitions(at, reader.latestOffset())
    os.rename(live, folder + "/access.log-2")
    # a range planned before the rename is read from the renamed file
    assert [r[3] for r in _rows(reader, planned)] == [f"old {i}" for i in range(10, 30)]
    if polled_between:
        poll()  # while no file has the live name
    _write(live, ["new 0"])
    if polled_between:
        poll()
    _write(live, [f"new {i}" for i in range(1, 40)], mode="ab")
    poll()
    poll()
    assert sorted(r[3] for r in seen) == sorted([f"old {i}" for i in range(30)] + [f"new {i}" for i in range(40)])
    assert {r[1] for r in seen} == {"/proxy5/access.log"}


def _polls(reader):
    """A function that polls the reader, as a stream does, and returns the new rows."""
    at = reader.initialOffset()

    def poll():
        nonlocal at
        start, at = at, reader.latestOffset()
        return _rows(reader, reader.partitions(start, at))

    return poll


@pytest.mark.parametrize("log_at_first", [True, False])
def test_tail_reads_logs_created_and_rotated_between_polls(scratch, log_at_first):
    folder = scratch + "/r/proxy5"
    live = folder + "/access.log"
    os.makedirs(folder)
    if log_at_first:
        _write(folder + "/access.log-0", ["archived before the tail began"])
        _write(live, ["first 0"])
    poll = _polls(LogTailReader({"path": scratch + "/r/**/access.log", "root": scratch + "/r"}))
    assert [r[3] for r in poll()] == ["first 0"] * log_at_first
    for n in (1, 2):
        if os.path.exists(live):
            os.rename(live, f"{folder}/access.log-{n}")
        _write(live, [f"log {n} line {i}" for i in range(20)])
    os.rename(live, folder + "/access.log-3")
    _write(folder + "/access.log-4.gz", ["compressed"])
    _write(folder + "/access.log.lock", ["not a log"])
    rows = poll()
    assert sorted(r[3] for r in rows) == sorted(f"log {n} line {i}" for n in (1, 2) for i in range(20))
    assert {r[1] for r in rows} == {"/proxy5/access.log"}
    assert poll() == []


def test_tail_reads_only_the_rest_of_a_log_copied_and_emptied(scratch):
    live = scratch + "/r/proxy5/access.log"
    _write(live, ["old 0", "old 1"])
    poll = _polls(LogTailReader({"path": scratch + "/r/**/access.log", "root": scratch + "/r"}))
    assert [r[3] for r in poll()] == ["old 0", "old 1"]
    _write(live + ".1", ["old 0", "old 1", "old 2"])
    _write(live, ["new 0"])
    assert sorted(r[3] for r in poll()) == ["new 0", "old 2"]


def test_tail_reads_a_long_append_in_several_tasks():
    parts = LogTailReader({"path": "/logs/access.log"}).partitions({}, {"files": {"key": ["/logs/access.log", 50_000_000, True]}})
    assert len(parts) == 3 and parts[-1].end == 50_000_000


def test_tail_decodes_each_line_by_itself(scratch, monkeypatch):
    """The bytes are made up: characters cut short, and lone carriage returns."""
    monkeypatch.setattr("trafficlake.streaming.tail.BATCH_BYTES", 8)
    lines = [b"a\xe2\x82", b"", b"\r", "\u043f\u0440\u0438\u0432\u0435\u0442".encode(), b"b\rc\r\r", b"\xff\x85d\x0c"]
    path = f"{scratch}/access.log"
    with open(path, "wb") as fh:
        fh.write(b"\n".join(lines) + b"\nunfinished")
    reader = LogTailReader({"path": path})
    batches = [b for part in reader.partitions({}, reader.latestOffset()) for b in reader.read(part)]
    assert len(batches) > 1
    got = [(row["offset"], row["value"]) for b in batches for row in b.to_pylist()]
    assert got == [(sum(len(x) + 1 for x in lines[:i]), line.removesuffix(b"\r").decode(errors="replace"))
                   for i, line in enumerate(lines)]


def test_tail_ranges_deliver_each_complete_line_once(scratch):
    path = scratch + "/t/proxy5/access.log"
    lines = [f"line {i} " + "x" * (i % 17) for i in range(200)] + ["crlf line\r", "", "last"]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(("\n".join(lines) + "\n").encode())
        fh.write(b"partial line without end")
    reader = LogTailReader({"path": scratch + "/t/**/access.log", "root": scratch + "/t", "rangeBytes": "37"})
    start, end = reader.initialOffset(), reader.latestOffset()
    parts = reader.partitions(start, end)
    assert len(parts) > 10
    rows = _rows(reader, parts)
    assert [r[3] for r in rows] == [v[:-1] if v.endswith("\r") else v for v in lines]
    assert {r[0] for r in rows} == {5} and {r[1] for r in rows} == {"/proxy5/access.log"}
    assert [r[2] for r in rows] == sorted(r[2] for r in rows)
    with open(path, "ab") as fh:
        fh.write(b" now ended\nnext\n")
    more = _rows(reader, reader.partitions(end, reader.latestOffset()))
    assert [r[3] for r in more] == ["partial line without end now ended", "next"]
