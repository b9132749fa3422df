"""Copies made by log rotation, checked against a comparison of all lengths."""

import random

from tests.conftest import data_dir
from trafficlake import schemas
from trafficlake.operators.rotation import remove_rotation_copies
from trafficlake.plans import jobs


def without_copies(rows):
    files = {}
    for row in sorted(rows, key=lambda r: r[:3]):
        files.setdefault(row[0], {}).setdefault(row[1], []).append(row)
    kept = []
    for proxy in files.values():
        before = []
        for name in sorted(proxy, key=lambda n: n.encode()):
            values = [row[3] for row in proxy[name]]
            copied = max(m for m in range(min(len(before), len(values)) + 1) if before[len(before) - m:] == values[:m])
            kept += proxy[name][copied:]
            before = values
    return sorted(kept)


def check(spark, rows):
    got = remove_rotation_copies(spark.createDataFrame(rows, schemas.LINES).repartition(7))
    assert got.schema.names == schemas.columns(schemas.LINES)
    assert sorted(map(tuple, got.collect())) == without_copies(rows)


def numbered(proxy, name, values, first=1, step=1):
    return [(proxy, name, first + step * i, value) for i, value in enumerate(values)]


def test_overlaps_of_every_kind(spark):
    """Made-up lines: none, one, all copied, repeated lines, near misses."""
    cases = [("ab", "cd"), ("ab", "bc"), ("abc", "abc"), ("abc", "bc"), ("bc", "abc"), ("aaaa", "aaab"), ("aaa", "aaaaaa"),
             ("abab", "ababab"), ("xabcab", "abcabx"), ("ab", "ba"), ("a", "A"), ("abcab", "abd")]
    rows = []
    for proxy, (one, two) in enumerate(cases):
        rows += numbered(proxy, "/log-1", one) + numbered(proxy, "/log-2", two, first=5, step=3)
    rows += numbered(50, "/a", ["", " ", "x\r"]) + numbered(50, "/b", ["", " ", "x"]) + numbered(50, "/B", ["x\r", "q"])
    rows += numbered(51, "/only", "aa")
    check(spark, rows)


def test_chains_of_repeating_files(spark):
    rng, rows = random.Random(8), []
    for proxy in range(40):
        end = []
        for number in range(4):
            copied = end[len(end) - rng.randint(0, len(end)):] if end else []
            end = copied + rng.choices("ab" if proxy % 2 else "abcdefgh", k=rng.randint(1, 60))
            rows += numbered(proxy, f"/var/log-{number}", end)
    check(spark, rows)
    check(spark, [])


def test_given_lines(spark):
    folder = f"{data_dir()}/sf0.001"
    lines = spark.read.parquet(f"{folder}/access_lines.parquet").select(*schemas.columns(schemas.LINES))
    rows = list(map(tuple, lines.collect()))
    got = sorted(map(tuple, jobs.remove_rotation_copies(spark, folder).collect()))
    assert got == without_copies(rows) and len(got) < len(rows)


def test_files_are_compared_once(spark):
    """Made-up lines.  Later steps must not repeat the comparison."""
    lines = spark.createDataFrame(numbered(1, "/log-1", "ab") + numbered(1, "/log-2", "bc"), schemas.LINES)
    plan = remove_rotation_copies(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan
