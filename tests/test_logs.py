from decimal import Decimal

from trafficlake.operators import logs
from tests.fixtures import GOLDEN_LOG, lines_df

BASE = GOLDEN_LOG[0]


def test_golden_log_parses(spark):
    rows = logs.parse_access_log(lines_df(spark, GOLDEN_LOG)).orderBy("line_no").collect()
    assert len(rows) == 6
    first = rows[0]
    assert first["date"] == Decimal("1704067200.000")
    assert (first["ipaddress"], first["httpstatus"], first["sizeinbytes"], first["method"],
            first["site"], first["login"], first["mime"]) == (
        "10.0.0.1", "TCP_TUNNEL/200", 100, "CONNECT", "www.example.com:443", "alice", "-")
    assert rows[4]["site"] == "http://www.example.org/it&quots"
    assert rows[5]["date"] == Decimal("1704153700.250")


def test_dirty_lines(spark):
    fields = BASE.split(" ")
    long_url = "http://example.com/" + "x" * 70000
    values = [
        "",                                        # 1 empty: skipped
        "   ",                                     # 2 only spaces
        " ".join(fields[:9]),                      # 3 nine fields
        BASE + " extra more",                      # 4 twelve fields: accepted
        "\t " + BASE.replace(" ", " \t"),     # 5 odd separators: accepted
        BASE + "\r",                               # 6 CRLF: accepted
        " ".join(["abc"] + fields[1:]),            # 7 bad date
        " ".join(fields[:4] + ["-"] + fields[5:]),     # 8 bad size
        " ".join(fields[:4] + ["12.5"] + fields[5:]),  # 9 bad size
        " ".join(fields[:4] + ["-1"] + fields[5:]),    # 10 negative size: accepted
        " ".join(fields[:6] + [long_url] + fields[7:]),  # 11 very long URL: accepted
        " ".join(["1772.4e6"] + fields[1:]),       # 12 bad date
        " ".join(fields[:4] + ["99999999999999999999"] + fields[5:]),  # 13 overflows bigint
        "\r",                                      # 14 empty after CR removal
        " ".join(["12345678901"] + fields[1:]),    # 15 eleven digits
        " ".join(["1704067200.1234"] + fields[1:]),  # 16 four decimals
    ]
    classified = {r["line_no"]: (r["status"], r["reason"])
                  for r in logs.classify_lines(lines_df(spark, values)).collect()}
    assert classified == {
        1: ("blank", None), 2: ("rejected", "too_few_fields"), 3: ("rejected", "too_few_fields"),
        4: ("accepted", None), 5: ("accepted", None), 6: ("accepted", None),
        7: ("rejected", "bad_date"), 8: ("rejected", "bad_size"), 9: ("rejected", "bad_size"),
        10: ("accepted", None), 11: ("accepted", None), 12: ("rejected", "bad_date"),
        13: ("rejected", "bad_size"), 14: ("blank", None), 15: ("rejected", "bad_date"),
        16: ("rejected", "bad_date"),
    }
    parsed = {r["line_no"]: r for r in logs.parse_access_log(lines_df(spark, values)).collect()}
    assert parsed[11]["site"] == long_url
    assert parsed[5]["mime"] == "-" and parsed[6]["mime"] == "-"
    assert parsed[10]["sizeinbytes"] == -1
    rejects = logs.split_rejects(lines_df(spark, values)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rejects] == [2, 3, 7, 8, 9, 12, 13, 15, 16]
    assert rejects[0]["value"] == "   "


def test_reject_values_keep_quotes(spark):
    bad = "abc 1 2 3 4 it's"
    rows = logs.split_rejects(lines_df(spark, [bad + "\r"])).collect()
    assert rows[0]["value"] == bad and rows[0]["reason"] == "too_few_fields"


def test_drop_blank_lines_keeps_blanks_of_spaces(spark):
    rows = logs.drop_blank_lines(lines_df(spark, ["", "\r", " ", "a\r", "\t"])).orderBy("line_no").collect()
    assert [(r["line_no"], r["value"]) for r in rows] == [(3, " "), (4, "a"), (5, "\t")]
