"""Compare a Spark job with its reference SQL run by DuckDB."""

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["access_lines", "traffic", "quick_rollup", "dim_login", "dim_ipaddress",
          "dim_httpstatus", "run_log", "rejects"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.001")))
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(columns, rows, order):
    index = [columns.index(c) for c in order]
    return Counter(tuple(normalise(row[i]) for i in index) for row in rows)


def compare(df, folder: str, sql: str):
    """Return (ok, message): same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if sorted(s_cols) != sorted(d_cols):
        return False, f"columns differ: spark={s_cols} sql={d_cols}"
    a = as_multiset(s_cols, s_rows, s_cols)
    b = as_multiset(d_cols, d_rows, s_cols)
    if a == b:
        return True, f"{len(s_rows)} rows"
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return False, (f"rows differ: spark={len(s_rows)} sql={len(d_rows)}; "
                   f"only spark: {only_a}; only sql: {only_b}")
