"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["price_records", "price_record_fixes", "feed_lines", "price_requests",
          "record_verdicts", "negotiation_replies", "alert_lists", "exchange_rates", "embeddings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare(spark_df, con, sql: str, tol: float = 1e-6) -> tuple[bool, str]:
    """Order-insensitive comparison of a Spark result with DuckDB's answer to ``sql``."""
    expected = con.execute(sql).fetchall()
    exp_cols = [d[0] for d in con.description]
    got = rows_of_spark(spark_df)
    if list(spark_df.columns) != exp_cols:
        return False, f"columns differ: {spark_df.columns} vs {exp_cols}"
    if len(got) != len(expected):
        return False, f"row count {len(got)} vs {len(expected)}"

    def key(row):
        return tuple((0, "") if _norm(v) is None else (1, str(round(v, 4)) if isinstance(_norm(v), float) else str(_norm(v)))
                     for v in row)

    got_s, exp_s = sorted(got, key=key), sorted(expected, key=key)
    for g, e in zip(got_s, exp_s):
        if len(g) != len(e) or not all(_close(x, y, tol) for x, y in zip(g, e)):
            return False, f"row differs: {g} vs {e}"
    return True, f"{len(got)} rows match"
