"""Helpers shared by the tests: data folders, DuckDB reference runs, frame comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("loss_sheet", "primary_sheet", "carbon_sheet", "loss_revisions", "member_list",
          "name_aliases")


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale inside the test-data root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def run_sql(source_dir: str, sql: str) -> pd.DataFrame:
    return duck(source_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        a, b = pd.Timestamp(a), pd.Timestamp(b)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        a = a.replace(tzinfo=None)
        b = b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9):
    """Compare a Spark result with a pandas frame, column by column, as row multisets."""
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key(_round_floats(r)))
        want = sorted(want, key=lambda r: _key(_round_floats(r)))
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b, rel=rel), f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"


def _round_floats(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)
