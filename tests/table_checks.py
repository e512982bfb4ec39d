"""Helpers shared by the tests: the folder of test tables and comparison with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

from tidemark.schemas import LANDED


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over the landed tables of a folder, registered under their names."""
    con = duckdb.connect()
    for name in LANDED:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in tuple(r)) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected_rows) -> None:
    got = normalized(spark_df.collect())
    want = normalized(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    assert got == want
