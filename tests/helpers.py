"""Brute-force references built with DuckDB and pandas over the same tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("layouts", "stations", "archive_files", "pressure_lines", "temperature_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con


def reference_rows(root: str, dataset: str) -> pd.DataFrame:
    """The tolerant load of one dataset computed by the reference SQL."""
    from eraweave.plans import loads

    sql = loads.LOAD_PRESSURE_WITH_REJECTS_SQL if dataset == "pressure" else loads.LOAD_TEMPERATURE_WITH_REJECTS_SQL
    return duck(root).sql(sql).df()


def reference_merged(root: str, dataset: str) -> pd.DataFrame:
    """Latest delivery per station day, by sorting all dated rows."""
    from eraweave.plans import loads

    sql = loads.ACCEPTED_PRESSURE_SQL if dataset == "pressure" else loads.ACCEPTED_TEMPERATURE_SQL
    rows = duck(root).sql(sql).df()
    rows = rows[rows["obs_date"].notna()]
    rows = rows.sort_values(["station", "obs_date", "received_at", "file_path", "line_no"])
    return rows.groupby(["station", "obs_date"], as_index=False).tail(1).reset_index(drop=True)


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _cell(value) -> str:
    if hasattr(value, "tolist") and not isinstance(value, (str, float, int)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return "[" + ", ".join(_cell(v) for v in value) + "]"
    if value is None or pd.isna(value):
        return "<null>"
    if isinstance(value, float):
        value = round(value, 9)
        return str(int(value)) if value.is_integer() else repr(value)
    if hasattr(value, "date") and not isinstance(value, str):
        return str(value.date()) if hasattr(value, "hour") else str(value)
    return str(value)


def sorted_records(pdf: pd.DataFrame, keys: list[str]) -> list[tuple]:
    """Rows as comparable tuples: NULL spellings unified, floats rounded."""
    return sorted(tuple(_cell(v) for v in row) for row in pdf[keys].itertuples(index=False))
