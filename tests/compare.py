"""Frame comparison for tests: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

from tillroll.sources.tables import SOURCE_TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    data = [tuple(r) for r in df.collect()]
    return df.columns, rows(pd.DataFrame(data, columns=df.columns, dtype=object))


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    data = cur.fetchall()
    return cols, rows(pd.DataFrame(data, columns=cols, dtype=object))


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the first differences."""
    sc, sr = spark_rows(df)
    dc, dr = duck_rows(con, sql)
    if sc != dc:
        return f"columns differ: {sc} vs {dc}"
    if sr == dr:
        return None
    s_only = [r for r in sr if r not in set(dr)][:limit]
    d_only = [r for r in dr if r not in set(sr)][:limit]
    return f"rows {len(sr)} vs {len(dr)}; spark only {s_only}; sql only {d_only}"
