"""Shared test helpers: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

TABLES = ("feed_lines", "relay_lines", "redirects", "embed_replies", "board_updates")
# Columns holding JSON text; they compare as parsed JSON, not as text.
JSON_COLUMNS = {"payload", "videos"}


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names)


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if column in JSON_COLUMNS and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return json.dumps(list(value))
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, int):
        return int(value)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NA or v is pd.NaT) else v, c) for v, c in zip(rec, columns)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_norm(r[c], c) for c in columns))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_side: list[tuple], duck_side: list[tuple], limit: int = 5) -> str:
    """Empty when both multisets are equal, else a short description of the differences."""
    from collections import Counter

    a, b = Counter(spark_side), Counter(duck_side)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"spark={len(spark_side)} reference={len(duck_side)}\n only spark: {only_a}\n only reference: {only_b}"
