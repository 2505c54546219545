"""Helpers to compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

TABLES = [
    "meter_readings", "meter_channels", "study_groups", "site_points", "municipal_bounds",
    "channel_links", "recorder_installs", "survey_questions", "respondents", "answer_numbers",
    "answer_texts", "answer_blobs",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> tuple[list, list]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, round(v, 3))
    if isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (datetime, date)):
        return (3, v.isoformat())
    return (4, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, (datetime, date)) and isinstance(b, (datetime, date)):
        return a.isoformat() == b.isoformat()
    return str(a) == str(b)


def ordered(rows, columns) -> list:
    rows = [tuple(r[c] for c in columns) for r in rows]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """Same multiset of rows, floats equal to 1e-7 relative; columns matched by name."""
    cols, drows = duckdb_rows(folder, sql)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return False, f"columns missing from Spark result: {missing}"
    a = ordered([r.asDict() for r in spark_df.collect()], cols)
    b = ordered([dict(zip(cols, r)) for r in drows], cols)
    if len(a) != len(b):
        return False, f"spark {len(a)} rows, sql {len(b)} rows"
    for ra, rb in zip(a, b):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: spark {ra} sql {rb}"
    return True, f"{len(a)} rows"
