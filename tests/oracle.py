"""Run a job and the DuckDB SQL stated beside it over the same tables and compare rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "manifest",
    "corpus_lines",
    "analysis_requests",
    "binary_lexicon",
    "weighted_lexicon",
    "emotion_lexicon",
    "editions",
    "edition_lines",
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def same_rows(df, con, sql) -> tuple[bool, str]:
    cols = df.columns
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())
    if got == want:
        return True, ""
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"job-only {extra}; sql-only {missing}; job {sum(got.values())} sql {sum(want.values())}"
