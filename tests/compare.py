"""Running reference SQL in DuckDB and comparing it with a Spark result."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from pathlib import Path

import duckdb


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; set by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def _json(v):
    if isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def normalized_rows(rows, columns, digits: int = 6, json_columns=()) -> Counter:
    out = Counter()
    for r in rows:
        values = r.asDict(recursive=True) if hasattr(r, "asDict") else dict(zip(columns, r))
        out[tuple(_norm(_json(values[c]) if c in json_columns else values[c], digits)
                  for c in columns)] += 1
    return out


def compare(spark_df, con, sql: str, digits: int = 6, json_columns=()) -> tuple[bool, str]:
    """Compare a Spark result with DuckDB SQL as multisets of rounded rows.

    Columns named in ``json_columns`` hold JSON text and are compared parsed.
    """
    columns = spark_df.columns
    got = normalized_rows(spark_df.collect(), columns, digits, json_columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    if [n.lower() for n in names] != [c.lower() for c in columns]:
        return False, f"columns differ: spark {columns} sql {names}"
    want = normalized_rows(want_rows, columns, digits, json_columns)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    only_spark = list((got - want).items())[:5]
    only_sql = list((want - got).items())[:5]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"only in spark: {only_spark}; only in sql: {only_sql}")
