"""Picking one record per key.

Dimension records keep the first landed version and fact corrections keep the
latest one. Both are written as ``min_by`` / ``max_by`` aggregates rather than
a ``row_number`` window: aggregates combine map-side before the shuffle, so a
key that holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[Column | str]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(cols)])


def pick_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     keep: str = "first", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the one with the smallest (``keep='first'``) or largest
    (``keep='last'``) value of ``order``.

    ``order`` is compared as a struct, field by field, with nulls smallest;
    it should end in a tie-breaker so that the pick is deterministic. The
    result holds ``keys`` plus ``columns`` (default: all other columns).
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    values = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    pick = F.min_by if keep == "first" else F.max_by
    row = F.struct(*[F.col(c) for c in values]) if values else F.lit(None)
    picked = df.groupBy(*keys).agg(pick(row, _order_struct(order)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values])


def nulls_last(col: Column | str) -> list[Column]:
    """Order fields that put nulls after every value when used with ``keep='first'``."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]
