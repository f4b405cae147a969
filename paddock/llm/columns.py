"""Column expressions for arrays and character positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def running_totals(numbers: Column) -> Column:
    """Running sums of an array, chunk by chunk, so that long arrays stay cheap."""
    def chunked(x: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / _CHUNK).cast("int")),
                             lambda c: total(F.slice(x, c * _CHUNK + 1, F.lit(_CHUNK))))

        def up_to(sums: Column, i: Column) -> Column:
            chunk = F.floor(i / _CHUNK).cast("int")
            return total(F.slice(sums, F.lit(1), chunk)) + total(F.slice(x, chunk * _CHUNK + 1, i % _CHUNK + 1))

        return let(chunks, lambda sums: F.transform(x, lambda _, i: up_to(sums, i)))

    return let(numbers, lambda x: F.when(F.size(x) == 0, F.array().cast("array<bigint>")).otherwise(chunked(x)))
