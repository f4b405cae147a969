"""Key Column builders: session keys, lap ids and archive paths.

Spark's ``concat_ws`` skips null arguments, which would silently build a
shorter key; these builders return null when any part is null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def join_key(*parts: Column | str, sep: str = "_") -> Column:
    """Parts joined by ``sep``; null when any part is null."""
    cols = [_c(p).cast("string") for p in parts]
    return F.concat(*[x for c in cols for x in (c, F.lit(sep))][:-1])


def key_parts(col: Column | str, sep: str = "_") -> Column:
    """All parts of a key split on ``sep``; empty parts count as parts."""
    return F.split(_c(col), sep, -1)


def is_session_key(col: Column | str) -> Column:
    """True when the key splits on '_' into exactly three parts (year, event, type)."""
    return F.coalesce(F.size(key_parts(col)) == 3, F.lit(False))


def archive_path(root: str, year: Column | str, event: Column | str,
                 session_type: Column | str) -> Column:
    """Archive file of a session: ``root/year/event/session_type.csv``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), _c(year), F.lit("/"), _c(event),
                    F.lit("/"), _c(session_type), F.lit(".csv"))
