"""CSV record Column builders for archived sheet lines.

A line is split into raw fields with one regular expression (comma separated,
double-quote quoting where a quote opens a field), then each field is
unquoted. This keeps the exact field count, which ``from_csv`` hides by
padding short records with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading comma: a quoted run (with "" as an escaped quote,
# and what follows it) or any text up to the next comma. The possessive loops never
# backtrack, so the length of a field has no effect on the stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
QUOTED_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def csv_fields(line: Column | str) -> Column:
    """The unquoted fields of one CSV record, as an array of strings."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(QUOTED_PATTERN), F.concat(inner, F.regexp_extract(field, QUOTED_PATTERN, 2))).otherwise(field)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a record, null when the record is shorter."""
    return F.get(fields, i)
