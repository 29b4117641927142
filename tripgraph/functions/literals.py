"""Render values as Python literals, the way a printed ``Row(...)`` shows them.

Strings use single quotes, or double quotes when they hold a single quote and
no double quote; backslash, the chosen quote and non-printable characters are
escaped; printable non-ASCII characters stay as they are. Integers print in
decimal and NULL prints as ``None``.

The escaping rules (quote choice, which characters are printable) are those
of the language's own ``repr``, so the rendering is an Arrow-batched pandas UDF.
It runs only on report outputs, which hold one line per result row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

@F.pandas_udf(T.StringType())
def _python_literal(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else repr(v))


def string_literal(col: Column | str) -> Column:
    """A string column as a quoted literal; NULL becomes ``None``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_python_literal(col), F.lit("None"))


def integer_literal(col: Column | str) -> Column:
    """An integer column in decimal; NULL becomes ``None``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.cast("string"), F.lit("None"))


def row_line(**fields: Column) -> Column:
    """``Row(name=<literal>, ...)`` from already rendered literal columns, in order."""
    parts: list[Column] = [F.lit("Row(")]
    for i, (name, rendered) in enumerate(fields.items()):
        parts.append(F.lit(("" if i == 0 else ", ") + name + "="))
        parts.append(rendered)
    parts.append(F.lit(")"))
    return F.concat(*parts)
