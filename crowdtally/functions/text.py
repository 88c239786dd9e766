"""Token and rendering expressions.

Word jobs split a line at the single space U+0020 only.  Leading and inner empty tokens stay,
trailing ones go; an empty line is one empty token and a line of spaces has none.  Tabs, no-break
spaces and every other character stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c: Column | str = "value") -> Column:
    """Array of the space-separated tokens of a line (see the module rules)."""
    line = _col(c)
    no_trailing = F.rtrim(line)  # rtrim removes only U+0020
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(no_trailing == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(no_trailing, " ", -1))
    )


def source_kind(c: Column | str = "source") -> Column:
    """The text between the first and second '/' of a file name, or the whole name without two."""
    parts = F.split(_col(c), "/", -1)
    return F.when(F.size(parts) >= 3, parts.getItem(1)).otherwise(_col(c))


def tuple_line(*cols: Column | str) -> Column:
    """'(a,b,...)' text with no quoting; a NULL field is written as 'null'."""
    fields = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))
