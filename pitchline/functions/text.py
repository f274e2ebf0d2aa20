"""Whitespace handling for team, tournament and venue names.

Names arrive with stray whitespace of many kinds: ASCII spaces, tabs, line
breaks, no-break spaces and other Unicode space separators. Spark's ``\\s``
and ``trim`` only know ASCII whitespace, so the character class below spells
out every character that Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every whitespace character: tab to carriage return, the four information
# separators, next-line, and all Unicode space, line and paragraph separators.
WHITESPACE_CLASS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def strip_whitespace(col: Column | str) -> Column:
    """Remove every whitespace character anywhere in a string; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, WHITESPACE_CLASS + "+", "")


def trim_whitespace(col: Column | str) -> Column:
    """Remove whitespace at both ends only, keeping inner spaces."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"
    return F.regexp_replace(c, pattern, "")


def clean_string_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip all whitespace from the given string columns, or from every one.

    Column order and the other columns are unchanged.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    present = set(df.columns)
    return df.withColumns({c: strip_whitespace(c) for c in columns if c in present})
