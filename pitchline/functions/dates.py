"""Parsing of date text written in several formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in order: a guard pattern on the whole text and
# the Spark datetime pattern that parses it.
RATING_DATE_FORMATS: list[tuple[str, str]] = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
]


def parse_mixed_date(text: Column | str, formats: Sequence[tuple[str, str]] = RATING_DATE_FORMATS) -> Column:
    """Parse text with the first format whose guard matches.

    Text that fits no format, or names no real calendar day (such as
    February 30), gives NULL instead of raising.
    """
    t = F.col(text) if isinstance(text, str) else text
    expr = None
    for guard, pattern in formats:
        parsed = F.try_to_date(t, pattern)
        expr = F.when(t.rlike(guard), parsed) if expr is None else expr.when(t.rlike(guard), parsed)
    return expr.otherwise(F.lit(None).cast("date"))
