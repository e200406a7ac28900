"""VARCHAR width recommendations for users who copy staged tables into a database."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate widths, and the required width as a percentage of the longest value's length.
VARCHAR_WIDTHS = (50, 100, 255, 500, 1000, 2000, 4000)
HEADROOM_PERCENT = 130


def recommended_width(max_len: Column) -> Column:
    """Return the smallest width that fits ``max_len`` plus headroom, or null (unbounded) if none does."""
    required_width = F.floor(max_len.cast("bigint") * HEADROOM_PERCENT / 100)
    return F.array_min(
        F.filter(F.lit(list(VARCHAR_WIDTHS)), lambda width: width >= required_width)
    )
