"""Deterministic arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 100_000


def deterministic_sum(value: Column) -> Column:
    """Sum to five decimal places using fixed-point integers, so the result is independent of row order."""
    return F.sum(F.rint(value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
