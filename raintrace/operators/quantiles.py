"""Exact and approximate quantiles that scale.

Exact percentiles first collapse rows to ``(group, value, count)`` -- a hash
aggregate with map-side combine -- and then run ``percentile(value, p, count)``
over the distinct values only.  No task ever holds more than the distinct
values of one group, and a hot group with many repeated values costs little.
Interpolation is linear between closest ranks (position ``p * (n - 1)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FREQ = "__freq"


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      out: str = "q", count_out: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Per group of ``by``: array ``out`` of exact percentiles of non-null ``value``.

    With ``count_out`` the number of non-null values is added; ``extra`` are more
    aggregates over the distinct values (``value`` and the row count column
    ``__freq`` are available to them).  Groups whose values are all null are
    absent, except for the global case (no ``by``), which always has one row.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*by, value).agg(F.count(F.lit(1)).alias(_FREQ)))
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    aggs = [F.percentile(F.col(value), probs_col, F.col(_FREQ)).alias(out)]
    if count_out:
        aggs.append(F.coalesce(F.sum(_FREQ), F.lit(0)).cast("bigint").alias(count_out))
    return counted.groupBy(*by).agg(*aggs, *extra)


def approx_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                       out: str = "q", accuracy: int = 10_000) -> DataFrame:
    """Per group: approximate percentiles, each an input value whose rank is within
    ``n / accuracy`` of the target rank (Greenwald-Khanna sketch, mergeable)."""
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by).agg(F.percentile_approx(F.col(value), probs_col, accuracy).alias(out)))


def fence_bounds(q1: Column, q3: Column, multiplier: float) -> tuple[Column, Column]:
    """Tukey-style fences ``[q1 - t*IQR, q3 + t*IQR]``."""
    iqr = q3 - q1
    return q1 - F.lit(float(multiplier)) * iqr, q3 + F.lit(float(multiplier)) * iqr


def global_fences(values: DataFrame, value: str, multiplier: float, approximate: bool = False) -> Column:
    """A scalar-subquery struct ``(q1, q3, lo, hi)`` of fences over all non-null ``value``.

    The result is a one-row aggregate evaluated once and inlined into the outer
    plan, so the filter using it needs neither a join nor a driver round trip
    in user code.
    """
    q = (approx_percentiles(values, value, [0.25, 0.75]) if approximate
         else exact_percentiles(values, value, [0.25, 0.75]))
    lo, hi = fence_bounds(F.col("q")[0], F.col("q")[1], multiplier)
    return q.select(F.struct(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"),
                             lo.alias("lo"), hi.alias("hi"))).scalar()
