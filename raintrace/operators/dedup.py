"""Ordered de-duplication: keep one row per key chosen by an explicit order.

``dropDuplicates`` keeps an arbitrary row, so it is never used where the kept
row matters.  A grouped ``min`` over the row struct, in an explicit order,
picks the row; null key parts compare equal because grouping treats nulls as
one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__kept_row"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  count_col: str | None = None) -> DataFrame:
    """One row per ``keys`` value: the row with the smallest ``order`` tuple
    (nulls first).  Columns keep their names and order; with ``count_col`` the
    number of input rows carrying the key is added.  Of rows that tie, the one
    with the smallest other columns is kept.

    A grouped ``min`` over the row struct, which starts with the order and holds
    each column once, aggregated partially before the shuffle: however many
    copies one key has, each map task sends one row for it, so a key holding a
    large share of the input never lands whole in one task.
    """
    first = [F.col(c) if isinstance(c, str) else c.alias(f"__order{i}") for i, c in enumerate(order)]
    ordered = [c for c in order if isinstance(c, str)]
    aggs = [F.min(F.struct(*first, *[c for c in df.columns if c not in keys and c not in ordered])).alias(_ROW)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in df.columns]
    if count_col:
        cols.append(F.col(count_col))
    return grouped.select(*cols)


def best_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``rank`` tuple is smallest (write descending
    preferences as negated or flagged columns).  Same shape as the input."""
    return first_per_key(df, keys, rank)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null (a null key part is a value of its own)."""
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
