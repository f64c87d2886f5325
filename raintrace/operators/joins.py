"""Generic joins with explicit handling of name clashes and required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KINDS = ("left", "right", "outer", "inner")


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Fail early, at plan time, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def merge(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left",
          suffixes: tuple[str, str] = ("", "_right")) -> DataFrame:
    """Equi-join on differently named keys, keeping both key columns.

    Other columns present on both sides get ``suffixes`` (left, right).  Null
    keys match nothing, as in SQL; join with ``operators.dedup.join_null_safe``
    when nulls should pair.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"how must be one of {JOIN_KINDS}, not {how!r}")
    require_columns(left, [left_key], "left side")
    require_columns(right, [right_key], "right side")
    shared = (set(left.columns) & set(right.columns)) - ({left_key} if left_key == right_key else set())
    lsuf, rsuf = suffixes
    lcols = {c: (c + lsuf if c in shared else c) for c in left.columns}
    rcols = {c: (c + rsuf if c in shared or (c == right_key and c == left_key) else c) for c in right.columns}
    if left_key == right_key:
        rcols[right_key] = right_key + (rsuf or "_right")
        lcols[left_key] = left_key
    lhs = left.select(*[F.col(c).alias(n) for c, n in lcols.items()])
    rhs = right.select(*[F.col(c).alias(n) for c, n in rcols.items()])
    return lhs.join(rhs, lhs[lcols[left_key]] == rhs[rcols[right_key]], how)
