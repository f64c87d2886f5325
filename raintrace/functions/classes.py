"""Fixed classes and display text: rain classes, dry/rainy split, geometric
histogram bins, clipping, number/date text and epoch seconds.

Fixed dimensions are literal arrays (``spine``) exploded next to a per-group
map of counts, so every class shows up without joining two data sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rain classes by rainfall r (mm): r <= 0, r < 5, r < 10, otherwise; with ordinals.
RAIN_CLASSES = [("0", 1), ("1–5", 2), ("5–10", 3), (">10", 4)]

# Histogram edges (result units): 0, 0.0125 doubling up to 409.6, then 1000.
HIST_EDGES = [0.0] + [0.0125 * 2 ** i for i in range(16)] + [1000.0]


def _edge_text(e: float) -> str:
    return f"{e:g}"


HIST_BINS = [(i, f"{_edge_text(HIST_EDGES[i - 1])} - {_edge_text(HIST_EDGES[i])}") for i in range(1, len(HIST_EDGES))]


def rain_class(r: Column) -> Column:
    """'0' for r <= 0, '1–5' below 5, '5–10' below 10, else '>10'."""
    return (F.when(r <= 0, F.lit("0")).when(r < 5, F.lit("1–5")).when(r < 10, F.lit("5–10"))
            .otherwise(F.lit(">10")))


def dry_or_rainy(r: Column, threshold: float) -> Column:
    return F.when(r < F.lit(float(threshold)), F.lit("Dry")).otherwise(F.lit("Rainy"))


def histogram_bin(v: Column) -> Column:
    """Bin 1..17 over right-closed intervals (bin 1 also holds 0); null outside [0, 1000]."""
    out = F.when((v < 0) | v.isNull(), F.lit(None).cast("int"))
    for i in range(1, len(HIST_EDGES)):
        out = out.when(v <= F.lit(HIST_EDGES[i]), F.lit(i))
    return out


def spine(items: Sequence[dict]) -> Column:
    """A literal array of structs, one per member of a fixed dimension."""
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in item.items()]) for item in items])


def complete_per_group(df: DataFrame, by: Sequence[str], key: str, members: Sequence[dict],
                       values: Sequence[str]) -> DataFrame:
    """Every member of a fixed dimension for each group of ``by`` (one row per
    group when ``by`` is empty), with ``values`` looked up from ``df`` (one row per
    group and ``key``) and null where absent."""
    packed = df.groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col(key), F.struct(*[F.col(v) for v in values])))).alias("__m"))
    expanded = packed.select(*by, "__m", F.explode(spine(members)).alias("__s"))
    looked = F.element_at(F.col("__m"), F.col(f"__s.{key}"))
    return expanded.select(*by, "__s.*", *[looked[v].alias(v) for v in values])


def class_label(cls: Column, n: Column) -> Column:
    return F.concat(cls, F.lit(" (n="), n.cast("string"), F.lit(")"))


def thousands_text(n: Column) -> Column:
    """Integer with ',' between groups of three digits, or an em dash when missing."""
    return F.coalesce(F.format_number(n.cast("bigint"), 0), F.lit("—"))


def day_text(ts: Column) -> Column:
    """English 'Mon dd, yyyy', or an em dash when missing."""
    return F.coalesce(F.date_format(ts, "MMM dd, yyyy"), F.lit("—"))


def three_decimals(v: Column) -> Column:
    """Rounded half away from zero to 3 decimals and written with exactly three."""
    return F.format_string("%.3f", F.round(v, 3))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a timestamp read without zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def month_name(m: Column) -> Column:
    return F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM")
