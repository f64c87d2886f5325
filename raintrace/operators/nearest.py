"""Bounded spatial joins on a sphere: all pairs within a distance, the nearest
one, the k nearest, and inverse-distance weighting -- optionally only between
rows sharing equality keys such as the day.

Spark has no spatial index, so candidate pairs come from an equi-join on grid
cells.  Latitude is cut into bands twice as tall as the bound; each band is
cut into a whole number of longitude cells, at least as wide as half a circle
of that height (wider near the poles, one cell at the pole).
A right-side point lives in its own cell; a left-side point is expanded to the
cells that its circle can touch, about four, computed from its exact longitude
half-width ``asin(sin(rho) / cos(lat))``.  The join is then a hash join on
``(keys..., band, cell)`` followed by the exact haversine test, with no
nested-loop or Cartesian node and work proportional to true neighbours rather
than to the product of the two sides.

The nearest row is first sought in a small circle that holds a few rows where
they lie densely, and further out only for the points that found none there.
So the work per point does not grow with the density of the right side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintrace.functions.geo import EARTH_RADIUS_M, haversine_m
from raintrace.session import run_folder

_BAND, _CELL = "__band", "__cell"
CELL_BOUNDS = 2  # height of a band in bounds
FEW = 4  # right rows that the first circle around a point should hold
WIDER = 3  # times the last bound, for the points that found nothing within it


class Grid:
    """Band/cell arithmetic for one distance bound (metres)."""

    def __init__(self, bound_m: float, radius: float = EARTH_RADIUS_M):
        self.rho = bound_m / radius
        self.rho_deg = math.degrees(self.rho)
        # Band height: the bound rounded up to 0.01 degree, never below it.
        self.band_deg = max(math.ceil(self.rho_deg * 100.0 + 1e-9) / 100.0, 1e-6)
        self.n_bands = int(math.ceil(180.0 / self.band_deg))

    def band(self, lat: Column) -> Column:
        return F.least(F.floor((lat + F.lit(90.0)) / F.lit(self.band_deg)), F.lit(self.n_bands - 1)).cast("int")

    def cells_in_band(self, band: Column) -> Column:
        """Longitude cells of a band, sized for the widest circle whose centre lies
        within one band of it."""
        low = F.lit(-90.0) + band.cast("double") * F.lit(self.band_deg)
        reach = F.least(F.lit(90.0), F.greatest(F.abs(low - F.lit(self.band_deg)),
                                                  F.abs(low + F.lit(2 * self.band_deg))))
        whole = reach + F.lit(self.rho_deg) >= F.lit(90.0)
        width = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(self.rho)) / F.cos(F.radians(reach)))))
        return F.when(whole, F.lit(1)).otherwise(F.greatest(F.lit(1), F.floor(F.lit(360.0) / width))).cast("int")

    def cell(self, lon: Column, band: Column) -> Column:
        n = self.cells_in_band(band)
        return F.pmod(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / n)), n).cast("int")

    def half_width_deg(self, lat: Column) -> Column:
        """Largest longitude difference to any point within the bound, or 180 when
        the circle contains a pole."""
        near_pole = F.abs(lat) + F.lit(self.rho_deg) >= F.lit(90.0)
        span = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(self.rho)) / F.cos(F.radians(lat)))))
        return F.when(near_pole, F.lit(180.0)).otherwise(span * F.lit(1.0 + 1e-9) + F.lit(1e-9))


def _right_cells(right: DataFrame, grid: Grid, lat: str, lon: str) -> DataFrame:
    out = right.withColumn(_BAND, grid.band(F.col(lat)))
    return out.withColumn(_CELL, grid.cell(F.col(lon), F.col(_BAND)))


def _left_cells(left: DataFrame, grid: Grid, circle: Grid, lat: str, lon: str) -> DataFrame:
    """``left`` once per cell of ``grid`` that a circle of the bound of ``circle`` can touch."""
    reach = F.lit(circle.rho_deg * (1 + 1e-9) + 1e-9)
    lowest = F.greatest(F.lit(0), grid.band(F.col(lat) - reach))
    out = left.withColumn(_BAND, F.explode(F.sequence(lowest, F.greatest(lowest, grid.band(F.col(lat) + reach)))))
    out = out.withColumn("__n", grid.cells_in_band(F.col(_BAND)))
    n = F.col("__n")
    width = F.lit(360.0) / n
    half = circle.half_width_deg(F.col(lat))
    lo = F.floor((F.col(lon) + F.lit(180.0) - half) / width).cast("int")
    hi = F.floor((F.col(lon) + F.lit(180.0) + half) / width).cast("int")
    whole = hi - lo + 1 >= n
    out = out.withColumn("__c", F.explode(F.sequence(F.when(whole, F.lit(0)).otherwise(lo),
                                                     F.when(whole, n - 1).otherwise(hi))))
    return out.withColumn(_CELL, F.pmod(F.col("__c"), n)).drop("__n", "__c")


def pairs_within(left: DataFrame, right: DataFrame, bound_m: float, *,
                 left_lat: str, left_lon: str, right_lat: str, right_lon: str,
                 keys: Sequence[tuple[str, str]] = (), distance_col: str = "distance_m") -> DataFrame:
    """Every (left row, right row) pair, equal on ``keys`` (pairs of left/right
    column names), whose great-circle distance is at most ``bound_m``.

    Output: all left columns, all right columns (names must not clash) and
    ``distance_col``.  Rows with a null coordinate pair with nothing.
    """
    grid = Grid(CELL_BOUNDS * bound_m)
    lhs = _left_cells(left.where(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull()),
                      grid, Grid(bound_m), left_lat, left_lon)
    rhs = _right_cells(right.where(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull()),
                       grid, right_lat, right_lon)
    rhs = rhs.withColumnsRenamed({_BAND: "__rband", _CELL: "__rcell"})
    cond = [lhs[_BAND] == rhs["__rband"], lhs[_CELL] == rhs["__rcell"]]
    cond += [lhs[lk] == rhs[rk] for lk, rk in keys]
    # Both sides are shuffled on (keys, band, cell).  The expanded left side is
    # several times larger than the aggregate its size estimate comes from, so
    # a broadcast chosen from that estimate would be wrong; a shuffled hash join
    # keeps each task's build side to one slice of cells.
    joined = lhs.hint("shuffle_hash").join(rhs, cond, "inner")
    dist = haversine_m(F.col(left_lat), F.col(left_lon), F.col(right_lat), F.col(right_lon))
    return (joined.withColumn(distance_col, dist)
            .where(F.col(distance_col) <= F.lit(float(bound_m)))
            .drop(_BAND, _CELL, "__rband", "__rcell"))


def first_bound(right: DataFrame, bound_m: float, lat: str, lon: str, keys: Sequence[str] = ()) -> float:
    """The bound of a circle that holds about ``FEW`` rows where ``right`` is as dense as around its typical row."""
    cells = _right_cells(right.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()), Grid(bound_m), lat, lon)
    n = F.col("count").cast("double")
    shared = cells.groupBy(*keys, _BAND, _CELL).count().agg(F.sum(n * n) / F.sum(n)).first()[0] or 1.0
    return bound_m * min(1.0, math.sqrt(FEW / (math.pi * shared)))


def _written(df: DataFrame) -> DataFrame:
    path = run_folder(df.sparkSession, "nearest")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nearest_within(left: DataFrame, right: DataFrame, bound_m: float, *, left_id: Sequence[str],
                   left_lat: str, left_lon: str, right_lat: str, right_lon: str,
                   tie_break: Sequence[Column | str], payload: Sequence[str],
                   keys: Sequence[tuple[str, str]] = (), distance_col: str = "distance_m") -> DataFrame:
    """For each distinct ``left_id`` the single nearest right row within the bound.

    Ties on distance go to the smallest ``tie_break`` tuple (nulls first).
    Output: ``left_id`` columns, ``distance_col`` and the ``payload`` right columns.
    Left rows without a right row in range are absent.  The reduction is a
    grouped ``min`` over a struct, combined map-side before its shuffle.

    Where right rows lie densely, what is found within a smaller bound is written
    and only the other left rows are searched further.
    """
    ties = [F.col(c) if isinstance(c, str) else c for c in tie_break]
    # Payload columns that break ties are in the struct already.
    held = {p: f"p_{p}" for p in payload} | {c: f"t{i}" for i, c in enumerate(tie_break) if isinstance(c, str) and c in payload}
    best = F.min(F.struct(F.col(distance_col).alias("d"),
                          *[t.alias(f"t{i}") for i, t in enumerate(ties)],
                          *[F.col(p).alias(name) for p, name in held.items() if name == f"p_{p}"])).alias("__best")

    def nearest(rows: DataFrame, within_m: float) -> DataFrame:
        pairs = pairs_within(rows, right, within_m, left_lat=left_lat, left_lon=left_lon,
                             right_lat=right_lat, right_lon=right_lon, keys=keys, distance_col=distance_col)
        return pairs.groupBy(*left_id).agg(best).select(
            *left_id, F.col("__best.d").alias(distance_col), *[F.col(f"__best.{held[p]}").alias(p) for p in payload])

    near, rest, found = first_bound(right, bound_m, right_lat, right_lon, [rk for _, rk in keys]), left, []
    while near * 2 <= bound_m:
        found.append(_written(nearest(rest, near)))
        done = found[-1].select(*[F.col(c).alias(f"__{c}") for c in left_id])
        rest = _written(rest.join(done, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in left_id], "left_anti"))
        near *= WIDER
    out = nearest(rest, bound_m)
    for part in found:
        out = out.unionByName(part)
    return out


def rank_within(pairs: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` pairs per ``partition`` by ``order``, numbered from 1.

    Partitions are one left point's neighbours, so each window holds at most
    the points inside one bounded circle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*partition).orderBy(*order)
    return pairs.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
