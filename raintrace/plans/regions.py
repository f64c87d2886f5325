"""Is high activity a matter of region?  Each site's level against that of the sites around it.

A group's sites are at most as many as there are communes, whatever the number of samples,
so each group is compared in one task, block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintrace.operators.dedup import join_null_safe
from raintrace.operators.quantiles import exact_percentiles
from raintrace.plans import clean

GROUP = ["medium", "radionuclide", "unit"]
DRAWS = 40_000  # that a site's chance rests on; its standard error is at most 0.0025
TOGETHER = 128  # sites whose distances are held at once


def nearest_sites(latitude: np.ndarray, longitude: np.ndarray, count: int) -> np.ndarray:
    """For each site the places of its ``count`` nearest other sites; ties go to the one that stands first.

    Sites are taken by latitude.  A block looks at a belt around itself, which widens until
    no site beyond it can be nearer than those found.
    """
    phi, lam = np.radians(latitude), np.radians(longitude)
    by_latitude = np.argsort(phi, kind="stable")
    found = np.empty((len(phi), count), np.int64)
    for start in range(0, len(phi), TOGETHER):
        block = by_latitude[start:start + TOGETHER]
        low, high, reach = phi[block[0]], phi[block[-1]], np.radians(0.25)
        while True:
            near = np.flatnonzero((phi >= low - reach) & (phi <= high + reach))
            if len(near) > count:
                a = (np.sin((phi[near] - phi[block, None]) / 2) ** 2
                     + np.cos(phi[block, None]) * np.cos(phi[near]) * np.sin((lam[near] - lam[block, None]) / 2) ** 2)
                apart = 2 * np.arcsin(np.sqrt(np.minimum(a, 1)))
                apart[near == block[:, None]] = np.inf
                order = np.argsort(apart, axis=1, kind="stable")[:, :count]
                if len(near) == len(phi) or np.take_along_axis(apart, order[:, -1:], 1).max() < reach:
                    found[block] = near[order]
                    break
            reach *= 2
    return found


def random_sets(rng: np.random.Generator, draws: int, size: int, among: int) -> np.ndarray:
    """``draws`` random sets of ``size`` different numbers below ``among``, each set equally likely."""
    sets = np.empty((draws, size), np.int64)
    for i, top in enumerate(range(among - size, among)):
        pick = rng.integers(0, top + 1, draws)
        taken = (sets[:, :i] == pick[:, None]).any(axis=1)
        sets[:, i] = np.where(taken, top, pick)
    return sets


def chance_of_mean(values: np.ndarray, means: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """For each site, how likely ``size`` random other sites have a mean of at least ``means``.

    All sites share the draws; each leaves out those that it is in itself.
    """
    n = len(values)
    sets = random_sets(np.random.default_rng(seed), DRAWS * n // (n - size), size, n)
    drawn, least = values[sets].mean(axis=1), means - 5e-10
    reached = len(drawn) - np.searchsorted(np.sort(drawn), least)
    own = np.bincount(sets.ravel(), minlength=n)
    own_reached = np.bincount(sets.ravel(), (drawn[:, None] >= least[sets]).ravel(), minlength=n)
    return (reached - own_reached) / (len(drawn) - own)


def surroundings(sites: DataFrame, neighbours: int = 8) -> DataFrame:
    """Each site's value beside the mean of its nearest sites, and how likely chance gives that mean.

    ``sites`` has one row per group and municipality with latitude, longitude and value.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("municipality", ignore_index=True)
        values, size = group["value"].to_numpy(), min(neighbours, len(group) - 1)
        group["neighbours"], group["neighbour_mean"], group["p_high"] = size, None, None
        if size:
            near = nearest_sites(group["latitude"].to_numpy(), group["longitude"].to_numpy(), size)
            group["neighbour_mean"] = values[near].mean(axis=1)
            group["p_high"] = chance_of_mean(values, values[near].mean(axis=1), size) if size < len(group) - 1 else 1.0
        return group.drop(columns=["latitude", "longitude"])

    return sites.select(*GROUP, "municipality", "value", "latitude", "longitude").groupBy(*GROUP).applyInPandas(
        compare, "medium string, radionuclide string, unit string, municipality string, value double, neighbours int, neighbour_mean double, p_high double")


def site_levels(samples: DataFrame) -> DataFrame:
    """Log of each site's median result, per group, with the site's place; medians of 0 or less are left out."""
    keys = [*GROUP, "municipality"]
    medians = exact_percentiles(samples, "result", [0.5], by=keys).select(*keys, F.col("q")[0].alias("median")).where("median > 0")
    places = samples.groupBy("municipality").agg(F.min(F.struct("latitude", "longitude")).alias("at"))
    return join_null_safe(medians, places, ["municipality"]).select(*keys, F.log10("median").alias("value"), "at.latitude", "at.longitude")


def result_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites surrounded by unusually high results."""
    samples = clean.dashboard_rows(spark, base_dir).select(
        F.col("municipality_name").alias("municipality"), F.col("measurement_environment").alias("medium"), "radionuclide",
        F.col("unit_radioactivity").alias("unit"), F.col("result_radioactivity").alias("result"), "latitude", "longitude")
    return surroundings(site_levels(samples))
