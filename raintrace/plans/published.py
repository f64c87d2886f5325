"""Published summary figures and per-group result statistics over the dashboard rows.

Medians and percentiles are exact (``operators.quantiles``); the ``approx_*``
jobs trade exactness for one mergeable sketch pass on very large inputs.
Groups keep null keys as their own group, as grouping does natively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raintrace.functions import classes, text
from raintrace.operators.dedup import join_null_safe
from raintrace.operators.quantiles import approx_percentiles, exact_percentiles
from raintrace.operators.stats import least_squares_two_features, rank_correlation
from raintrace.plans.clean import dashboard_rows

D = "date_start_sampling_radioactivity"
R = "result_radioactivity"
RAIN = "rainfall"
SNOW = "snowfall"
UNIT = "unit_radioactivity"
MUNI = "municipality_name"
MEDIUM = "measurement_environment"
NUCLIDE = "radionuclide"


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, share, date span and distinct municipalities per medium and overall ('ALL')."""
    rows = dashboard_rows(spark, base_dir)
    agg = rows.rollup(MEDIUM).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("rows"), F.min(D).alias("first_date"),
        F.max(D).alias("last_date"), F.count_distinct(F.col(MUNI)).alias("municipalities"))
    total = F.max(F.when(F.col("gid") == 1, F.col("rows"))).over(Window.partitionBy())
    return agg.select(F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col(MEDIUM)).alias("medium"),
                      F.col("rows").cast("bigint"), (F.col("rows") / total).alias("share"),
                      "first_date", "last_date", F.col("municipalities").cast("bigint"))


def heavy_rain_medians(spark: SparkSession, base_dir: str, heavy_mm: float = 5.0) -> DataFrame:
    """Share of samples on heavy-rain days and the median result, heavy versus other days."""
    rows = dashboard_rows(spark, base_dir).withColumn("heavy", F.col(RAIN) >= F.lit(heavy_mm))
    stats = exact_percentiles(rows, R, [0.5], by=["heavy"], count_out="n_values")
    counts = rows.groupBy("heavy").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    out = join_null_safe(counts, stats, ["heavy"])
    return out.select("heavy", F.col("rows").cast("bigint"), (F.col("rows") / total).alias("share"),
                      F.col("q")[0].alias("median_result"))


def median_result_per_medium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median result, row count and most frequent unit per medium."""
    rows = dashboard_rows(spark, base_dir)
    units = (rows.where(F.col(UNIT).isNotNull()).groupBy(MEDIUM, UNIT).agg(F.count(F.lit(1)).alias("c"))
             .groupBy(MEDIUM).agg(F.min_by(F.col(UNIT), F.struct(-F.col("c"), F.col(UNIT))).alias("main_unit")))
    stats = rows.groupBy(MEDIUM).agg(F.count(F.lit(1)).alias("rows"))
    med = exact_percentiles(rows, R, [0.5], by=[MEDIUM])
    out = join_null_safe(join_null_safe(stats, med, [MEDIUM]), units, [MEDIUM])
    return out.select(F.col(MEDIUM).alias("medium"), F.col("rows").cast("bigint"),
                      F.col("q")[0].alias("median_result"), "main_unit")


def _decile_share(rows: DataFrame, p90) -> DataFrame:
    top = F.col(R) >= p90
    rainy = F.col(RAIN) >= 1
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(top, 1)).alias("top_rows"),
                   F.count(F.when(top & rainy, 1)).alias("top_rainy"), F.count(F.when(rainy, 1)).alias("rainy"))
    return agg.select(
        p90.alias("p90"), F.col("rows").cast("bigint"), F.col("top_rows").cast("bigint"),
        F.try_divide(F.col("top_rainy"), F.col("top_rows")).alias("top_rainy_share"),
        F.try_divide(F.col("rainy"), F.col("rows")).alias("overall_rainy_share"))


def _nulls_without_rows(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col("rows") > 0, F.col(c)).alias(c) for c in df.columns])


def top_decile_rainy_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rainy share (>= 1 mm) among results at or above the exact 90th percentile, and overall."""
    rows = dashboard_rows(spark, base_dir)
    p90 = exact_percentiles(rows, R, [0.9]).select(F.col("q")[0]).scalar()
    return _nulls_without_rows(_decile_share(rows, p90))


def approx_top_decile_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``top_decile_rainy_share`` with a sketch-based 90th percentile (rank error <= n/10000)."""
    rows = dashboard_rows(spark, base_dir)
    p90 = approx_percentiles(rows, R, [0.9]).select(F.col("q")[0]).scalar()
    return _nulls_without_rows(_decile_share(rows, p90))


def approx_median_per_medium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based median per medium with exact row counts."""
    rows = dashboard_rows(spark, base_dir)
    return rows.groupBy(F.col(MEDIUM).alias("medium")).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(F.col(R), 0.5, 10_000).alias("median_result"))


SKETCH_RSD = 0.004


def approx_distinct_sites_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: exact sample count, sketch counts of distinct points and municipalities.

    A fine HyperLogLog++ sketch (relative error 0.4 %, about 100 KB per month
    and task): small counts come out of its linear-counting range exact unless
    two values share a register, which the many registers make rare.
    """
    rows = dashboard_rows(spark, base_dir)
    point = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                   F.struct(F.col("latitude"), F.col("longitude")))
    return rows.groupBy(F.trunc(D, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("samples"), F.approx_count_distinct(point, SKETCH_RSD).alias("sites"),
        F.approx_count_distinct(F.col(MUNI), SKETCH_RSD).alias("municipalities"))


def rain_class_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean result per unit and rain class, all four classes per unit."""
    rows = dashboard_rows(spark, base_dir).withColumn("rain_class", classes.rain_class(F.col(RAIN)))
    per = rows.groupBy(UNIT, "rain_class").agg(F.count(F.lit(1)).alias("n"), F.avg(R).alias("mean"))
    members = [{"rain_class": c, "ordinal": o} for c, o in classes.RAIN_CLASSES]
    full = classes.complete_per_group(per, [UNIT], "rain_class", members, ["n", "mean"])
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return full.select(F.col(UNIT).alias("unit"), "rain_class", F.col("ordinal").cast("int"), n.alias("n"),
                       "mean", classes.class_label(F.col("rain_class"), n).alias("label"))


def fd_bin_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freedman-Diaconis bin count per unit with the project's clamps."""
    rows = dashboard_rows(spark, base_dir)
    finite = F.when(~F.isnan(F.col(R)) & (F.abs(F.col(R)) != F.lit(float("inf"))), F.col(R))
    prepared = rows.select(UNIT, finite.alias("v"), F.col(R).isNotNull().alias("present"))
    groups = prepared.groupBy(UNIT).agg(F.max(F.col("present").cast("int")).alias("any_value"))
    stats = exact_percentiles(prepared, "v", [0.25, 0.75], by=[UNIT], count_out="n",
                              extra=[F.min("v").alias("lo"), F.max("v").alias("hi")])
    out = join_null_safe(groups, stats, [UNIT])
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    iqr = F.col("q")[1] - F.col("q")[0]
    width = F.lit(2.0) * iqr / F.cbrt(n.cast("double"))
    bins = (F.when(F.col("any_value") == 0, F.lit(10))
            .when(n <= 1, F.lit(5))
            .when(iqr <= 0, F.least(F.lit(50), F.greatest(F.lit(5), F.bround(F.sqrt(n.cast("double")), 0).cast("int"))))
            .when(F.col("hi") == F.col("lo"), F.lit(5))
            .otherwise(F.least(F.lit(60.0), F.greatest(F.lit(6.0), F.ceil((F.col("hi") - F.col("lo")) / width).cast("double"))).cast("int")))
    return out.select(F.col(UNIT).alias("unit"), n.alias("n"), bins.cast("int").alias("bins"))


def axis_label_per_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Axis label per distinct unit text, with the unit's row count."""
    rows = dashboard_rows(spark, base_dir).where(F.col(UNIT).isNotNull())
    return rows.groupBy(F.col(UNIT).alias("unit")).agg(F.count(F.lit(1)).alias("rows")).select(
        "unit", text.axis_label(F.col("unit")).alias("label"), "rows")


def monthly_medians_per_nuclide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly median and maximum result per medium, radionuclide and unit."""
    rows = dashboard_rows(spark, base_dir).withColumn("month", F.trunc(D, "month"))
    keys = [MEDIUM, NUCLIDE, UNIT, "month"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), F.max(R).alias("max_result"),
                                     F.count_distinct(F.col(MUNI)).alias("municipalities"))
    med = exact_percentiles(rows, R, [0.5], by=keys)
    out = join_null_safe(counts, med, keys)
    return out.select(F.col(MEDIUM).alias("medium"), F.col(NUCLIDE).alias("radionuclide"), F.col(UNIT).alias("unit"),
                      "month", F.col("samples").cast("bigint"), F.col("q")[0].alias("median_result"), "max_result",
                      F.col("municipalities").cast("bigint"))


def radionuclide_rain_response(spark: SparkSession, base_dir: str, rainy_mm: float = 1.0) -> DataFrame:
    """Median result on rainy versus dry days per radionuclide and unit, and their ratio."""
    rows = dashboard_rows(spark, base_dir).withColumn("rainy", F.col(RAIN) >= F.lit(rainy_mm))
    keys = [NUCLIDE, UNIT]
    side = exact_percentiles(rows, R, [0.5], by=[*keys, "rainy"], count_out="n")
    groups = rows.groupBy(*keys).agg(F.count(F.when(F.col("rainy"), 1)).alias("n_rainy"),
                                     F.count(F.when(~F.col("rainy"), 1)).alias("n_dry"))
    pivot = side.groupBy(*keys).agg(F.max(F.when(F.col("rainy"), F.col("q")[0])).alias("median_rainy"),
                                    F.max(F.when(~F.col("rainy"), F.col("q")[0])).alias("median_dry"))
    out = join_null_safe(groups, pivot, keys)
    ratio = F.when(F.col("median_dry") != 0, F.col("median_rainy") / F.col("median_dry"))
    return out.select(F.col(NUCLIDE).alias("radionuclide"), F.col(UNIT).alias("unit"),
                      F.col("n_dry").cast("bigint"), F.col("n_rainy").cast("bigint"),
                      "median_dry", "median_rainy", ratio.alias("ratio"))


def commune_result_ranking(spark: SparkSession, base_dir: str, min_samples: int = 30, top: int = 20) -> DataFrame:
    """Top municipalities by median result per unit, among those with enough samples."""
    rows = dashboard_rows(spark, base_dir).where(F.col(UNIT).isNotNull() & F.col(MUNI).isNotNull())
    stats = exact_percentiles(rows, R, [0.5], by=[UNIT, MUNI], count_out="samples").where(
        F.col("samples") >= min_samples)
    w = Window.partitionBy(UNIT).orderBy(F.col("q")[0].desc(), F.col(MUNI).asc())
    ranked = stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(F.col(UNIT).alias("unit"), F.col(MUNI).alias("municipality"), F.col("rank").cast("int"),
                         F.col("samples").cast("bigint"), F.col("q")[0].alias("median_result"))


def site_result_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """50th, 90th and 99th percentiles and maximum of results per municipality, nuclide and unit."""
    rows = dashboard_rows(spark, base_dir)
    stats = exact_percentiles(rows, R, [0.5, 0.9, 0.99], by=[MUNI, NUCLIDE, UNIT], count_out="samples",
                              extra=[F.max(R).alias("max_result")])
    return stats.select(F.col(MUNI).alias("municipality"), F.col(NUCLIDE).alias("radionuclide"),
                        F.col(UNIT).alias("unit"), F.col("samples").cast("bigint"), F.col("q")[0].alias("p50"),
                        F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_result")


def sampling_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling days, first/last day and longest gap per municipality and radionuclide.

    The window runs over distinct sampling days of one group, bounded by the
    calendar span of the data rather than by the number of samples.
    """
    rows = dashboard_rows(spark, base_dir).withColumn("day", F.to_date(D))
    keys = [MUNI, NUCLIDE]
    days = rows.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"))
    gap = F.datediff(F.col("day"), F.lag("day").over(Window.partitionBy(*keys).orderBy("day")))
    per = days.withColumn("gap", gap).groupBy(*keys).agg(
        F.sum("n").alias("samples"), F.count(F.lit(1)).alias("distinct_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap_days"))
    return per.select(F.col(MUNI).alias("municipality"), F.col(NUCLIDE).alias("radionuclide"),
                      F.col("samples").cast("bigint"), F.col("distinct_days").cast("bigint"), "first_day",
                      "last_day", F.col("max_gap_days").cast("int"))


def rain_result_spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank correlation of rainfall and result per medium and unit."""
    rows = dashboard_rows(spark, base_dir).select(F.col(MEDIUM).alias("medium"), F.col(UNIT).alias("unit"), RAIN, R)
    return rank_correlation(rows, ["medium", "unit"], RAIN, R)


def rain_effect_regression(spark: SparkSession, base_dir: str, min_rows: int = 10) -> DataFrame:
    """Least squares of log10(result) on rainfall and snowfall per medium and unit."""
    rows = (dashboard_rows(spark, base_dir).where(F.col(R) > 0)
            .select(MEDIUM, UNIT, F.log10(R).alias("y"), F.col(RAIN).alias("x1"),
                    F.coalesce(F.col(SNOW), F.lit(0.0)).alias("x2")))
    fit = least_squares_two_features(rows, [MEDIUM, UNIT], "y", "x1", "x2", min_rows)
    return fit.select(F.col(MEDIUM).alias("medium"), F.col(UNIT).alias("unit"), F.col("n").cast("bigint"),
                      "intercept", F.col("b1").alias("rain_coef"), F.col("b2").alias("snow_coef"), "r2")
