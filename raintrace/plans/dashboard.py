"""The numbers behind each dashboard view, computed from the linked table.

Every view is a function ``(spark, base_dir, **controls) -> DataFrame`` over the
dashboard rows (``clean.dashboard_rows``): the figure layer only draws what
these return.  Small fixed dimensions (rain classes, histogram bins, months)
are literal arrays exploded beside a small per-group map of the aggregates,
so every member shows up without joining two data-sized sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raintrace.functions import classes, text
from raintrace.operators.quantiles import exact_percentiles, fence_bounds
from raintrace.plans.clean import LINKED_COLUMNS, dashboard_rows, linked_stage

D = "date_start_sampling_radioactivity"
R = "result_radioactivity"
RAIN = "rainfall"
UNIT = "unit_radioactivity"
MUNI = "municipality_name"
MEDIUM = "measurement_environment"

# Dashboard medium control -> the exact unit text its views keep.
MEDIUM_UNITS = {"water": "becquerel par litre", "soil": "becquerel par kg sec"}


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling sites (distinct coordinates, else distinct municipalities), samples
    and latest sampling date, as numbers and display text."""
    rows = dashboard_rows(spark, base_dir)
    agg = rows.agg(
        F.count_distinct(F.col("latitude"), F.col("longitude")).alias("pairs"),
        F.count_distinct(F.col(MUNI)).alias("munis"),
        F.count(F.lit(1)).alias("samples"),
        F.max(D).alias("latest"),
    )
    sites = F.when(F.col("pairs") == 0, F.col("munis")).otherwise(F.col("pairs")).cast("bigint")
    return agg.select(
        sites.alias("sites"), F.col("samples").cast("bigint").alias("samples"), F.col("latest"),
        classes.thousands_text(sites).alias("sites_text"),
        classes.thousands_text(F.col("samples")).alias("samples_text"),
        classes.day_text(F.col("latest")).alias("latest_text"),
    )


def rain_histogram_pct(spark: SparkSession, base_dir: str, medium: str = "water",
                       threshold: float = 0.1) -> DataFrame:
    """Percent of results per fixed geometric bin within dry and rainy days, for one medium."""
    if medium not in MEDIUM_UNITS:
        raise ValueError(f"medium must be one of {sorted(MEDIUM_UNITS)}, not {medium!r}")
    rows = dashboard_rows(spark, base_dir).where(F.col(UNIT) == F.lit(MEDIUM_UNITS[medium]))
    binned = (rows.select(classes.dry_or_rainy(F.col(RAIN), threshold).alias("category"),
                          classes.histogram_bin(F.col(R)).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy("category", "bin").agg(F.count(F.lit(1)).alias("n")))
    members = [{"bin": i, "label": label} for i, label in classes.HIST_BINS]
    full = classes.complete_per_group(binned, ["category"], "bin", members, ["n"])
    full = full.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("category"))
    return full.select("category", F.col("bin").cast("int"), "label", "n",
                       (F.lit(100.0) * F.col("n") / total).alias("pct"))


def _period_rows(rows: DataFrame, year: int | None, month: int | None) -> DataFrame:
    if year is not None:
        start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        rows = rows.where((F.col(D) >= start) & (F.col(D) < end))
    if month is not None:
        rows = rows.where(F.month(D) == F.lit(month))
    return rows


def map_points_winsorised(spark: SparkSession, base_dir: str, year: int | None = None,
                          month: int | None = None) -> DataFrame:
    """Map points of a period, colour = result clipped to its 5th-95th percentiles.

    A chosen year prunes the linked table to that year's partition."""
    rows = _period_rows(dashboard_rows(spark, base_dir, year), year, month)
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    limits = exact_percentiles(rows, R, [0.05, 0.95], count_out="n").select(
        F.struct(F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"), F.col("n").alias("n")).alias("s")).scalar()
    usable = (limits["n"] >= 2) & (limits["lo"] != limits["hi"])
    colour = F.when(usable & F.col(R).isNotNull(),
                    F.greatest(limits["lo"], F.least(limits["hi"], F.col(R)))).otherwise(F.col(R))
    return rows.select(MUNI, "latitude", "longitude", D, R, colour.alias("colour"),
                       classes.three_decimals(F.col(R)).alias("result_text"))


def daily_sample_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked samples per calendar day of sampling start."""
    rows = dashboard_rows(spark, base_dir)
    return rows.groupBy(F.to_date(D).alias("day")).agg(F.count(F.lit(1)).alias("samples"))


def _unit_rows(spark: SparkSession, base_dir: str, unit: str) -> DataFrame:
    rows = dashboard_rows(spark, base_dir)
    return rows if unit == "all" else rows.where(F.col(UNIT) == F.lit(unit))


def _class_fences(rows: DataFrame) -> DataFrame:
    """Per rain class: n, mean, quartiles and Tukey fences (one row per present class)."""
    stats = exact_percentiles(rows, R, [0.25, 0.5, 0.75], by=["rain_class"], count_out="n",
                              extra=[(F.sum(F.col(R) * F.col("__freq")) / F.sum("__freq")).alias("mean")])
    lo, hi = fence_bounds(F.col("q")[0], F.col("q")[2], 1.5)
    return stats.select("rain_class", "n", "mean", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                        F.col("q")[2].alias("q3"), lo.alias("fence_lo"), hi.alias("fence_hi"))


def _classed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rain_class", classes.rain_class(F.col(RAIN)))


def rain_class_box_stats(spark: SparkSession, base_dir: str, unit: str = "all") -> DataFrame:
    """Box statistics of results per rain class (all four classes always present)."""
    rows = _classed(_unit_rows(spark, base_dir, unit))
    fences = _class_fences(rows)
    inside = (rows.join(F.broadcast(fences.select("rain_class", "fence_lo", "fence_hi")), "rain_class")
              .groupBy("rain_class").agg(
                  F.min(F.when(F.col(R).between(F.col("fence_lo"), F.col("fence_hi")), F.col(R))).alias("whisker_low"),
                  F.max(F.when(F.col(R).between(F.col("fence_lo"), F.col("fence_hi")), F.col(R))).alias("whisker_high"),
                  F.count(F.when(~F.col(R).between(F.col("fence_lo"), F.col("fence_hi")), F.lit(1))).alias("n_outliers")))
    per_class = fences.join(inside, "rain_class", "left")
    members = [{"rain_class": c, "ordinal": o} for c, o in classes.RAIN_CLASSES]
    values = ["n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]
    out = classes.complete_per_group(per_class, [], "rain_class", members, values)
    out = out.withColumns({"n": F.coalesce(F.col("n"), F.lit(0)).cast("bigint"),
                           "n_outliers": F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint")})
    return out.select("rain_class", F.col("ordinal").cast("int"), "n", "mean", "q1", "median", "q3",
                      "whisker_low", "whisker_high", "n_outliers",
                      classes.class_label(F.col("rain_class"), F.col("n")).alias("label"))


def rain_class_box_outliers(spark: SparkSession, base_dir: str, unit: str = "all") -> DataFrame:
    """The samples drawn as outlier points of the per-rain-class box plot."""
    rows = _classed(_unit_rows(spark, base_dir, unit))
    fences = _class_fences(rows).select("rain_class", "fence_lo", "fence_hi")
    out = rows.join(F.broadcast(fences), "rain_class").where(~F.col(R).between(F.col("fence_lo"), F.col("fence_hi")))
    return out.select("rain_class", R, RAIN, MUNI, D)


def rainfall_result_scatter_sample(spark: SparkSession, base_dir: str, unit: str = "all",
                                   log_scale: bool = False, cap: int = 50_000, seed: int = 42) -> DataFrame:
    """Rainfall against result for one unit, capped at ``cap`` rows drawn without
    replacement: the rows with the smallest seeded hash (same rows for the same
    seed and input)."""
    rows = dashboard_rows(spark, base_dir)
    if unit != "all":
        rows = rows.where(F.lower(text.trimmed(F.col(UNIT))) == F.lit(unit.strip().lower()))
    if log_scale:
        rows = rows.where((F.col(RAIN) > 0) & (F.col(R) > 0))
    return seeded_sample(rows, cap, seed, LINKED_COLUMNS).select(RAIN, R, MUNI, D)


SKETCH_ACCURACY = 10_000


def seeded_sample(rows: DataFrame, cap: int, seed: int, identity: list[str]) -> DataFrame:
    """Exactly ``min(cap, n)`` rows: those with the smallest seeded hash of ``identity``.

    A global sort-and-limit would merge every task's top ``cap`` rows in one
    task.  Instead a sketch percentile of the hash (rank error at most
    n / accuracy) gives a threshold that at least ``cap`` rows fall under; only
    those rows, about ``cap + 2n / accuracy``, are sorted for the final cut, and
    the result is the same as the full sort.
    """
    hashed = rows.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]))
    n = hashed.count()
    if n <= cap:
        return rows
    q = min(1.0, (cap + n / SKETCH_ACCURACY + 1) / n)
    # The sketch works in doubles; the cast keeps the order, so every row of
    # the true first ``cap`` passes the pruning test.
    as_double = F.col("__h").cast("double")
    threshold = hashed.select(F.percentile_approx(as_double, q, SKETCH_ACCURACY)).scalar()
    hashed = hashed.where(as_double <= threshold)
    ordered = hashed.orderBy(F.col("__h"), *[F.col(c).asc_nulls_first() for c in identity])
    return ordered.limit(cap).drop("__h")


FILTER_FIELDS = {"unit": UNIT, "radionuclide": "radionuclide", "municipality": MUNI, "medium": MEDIUM}


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trimmed values per filter field, blanks and nan/none left out, ranked."""
    rows = dashboard_rows(spark, base_dir)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), text.trimmed(F.col(c)).alias("value"))
                                for f, c in FILTER_FIELDS.items()]))
    values = (rows.select(pairs.alias("p")).select("p.field", "p.value")
              .where(F.col("value").isNotNull() & (F.col("value") != "")
                     & ~F.lower(F.col("value")).isin("nan", "none"))
              .distinct())
    rank = F.row_number().over(Window.partitionBy("field").orderBy("value"))
    return values.select("field", "value", rank.cast("int").alias("ordinal"))


def year_month_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year choices present in the data, and the twelve months with English names."""
    years = (dashboard_rows(spark, base_dir).select(F.year(D).alias("number")).distinct()
             .select(F.lit("year").alias("kind"), F.col("number").cast("int"), F.col("number").cast("string").alias("name")))
    months = (spark.range(1, 13).select(F.lit("month").alias("kind"), F.col("id").cast("int").alias("number"))
              .withColumn("name", classes.month_name(F.col("number"))))
    return years.unionByName(months)


def date_span_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First/last sampling dates, their epoch seconds, and 1 January marks per year."""
    rows = dashboard_rows(spark, base_dir)
    agg = rows.agg(F.min(D).alias("first_date"), F.max(D).alias("last_date"),
                   F.sort_array(F.collect_set(F.year(D))).alias("years"), F.count(F.lit(1)).alias("n"))
    start = classes.epoch_seconds(F.col("first_date"))
    end = classes.epoch_seconds(F.col("last_date"))
    marks = F.transform(F.col("years"), lambda y: classes.epoch_seconds(
        F.make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))))
    return agg.select(
        "first_date", "last_date", start.alias("start_epoch"),
        F.when(start == end, start + F.lit(86_400)).otherwise(end).alias("end_epoch"),
        F.when(F.col("n") > 0, marks).alias("year_marks"),
    )


def distinct_site_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sampling coordinates with sample and municipality counts."""
    rows = dashboard_rows(spark, base_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.groupBy(F.col("latitude").alias("Latitude"), F.col("longitude").alias("Longitude")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct(F.col(MUNI)).alias("municipalities"))


JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def encode_records(linked: DataFrame) -> DataFrame:
    """One JSON object per linked row (ISO timestamps, full-precision doubles, nulls kept)."""
    return linked.select(F.to_json(F.struct(*LINKED_COLUMNS), JSON_OPTIONS).alias("record"))


def decode_records(records: DataFrame, schema) -> DataFrame:
    """Typed rows back from JSON records; rows lacking start date or result dropped,
    medium labels in English."""
    from raintrace.functions.text import english_medium

    decoded = records.select(F.from_json("record", schema, JSON_OPTIONS).alias("r")).select("r.*")
    return (decoded.where(F.col(D).isNotNull() & F.col(R).isNotNull())
            .withColumn(MEDIUM, english_medium(F.col(MEDIUM))))


def json_records_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked rows encoded as JSON records and decoded back with their types."""
    linked = linked_stage(spark, base_dir)
    return decode_records(encode_records(linked), linked.schema)
