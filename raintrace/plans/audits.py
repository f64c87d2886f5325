"""Monitoring of inputs and of the clean run: parse audits, duplicate reports,
delivery and lateness reports, stage counts and the weather feed's health.

All jobs read the landed tables (or the written stages of the clean run) and
reduce them with grouped aggregates; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raintrace.functions import parse, text
from raintrace.functions.geo import with_wgs84_from_lambert2e
from raintrace.operators.dedup import first_per_key, join_null_safe
from raintrace.operators.dependencies import determining_sets
from raintrace.operators.quantiles import exact_percentiles, fence_bounds
from raintrace.plans import clean
from raintrace.sources.tables import read_table

KEY = clean.SAMPLE_KEY


def _required(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "rad_samples")
    return clean.required_samples(clean.tokenised_samples(raw))


def keep_first_per_sample_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivered row per sample key (file name, then line) with the copy count."""
    first = clean.first_copies_stage(spark, base_dir)
    return first.select(*KEY, "source_file", "line_no", "resultat", "unite", F.col("copies").cast("bigint"))


def duplicate_conflict_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample keys delivered more than once and whether the copies disagree.

    Only rows of repeated keys, a small part, reach the distinct counts.
    """
    repeated = clean.first_copies_stage(spark, base_dir).where("copies >= 2").select(
        *KEY, F.col("copies").cast("bigint"), F.col("resultat").alias("kept_result"))
    rows = join_null_safe(_required(spark, base_dir).select(*KEY, "source_file", "resultat", "unite"), repeated, KEY, "inner")
    per = rows.groupBy(*KEY, "copies", "kept_result").agg(
        F.count_distinct("source_file").alias("files"), F.count_distinct("resultat").alias("results"),
        F.count_distinct("unite").alias("units"))
    return per.select(*KEY, "copies", "files", "results", "units", "kept_result",
                      ((F.col("results") > 1) | (F.col("units") > 1)).alias("conflict"))


def key_dependencies(samples: DataFrame, most_removed: float = 0.01) -> DataFrame:
    """Smallest sets of raw columns that determine a sample's result, unit, species or nature.

    ``samples`` has the raw columns and the place of each row in its file; rows delivered
    twice count once.  ``within_key`` says whether the de-duplication key holds the whole set.
    """
    columns = [*KEY, "unite", "espece", "nature"]
    rows = first_per_key(samples.select(*clean.DELIVERY_ORDER, *columns, "resultat"), clean.DELIVERY_ORDER, [*columns, "resultat"])
    found = determining_sets(rows, ["resultat", "unite", "espece", "nature"], columns, most_removed)
    return samples.sparkSession.createDataFrame(
        [(target, ",".join(names), error, set(names) <= set(KEY)) for target, names, error in found],
        "target string, determinants string, error double, within_key boolean")


def sample_key_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the de-duplication key is the right one: which columns determine what a sample says."""
    return key_dependencies(_required(spark, base_dir))


def result_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How raw result texts parse, per medium token and radionuclide."""
    raw = read_table(spark, base_dir, "rad_samples")
    shaped = raw.select(text.name_token(F.col("source_file"), 2).alias("medium"), "radion",
                        parse.result_shape(F.col("resultat")).alias("shape"))
    counts = [F.count(F.when(F.col("shape") == s, 1)).cast("bigint").alias(s)
              for s in ("null_or_token", "detection_limit", "numeric", "other")]
    return shaped.groupBy("medium", "radion").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), *counts)


def sample_date_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw start text, what it parses to, its shape and frequency."""
    raw = read_table(spark, base_dir, "rad_samples").where(F.col("date_debut_prelevement").isNotNull())
    per = raw.groupBy(F.col("date_debut_prelevement").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return per.select("raw", parse.start_timestamp(F.col("raw")).alias("parsed"),
                      parse.start_shape(F.col("raw")).alias("shape"), F.col("rows").cast("bigint"))


def commune_name_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw commune spelling, its join key, and whether the gazetteer knows the key."""
    raw = read_table(spark, base_dir, "rad_samples").where(F.col("commune").isNotNull())
    per = raw.groupBy(F.col("commune").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = per.withColumn("nom", text.commune_key(F.col("raw")))
    known = clean.clean_gazetteer_stage(spark, base_dir).select("nom").withColumn("matched", F.lit(True))
    out = keyed.join(known, "nom", "left")
    return out.select("raw", "nom", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
                      F.col("rows").cast("bigint"))


def gazetteer_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name keys carried by several gazetteer rows, the kept row, and population ties.

    The window is per name key: a handful of homonyms, bounded by the gazetteer.
    """
    keyed = clean.gazetteer_keyed(read_table(spark, base_dir, "commune_gazetteer"))
    w = Window.partitionBy("nom")
    marked = keyed.withColumn("top_pop", F.max("population").over(w))
    per = marked.groupBy("nom").agg(
        F.count(F.lit(1)).alias("communes"), F.count_distinct("nom_standard_majuscule").alias("raw_spellings"),
        F.min_by(F.struct(F.col("code_commune"), F.col("latitude"), F.col("longitude")),
                 F.struct(*clean.preference())).alias("kept"),
        F.count(F.when(F.col("population") == F.col("top_pop"), 1)).alias("at_top"))
    return per.where(F.col("communes") >= 2).select(
        "nom", F.col("communes").cast("bigint"), F.col("raw_spellings").cast("bigint"),
        F.col("kept.code_commune").alias("kept_code"), (F.col("at_top") >= 2).alias("tied"),
        (F.col("kept.latitude").isNotNull() & F.col("kept.longitude").isNotNull()).alias("kept_has_coordinates"))


def _parsed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results of the clean run before its fences (the written parsed stage)."""
    return clean.parsed_stage(spark, base_dir)


def iqr_outlier_fences(spark: SparkSession, base_dir: str, t: float = 1000.0) -> DataFrame:
    """Global quartile fences with multiplier ``t`` and how many results they keep."""
    values = _parsed_values(spark, base_dir)
    q = exact_percentiles(values, "resultat", [0.25, 0.75], count_out="n")
    lo, hi = fence_bounds(F.col("q")[0], F.col("q")[1], t)
    fences = q.select(F.struct(F.col("n"), F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"),
                               lo.alias("lo"), hi.alias("hi")).alias("s")).scalar()
    kept = values.agg(F.count(F.when(F.col("resultat").between(fences["lo"], fences["hi"]), 1)).alias("kept"))
    return kept.select(F.lit(float(t)).alias("t"), fences["n"].alias("n"), fences["q1"].alias("q1"),
                       fences["q3"].alias("q3"), fences["lo"].alias("lo"), fences["hi"].alias("hi"),
                       F.col("kept").cast("bigint").alias("kept"),
                       (fences["n"] - F.col("kept")).cast("bigint").alias("dropped"))


def approx_outlier_fences(spark: SparkSession, base_dir: str, t: float = 1000.0) -> DataFrame:
    """Fences from sketch quartiles (rank error <= n/10000); counts exact for those fences."""
    values = _parsed_values(spark, base_dir)
    q = values.agg(F.count("resultat").alias("n"),
                   F.percentile_approx("resultat", F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias("q"))
    lo, hi = fence_bounds(F.col("q")[0], F.col("q")[1], t)
    fences = q.select(F.struct(F.col("n"), F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"),
                               lo.alias("lo"), hi.alias("hi")).alias("s")).scalar()
    kept = values.agg(F.count(F.when(F.col("resultat").between(fences["lo"], fences["hi"]), 1)).alias("kept"))
    return kept.select(fences["n"].cast("bigint").alias("n"), fences["q1"].alias("q1"), fences["q3"].alias("q3"),
                       fences["lo"].alias("lo"), fences["hi"].alias("hi"), F.col("kept").cast("bigint").alias("kept"),
                       (fences["n"] - F.col("kept")).cast("bigint").alias("dropped"))


def iqr_fences_by_radionuclide(spark: SparkSession, base_dir: str, t: float = 1.5) -> DataFrame:
    """Tukey fences per radionuclide and unit, with kept and dropped counts."""
    values = _parsed_values(spark, base_dir)
    keys = ["radion", "unite"]
    q = exact_percentiles(values, "resultat", [0.25, 0.75], by=keys, count_out="n")
    lo, hi = fence_bounds(F.col("q")[0], F.col("q")[1], t)
    fences = q.select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"), lo.alias("lo"), hi.alias("hi"))
    kept = (values.join(fences.select(*keys, "lo", "hi"), keys)
            .groupBy(*keys).agg(F.count(F.when(F.col("resultat").between(F.col("lo"), F.col("hi")), 1)).alias("kept")))
    out = fences.join(kept, keys, "left").withColumn("kept", F.coalesce(F.col("kept"), F.lit(0)))
    return out.select(*keys, F.col("n").cast("bigint"), "q1", "q3", "lo", "hi", F.col("kept").cast("bigint"),
                      (F.col("n") - F.col("kept")).cast("bigint").alias("dropped"))


def clean_funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts after each stage of the clean run, raw lines to linked rows."""
    raw = read_table(spark, base_dir, "rad_samples")
    required = clean.required_samples(clean.tokenised_samples(raw))
    stages = [
        ("raw", raw), ("required", required), ("first_copy", clean.first_copies_stage(spark, base_dir)),
        ("numeric", clean.parsed_stage(spark, base_dir)),
        ("fenced", clean.clean_radiation_stage(spark, base_dir)),
        ("geolocated", clean.geolocated_stage(spark, base_dir)), ("linked", clean.linked_stage(spark, base_dir)),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), F.lit(i).alias("ordinal"), "rows")
             for i, (name, df) in enumerate(stages, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("ordinal").cast("int"), F.col("rows").cast("bigint"))


def link_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept, total and rate for the geolocation and weather-link stages."""
    geo = clean.geolocation_counts(clean.clean_radiation_stage(spark, base_dir), clean.clean_gazetteer_stage(spark, base_dir))
    geo = geo.select(F.lit("geolocate").alias("stage"), "kept", "total")
    link = (clean.linked_stage(spark, base_dir).agg(F.count(F.lit(1)).alias("kept"))
            .join(clean.geolocated_stage(spark, base_dir).agg(F.count(F.lit(1)).alias("total")))
            .select(F.lit("link").alias("stage"), "kept", "total"))
    both = geo.unionByName(link)
    return both.select("stage", F.col("kept").cast("bigint"), F.col("total").cast("bigint"),
                       F.try_divide(F.col("kept").cast("double"), F.col("total")).alias("rate"))


REASONS = ["no_commune_match", "no_coordinates", "bad_start_date", "no_weather_that_day", "beyond_bound"]


def unlinked_samples_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned samples that never reach the linked table, by the first reason that stops them."""
    cleaned = clean.clean_radiation_stage(spark, base_dir)
    gaz = clean.clean_gazetteer_stage(spark, base_dir).withColumn("__hit", F.lit(True))
    weather_days = clean.clean_weather_stage(spark, base_dir).select(F.col("day").alias("__wday")).distinct()
    marked = cleaned.join(gaz.withColumnRenamed("nom", "commune"), "commune", "left")
    start = parse.start_timestamp(F.col("date_debut_prelevement"))
    marked = marked.withColumn("__start", start).join(
        weather_days.withColumn("__has_weather", F.lit(True)), F.col("__start") == F.col("__wday"), "left")
    reason = (F.when(F.col("__hit").isNull(), F.lit("no_commune_match"))
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_coordinates"))
              .when(F.col("__start").isNull(), F.lit("bad_start_date"))
              .when(F.col("__has_weather").isNull(), F.lit("no_weather_that_day"))
              .otherwise(F.lit("within_reach")))
    counts = marked.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("samples"))
    linked = clean.linked_stage(spark, base_dir).agg(F.count(F.lit(1)).alias("linked"))
    per = counts.agg(F.map_from_entries(F.collect_list(F.struct("reason", "samples"))).alias("m")).join(linked)
    beyond = F.coalesce(F.col("m")["within_reach"], F.lit(0)) - F.col("linked")
    rows = F.array(*[F.struct(F.lit(r).alias("reason"),
                              (beyond if r == "beyond_bound" else F.coalesce(F.col("m")[r], F.lit(0))).alias("samples"))
                     for r in REASONS])
    return per.select(F.explode(rows).alias("r")).select("r.reason", F.col("r.samples").cast("bigint").alias("samples"))


def late_file_report(spark: SparkSession, base_dir: str, late_after_days: int = 90) -> DataFrame:
    """Per delivered file: rows, latest parsable sample day, landing time and lag."""
    raw = read_table(spark, base_dir, "rad_samples")
    per = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.to_date(parse.start_timestamp(F.col("date_debut_prelevement")))).alias("last_sample_day"),
        F.max("landed_at").alias("landed_at"))
    lag = F.datediff(F.to_date("landed_at"), F.col("last_sample_day"))
    return per.select("source_file", F.col("rows").cast("bigint"), "last_sample_day", "landed_at",
                      lag.cast("int").alias("lag_days"), (lag > late_after_days).alias("late"))


def slice_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested or delivered file: rows landed, missing and unexpected flags."""
    manifest = read_table(spark, base_dir, "slice_manifest").select(
        F.col("file_name"), F.lit(True).alias("requested")).distinct()
    delivered = read_table(spark, base_dir, "rad_samples").groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_no").alias("distinct_lines"))
    out = manifest.join(delivered, "file_name", "full_outer")
    requested = F.coalesce(F.col("requested"), F.lit(False))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select("file_name", text.name_token(F.col("file_name"), 2).alias("medium"), requested.alias("requested"),
                      rows.alias("rows"), F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
                      (requested & (rows == 0)).alias("missing"), (~requested & (rows > 0)).alias("unexpected"))


def weather_duplicate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid point-days delivered more than once, distinct rain values and full identity."""
    w = read_table(spark, base_dir, "weather_daily")
    rows = w.withColumn("day", parse.compact_day(F.col("date"))).where(
        F.col("lambx").isNotNull() & F.col("lamby").isNotNull() & F.col("day").isNotNull())
    rain = parse.nan_to_null(F.col("preliq"))
    whole = F.struct(*[F.col(c) for c in w.columns])
    per = rows.groupBy("lambx", "lamby", "day").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(rain).alias("rain_known"),
        F.max(rain.isNull().cast("int")).alias("rain_missing"), F.count_distinct(whole).alias("variants"))
    return per.where(F.col("copies") >= 2).select(
        "lambx", "lamby", "day", F.col("copies").cast("bigint"),
        (F.col("rain_known") + F.col("rain_missing")).cast("bigint").alias("rain_values"),
        (F.col("variants") == 1).alias("identical"))


def weather_monthly_rain_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rain and snow statistics per weather grid point."""
    w = read_table(spark, base_dir, "weather_daily")
    kept = (clean.weather_required(w).withColumn("day", parse.compact_day(F.col("date"))).where(F.col("day").isNotNull())
            .withColumn("prenei", parse.nan_to_null(F.col("prenei"))))
    return kept.groupBy("lambx", "lamby", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("preliq") >= 1, 1)).alias("rain_days"),
        F.sum("preliq").alias("total_rain"), F.max("preliq").alias("max_rain"),
        F.count(F.when(F.col("prenei") > 0, 1)).alias("snow_days"))


def weather_coverage_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: reporting grid points, geolocated samples and how many found weather."""
    w = clean.clean_weather_stage(spark, base_dir).groupBy(F.to_date("day").alias("day")).agg(
        F.count_distinct("lambx", "lamby").alias("grid_points"))
    start = F.col("date_debut_prelevement")
    midnight = start == F.to_date(start).cast("timestamp_ntz")
    g = clean.geolocated_stage(spark, base_dir).groupBy(F.to_date(start).alias("day")).agg(
        F.count(F.when(midnight, 1)).alias("samples"))
    ls = F.col("date_start_sampling_radioactivity")
    lk = clean.linked_stage(spark, base_dir).where(ls == F.to_date(ls).cast("timestamp_ntz")).groupBy(
        F.to_date(ls).alias("day")).agg(F.count(F.lit(1)).alias("linked"))
    out = w.join(g, "day", "full_outer").join(lk, "day", "left")
    samples = F.coalesce(F.col("samples"), F.lit(0)).cast("bigint")
    linked = F.coalesce(F.col("linked"), F.lit(0)).cast("bigint")
    return out.select("day", F.coalesce(F.col("grid_points"), F.lit(0)).cast("bigint").alias("grid_points"),
                      samples.alias("samples"), linked.alias("linked"),
                      F.when(samples > 0, linked / samples).alias("link_rate"))


def lambert_grid_to_wgs84(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct weather grid point converted to WGS84, with its row count."""
    w = read_table(spark, base_dir, "weather_daily").where(F.col("lambx").isNotNull() & F.col("lamby").isNotNull())
    points = w.groupBy("lambx", "lamby").agg(F.count(F.lit(1)).alias("rows")).withColumns({
        "__x": F.col("lambx").cast("double") * 100.0, "__y": F.col("lamby").cast("double") * 100.0})
    return with_wgs84_from_lambert2e(points, "__x", "__y").select(
        "lambx", "lamby", "latitude", "longitude", F.col("rows").cast("bigint"))


def unit_by_medium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per raw medium in the cleaned samples, their share and merged spelling key."""
    rows = clean.clean_radiation_stage(spark, base_dir)
    per = rows.groupBy(F.col("milieu_de_collecte").alias("medium"), F.col("unite").alias("unit")).agg(
        F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("medium"))
    return per.select("medium", "unit", F.col("rows").cast("bigint"), share.alias("share_in_medium"),
                      F.lower(text.trimmed(F.col("unit"))).alias("unit_key"))
