"""Odd values that once gave wrong results, and clean runs over changed inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from raintrace.functions import parse, text
from raintrace.plans import clean


def _value(spark, expression):
    return spark.range(1).select(expression.alias("x")).first()["x"]


def test_start_times_are_strict(spark):
    for wrong in ("2020-01-01 10:00:60", "2020-01-01\n", "2020-01-01 10:00:00\n"):
        assert _value(spark, parse.start_timestamp(F.lit(wrong))) is None
    assert _value(spark, parse.start_timestamp(F.lit("2020-01-01 10:00:59"))).second == 59


def test_names_with_combining_and_rare_accents(spark):
    assert _value(spark, text.commune_key(F.lit("E\u0301vry"))) == "EVRY"
    assert _value(spark, text.display_key(F.lit("H\u1ebf"))) == "he"


def test_second_clean_run_sees_a_changed_input_and_bound(spark, small_dir, scratch):
    base = os.path.join(scratch, "in")
    for name in ("commune_gazetteer", "weather_daily", "rad_samples"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    first = clean.run_clean(spark, base, f"{scratch}/a")["link"]
    near = clean.run_clean(spark, base, f"{scratch}/b", bound_m=5000.0)["link"]
    assert near.kept < first.kept
    farthest = spark.read.schema(clean.LINKED_SCHEMA).parquet(f"{scratch}/b/linked").agg(F.max("distance_measurement_weather_and_radiation_m")).first()[0]
    assert farthest is None or farthest <= 5000
    spark.read.parquet(f"{small_dir}/rad_samples.parquet").limit(100).write.mode("overwrite").parquet(f"{base}/rad_samples.parquet")
    assert clean.run_clean(spark, base, f"{scratch}/a")["link"].total < first.total
