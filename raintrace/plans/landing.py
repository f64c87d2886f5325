"""Landing jobs: raw sample lines and the raw weather grid as typed,
partitioned tables, plus consolidation of per-slice tables.

Each job writes its output under a folder it is given (replacing what a
previous run wrote there) and returns the landed rows read back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintrace.functions import parse, text
from raintrace.plans.clean import LINKED_SCHEMA, RAW_COLUMNS, run_clean
from raintrace.session import run_folder
from raintrace.sources.delivered import read_delivered_files, read_gazetteer_file, read_weather_files
from raintrace.sources.tables import read_table

log = logging.getLogger(__name__)

TABLES_TOGETHER = 200
LANDED_COLUMNS = ["source_file", "line_no", "medium", "period_start", "period_end", *RAW_COLUMNS]


def with_slice(raw: DataFrame) -> DataFrame:
    """Medium and requested period taken from each file name
    (``<prefix>_<medium>_<from>_to_<to>_...``; period end exclusive)."""
    return raw.select(
        "source_file", "line_no", text.name_token(F.col("source_file"), 2).alias("medium"),
        parse.file_period(F.col("source_file"), 3).alias("period_start"),
        parse.file_period(F.col("source_file"), 5).alias("period_end"), *RAW_COLUMNS)


def land_sample_rows(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write raw sample lines (text untouched) partitioned by medium and period;
    return (landed rows, rows landed per file)."""
    landed = with_slice(raw)
    landed.write.mode("overwrite").partitionBy("medium", "period_start", "period_end").parquet(f"{out_dir}/samples")
    back = raw.sparkSession.read.parquet(f"{out_dir}/samples")
    per_file = back.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    per_file.write.mode("overwrite").parquet(f"{out_dir}/rows_per_file")
    log.info("landed %s; rows per file are in %s/rows_per_file", out_dir, out_dir)
    return back.select(*LANDED_COLUMNS), per_file


def land_delivered_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str,
                         numbered_by: str | None = None) -> DataFrame:
    """Read delivered ``;`` files (all text, headers matched by name) and land them.

    ``numbered_by`` names a column of the files that carries the line numbers; without
    it lines are counted from 1.
    """
    extra = [numbered_by] if numbered_by else []
    rows = read_delivered_files(spark, paths, [*RAW_COLUMNS, *extra])
    if numbered_by:
        rows = rows.withColumn("line_no", F.col(numbered_by).cast("bigint"))
    landed, _ = land_sample_rows(rows, out_dir)
    return landed


def linked_from_files(spark: SparkSession, samples: str | Sequence[str], gazetteer: str, weather: str, out_dir: str) -> DataFrame:
    """The clean run from delivered files alone: land them as tables, link, return the linked table.

    Earlier tables and output in ``out_dir`` are replaced in full, so files that were
    added, changed or removed since count as in a first run.
    """
    tables = {"rad_samples": read_delivered_files(spark, samples), "commune_gazetteer": read_gazetteer_file(spark, gazetteer),
              "weather_daily": read_weather_files(spark, weather)}
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/landed/{name}.parquet")
    run_clean(spark, f"{out_dir}/landed", out_dir)
    return spark.read.schema(f"{LINKED_SCHEMA}, year int").parquet(f"{out_dir}/linked").drop("year")


WEATHER_LANDED = ["lambx", "lamby", "date", "day", "prenei", "preliq", "t_q", "ff_q"]


def typed_weather(weather: DataFrame) -> DataFrame:
    """Raw weather rows with a strictly parsed ``day`` (null when the text is not a
    real ``yyyyMMdd`` day) and NaN rain/snow as null."""
    return weather.select("lambx", "lamby", "date", parse.compact_day(F.col("date")).alias("day"),
                          parse.nan_to_null(F.col("prenei")).alias("prenei"),
                          parse.nan_to_null(F.col("preliq")).alias("preliq"), "t_q", "ff_q")


def write_weather(typed: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Rows with a day go to ``grid`` partitioned by year; the rest to ``quarantine``."""
    (typed.where(F.col("day").isNotNull()).withColumn("year", F.year("day"))
     .write.mode(mode).partitionBy("year").parquet(f"{out_dir}/grid"))
    typed.where(F.col("day").isNull()).write.mode(mode).parquet(f"{out_dir}/quarantine")


def read_landed_weather(spark: SparkSession, out_dir: str) -> DataFrame:
    grid = spark.read.parquet(f"{out_dir}/grid").drop("year").select(*WEATHER_LANDED)
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").select(*WEATHER_LANDED)
    return grid.unionByName(quarantine)


def land_weather_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the raw weather grid typed, partitioned by year, bad days quarantined."""
    out_dir = run_folder(spark, "land-weather")
    write_weather(typed_weather(read_table(spark, base_dir, "weather_daily")), out_dir)
    return read_landed_weather(spark, out_dir)


def consolidate_tables(spark: SparkSession, database: str, prefix: str, output: str,
                       medium_token: int = 1) -> DataFrame:
    """Union every table of ``database`` named ``<prefix>...`` except ``output``
    itself, by column name, tagged with its name and the ``medium_token``-th
    ``_`` token of the name after the prefix; overwrite ``output`` with it.
    Excluding ``output`` makes a second run read the same inputs and write the
    same rows.  Without matching tables the result has no rows.

    ``TABLES_TOGETHER`` tables are added at a time, so a query plan stays small
    however many there are."""
    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if t.name.startswith(prefix) and t.name != output)
    if not names:
        return spark.createDataFrame([], "table_name string, medium string")
    schemas = {n: spark.table(f"{database}.`{n}`").drop("table_name", "medium").schema for n in names}
    # Tables with equal columns count once for the columns and types of the whole.
    kinds = {s.json(): s for s in schemas.values()}
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [spark.createDataFrame([], s) for s in kinds.values()]).schema
    location = spark.sql(f"DESCRIBE DATABASE EXTENDED {database}").where(
        F.col("info_name") == "Location").select("info_value").first()["info_value"]

    def tagged(name: str) -> str:
        own = {c.lower() for c in schemas[name].names}
        cells = [f"CAST({f'`{f.name}`' if f.name.lower() in own else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in whole]
        return f"SELECT {', '.join([*cells, f"'{name}' AS table_name"])} FROM {database}.`{name}`"

    medium = text.name_token(F.substr("table_name", F.lit(len(prefix) + 1)), medium_token)
    for start in range(0, len(names), TABLES_TOGETHER):
        part = spark.sql(" UNION ALL ".join(map(tagged, names[start:start + TABLES_TOGETHER]))).withColumn("medium", medium)
        (part.write.mode("append" if start else "overwrite").option("path", f"{location.rstrip('/')}/{output}")
         .saveAsTable(f"{database}.{output}"))
    return spark.table(f"{database}.{output}")
