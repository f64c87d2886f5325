"""Delivered ``;``-separated sample files read as an all-text table.

Every cell is read as text (no inference pass, no type drift between files).
Each file's own header row decides which column a cell belongs to, so files
whose headers come in a different order are matched by name, never by
position.  Line numbers are recovered without a per-file sort: rows of one
file split are contiguous in their partition, so a row's line is the split's
offset (a running count over the file's splits, one small row per split) plus
its position within the split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An unquoted empty cell is missing; a quoted empty cell ("") is the empty text.
# The reader's null marker is set to a text no delivered file contains, so
# that only truly empty cells come back as null.
NO_NULL_TEXT = "\u0000"

SAMPLE_HEADER = [
    "date_debut_prelevement", "date_fin_prelevement", "resultat", "incertitude_absolue", "unite",
    "commune", "espece", "nature", "radion", "milieu_de_collecte",
]

# Column titles in files of the public data portal.
SAMPLE_TITLES = {
    "Date de début de prélèvement": "date_debut_prelevement",
    "Date de fin de prélèvement": "date_fin_prelevement",
    "Résultat": "resultat",
    "Incertitude absolue": "incertitude_absolue",
    "Unité": "unite",
    "Commune": "commune",
    "Espèce": "espece",
    "Nature": "nature",
    "Radion": "radion",
    "Milieu de collecte": "milieu_de_collecte",
}
REQUIRED_COLUMNS = ["date_debut_prelevement", "resultat", "unite", "commune", "radion"]


def read_delivered_files(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = SAMPLE_HEADER,
                         sep: str = ";", titles: Mapping[str, str] = SAMPLE_TITLES,
                         required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """``source_file``, ``line_no`` (data lines from 1) and ``columns`` as text.

    A header cell names a column by its id or its title in ``titles``, in any case.  A file without
    one of the ``required`` columns fails the job; other columns it does not carry are
    null, and extra columns are ignored.
    """
    # One narrow pass finds the widest line, so no column is cut off.
    separators = F.length("value") - F.length(F.replace(F.col("value"), F.lit(sep), F.lit("")))
    width = 1 + ((spark.read.text(list(paths) if not isinstance(paths, str) else paths).agg(F.max(separators)).first()[0] or 0) // len(sep))
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    cells = (spark.read.schema(schema).option("sep", sep).option("header", False)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .option("nullValue", NO_NULL_TEXT).option("emptyValue", "")
             .option("mode", "PERMISSIVE").csv(list(paths) if not isinstance(paths, str) else paths))
    cells = cells.select("*", F.col("_metadata.file_name").alias("source_file"),
                         F.col("_metadata.file_block_start").alias("__block"),
                         F.monotonically_increasing_id().alias("__rid"))
    splits = cells.groupBy("source_file", "__block").agg(F.min("__rid").alias("__first"),
                                                         F.count(F.lit(1)).alias("__n"))
    before = F.coalesce(F.sum("__n").over(Window.partitionBy("source_file").orderBy("__block")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.withColumn("__offset", before)
    numbered = cells.join(splits.select("source_file", "__block", "__first", "__offset"),
                          ["source_file", "__block"])
    numbered = numbered.withColumn("__line", F.col("__offset") + F.col("__rid") - F.col("__first"))
    # Where each file has each column is found once per file, not once per line.
    titles_of = lambda name: [n.lower() for n in (name, *(title for title, column in titles.items() if column == name))]
    heads = F.array(*[F.lower(F.trim(F.regexp_replace(f"c{i}", "^\ufeff", ""))) for i in range(width)])
    place = lambda name: F.array_min(F.transform(F.filter(F.col("__heads"), lambda h: h.isin(*titles_of(name))), lambda h: F.array_position("__heads", h)))
    headers = (numbered.where(F.col("__line") == 0).select("source_file", heads.alias("__heads"))
               .select("source_file", *[place(name).cast("int").alias(f"p{i}") for i, name in enumerate(columns)]))
    data = numbered.where(F.col("__line") > 0).join(headers, "source_file")
    row = F.array(*[F.col(f"c{i}") for i in range(width)])
    named = []
    for i, name in enumerate(columns):
        cell = F.when(F.col(f"p{i}").isNotNull(), F.get(row, F.col(f"p{i}") - 1))
        if name in required:
            cell = cell.otherwise(F.raise_error(F.concat(F.lit(f"column {name} is missing in "), "source_file")).cast("string"))
        named.append(cell.alias(name))
    return data.select("source_file", F.col("__line").cast("bigint").alias("line_no"), *named)


GAZETTEER_SCHEMA = ("code_commune string, code_departement string, nom_standard_majuscule string, population bigint, "
                    "latitude_centre double, longitude_centre double, latitude_mairie double, longitude_mairie double")
WEATHER_SCHEMA = "lambx bigint, lamby bigint, date string, prenei double, preliq double, t_q double, ff_q double"
WEATHER_REQUIRED = ["lambx", "lamby", "date", "prenei", "preliq"]


def _read_titled(spark: SparkSession, path: str, sep: str, schema: str, required: Sequence[str]) -> DataFrame:
    """Columns of ``schema`` matched to each file's own header by name; cells that do not
    fit their type, and optional columns that a file lacks, are null."""
    fields = T.StructType.fromDDL(schema)
    cells = read_delivered_files(spark, path, columns=fields.names, sep=sep, titles={}, required=required)
    return cells.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


def read_gazetteer_file(spark: SparkSession, path: str) -> DataFrame:
    """The municipality list from a ``,``-separated file."""
    required = [f.name for f in T.StructType.fromDDL(GAZETTEER_SCHEMA) if f.name != "code_departement"]
    return _read_titled(spark, path, ",", GAZETTEER_SCHEMA, required)


def read_weather_files(spark: SparkSession, path: str) -> DataFrame:
    """Daily weather from ``;``-separated files, gzipped or not.

    A gzipped file is read by one task, so a long period should come as several files.
    """
    return _read_titled(spark, path, ";", WEATHER_SCHEMA, WEATHER_REQUIRED)
