"""GeoJSON FeatureCollection files as a DataFrame of features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
# The nesting of coordinates depends on the geometry's type, so they are first kept as text.
COLLECTION_SCHEMA = ("type string, features array<struct<id string, type string, properties struct<code string, nom string>, "
                     "geometry struct<type string, coordinates string>>>")


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """One row per Polygon or MultiPolygon feature of every FeatureCollection under
    ``path``: ``feature_id``, ``type``, ``properties``, ``geometry``.

    ``feature_id`` is the feature's id, else its ``properties.code``.  The geometry is
    always given as a MultiPolygon.  A feature of another type keeps its row with null
    coordinates.  Each file is one JSON document; features are exploded in the task that
    parsed the file, with the schema declared up front (no inference pass).
    """
    docs = spark.read.schema(COLLECTION_SCHEMA).option("multiLine", True).json(path)
    feature, shape = docs.select(F.explode("features").alias("f")), F.col("f.geometry.coordinates")
    polygons = (F.when(F.col("f.geometry.type") == "Polygon", F.array(F.from_json(shape, POLYGON)))
                .when(F.col("f.geometry.type") == "MultiPolygon", F.from_json(shape, f"array<{POLYGON}>")))
    kind = F.when(polygons.isNotNull(), F.lit("MultiPolygon")).otherwise(F.col("f.geometry.type"))
    return feature.select(F.coalesce("f.id", "f.properties.code").alias("feature_id"), F.col("f.type").alias("type"),
                          F.col("f.properties").alias("properties"),
                          F.when(F.col("f.geometry").isNotNull(), F.struct(kind.alias("type"), polygons.alias("coordinates"))).alias("geometry"))


def write_feature_collection(features: DataFrame, path: str) -> None:
    """Write ``features`` (``properties``, ``geometry``) as GeoJSON under ``path``.

    Each part file is one FeatureCollection of the features of one group of codes, so
    no task holds the whole map.
    """
    feature = F.struct(F.lit("Feature").alias("type"), "properties", "geometry")
    (features.groupBy(F.pmod(F.xxhash64("properties.code"), F.lit(features.sparkSession.sparkContext.defaultParallelism)).alias("part"))
     .agg(F.collect_list(feature).alias("features"))
     .select(F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), "features"), {"ignoreNullFields": "false"}).alias("value"), "part")
     .write.partitionBy("part").mode("overwrite").text(path))
