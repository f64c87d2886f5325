"""The clean run: raw samples, gazetteer and weather grid -> one linked table.

Stages (each a ``DataFrame -> DataFrame`` transform):

1. samples: null tokens, medium from the file name, required fields, keep the
   first delivered copy per sample key, commune join key, lenient numeric
   result, global quartile fences (1000 x IQR by default);
2. gazetteer: name key, centre-else-town-hall coordinates, most populated
   commune per name;
3. weather: required fields, strict ``yyyyMMdd`` day, Lambert II extended ->
   WGS84;
4. geolocation: samples joined to the gazetteer by name key, start parsed;
5. link: nearest same-day grid point within 50 km (see ``operators.nearest``).

``run_clean`` writes the linked table partitioned by year plus a ``;`` CSV
export, replacing earlier output, and reports kept/total/rate per stage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raintrace.functions import parse, text
from raintrace.functions.geo import with_wgs84_from_lambert2e
from raintrace.operators.dedup import best_per_key, first_per_key
from raintrace.operators.nearest import nearest_within
from raintrace.operators.quantiles import global_fences
from raintrace.plans.stages import known_path, remember, written_stage
from raintrace.session import run_folder
from raintrace.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_COLUMNS = [
    "date_debut_prelevement", "date_fin_prelevement", "resultat", "incertitude_absolue", "unite",
    "commune", "espece", "nature", "radion", "milieu_de_collecte",
]
REQUIRED = ["commune", "date_debut_prelevement", "resultat", "unite", "radion"]
SAMPLE_KEY = ["date_debut_prelevement", "date_fin_prelevement", "commune", "radion", "milieu_de_collecte"]
DELIVERY_ORDER = ["source_file", "line_no"]

LINK_BOUND_M = 50_000.0
FENCE_MULTIPLIER = 1000.0

# Linked table: sample column -> published column id.
LINKED_NAMES = {
    "date_debut_prelevement": "date_start_sampling_radioactivity",
    "date_fin_prelevement": "date_end_sampling_radioactivity",
    "resultat": "result_radioactivity",
    "incertitude_absolue": "absolute_uncertainty_radioactivity",
    "unite": "unit_radioactivity",
    "commune": "municipality_name",
    "espece": "species_measurement_environment_radioactivity",
    "nature": "nature_measurement_environment_radioactivity",
    "radion": "radionuclide",
    "milieu_de_collecte": "measurement_environment",
    "latitude": "latitude",
    "longitude": "longitude",
    "w_day": "date_weather",
    "w_prenei": "snowfall",
    "w_preliq": "rainfall",
    "distance_m": "distance_measurement_weather_and_radiation_m",
}
LINKED_COLUMNS = list(LINKED_NAMES.values())


# ---------------------------------------------------------------- samples

def tokenised_samples(raw: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Raw sample rows with null tokens turned into nulls and the medium label
    taken from the file name (second ``_`` token: soil -> Sol, water -> Eau)."""
    medium = text.medium_label(text.name_token(F.col("source_file"), 2))
    cols = [F.col(c) for c in keep]
    for c in RAW_COLUMNS:
        cols.append(medium.alias(c) if c == "milieu_de_collecte" else text.null_tokens_to_null(F.col(c)).alias(c))
    return raw.select(*cols)


def required_samples(tokenised: DataFrame) -> DataFrame:
    """Rows with every required field present."""
    return tokenised.dropna(how="any", subset=REQUIRED)


def first_copies(required: DataFrame, count_col: str | None = None) -> DataFrame:
    """The first delivered row (by file name, then line) per sample key; raw text, nulls equal."""
    return first_per_key(required, SAMPLE_KEY, DELIVERY_ORDER, count_col)


def parsed_samples(first: DataFrame) -> DataFrame:
    """Commune join key and numeric result; rows whose result does not parse are dropped."""
    out = first.withColumns({
        "commune": text.commune_key(F.col("commune")),
        "resultat": parse.lenient_double(F.col("resultat")),
    })
    return out.where(F.col("resultat").isNotNull())


def fenced(parsed: DataFrame, multiplier: float = FENCE_MULTIPLIER) -> DataFrame:
    """Rows whose result lies within the global quartile fences, inclusive."""
    fences = global_fences(parsed, "resultat", multiplier)
    return parsed.where(F.col("resultat").between(fences["lo"], fences["hi"]))


def clean_samples(raw: DataFrame, multiplier: float = FENCE_MULTIPLIER) -> DataFrame:
    """The ten sample columns after the whole sample cleaning."""
    required = required_samples(tokenised_samples(raw))
    return fenced(parsed_samples(first_copies(required)), multiplier).select(*RAW_COLUMNS)


# -------------------------------------------------------------- gazetteer

def gazetteer_keyed(gaz: DataFrame) -> DataFrame:
    """Gazetteer rows with name key ``nom`` and filled coordinates; null names dropped."""
    lat = F.coalesce(parse.nan_to_null(F.col("latitude_centre")), parse.nan_to_null(F.col("latitude_mairie")))
    lon = F.coalesce(parse.nan_to_null(F.col("longitude_centre")), parse.nan_to_null(F.col("longitude_mairie")))
    return (gaz.withColumns({"nom": text.commune_key(F.col("nom_standard_majuscule")),
                             "latitude": lat, "longitude": lon})
            .where(F.col("nom").isNotNull()))


def preference() -> list[Column]:
    """Most populated first, null populations last, ties to the smallest code."""
    return [F.col("population").isNull(), -F.col("population"), F.col("code_commune")]


def clean_gazetteer_rows(gaz: DataFrame) -> DataFrame:
    """One row per name key: the preferred commune's coordinates."""
    keyed = gazetteer_keyed(gaz).select("nom", "population", "code_commune", "latitude", "longitude")
    return best_per_key(keyed, ["nom"], preference()).select("nom", "latitude", "longitude")


# ---------------------------------------------------------------- weather

def weather_required(weather: DataFrame) -> DataFrame:
    """Rows with coordinates, a day text and a real rainfall value."""
    return weather.where(F.col("lambx").isNotNull() & F.col("lamby").isNotNull() & F.col("date").isNotNull()
                         & F.col("preliq").isNotNull() & ~F.isnan(F.col("preliq")))


def grid_points_wgs84(weather: DataFrame) -> DataFrame:
    """Distinct (lambx, lamby) grid points with their WGS84 latitude and longitude."""
    points = weather.select("lambx", "lamby").distinct().withColumns({
        "__x": F.col("lambx").cast("double") * 100.0,
        "__y": F.col("lamby").cast("double") * 100.0,
    })
    return with_wgs84_from_lambert2e(points, "__x", "__y").select("lambx", "lamby", "latitude", "longitude")


def clean_weather_rows(weather: DataFrame, keep_grid: bool = False) -> DataFrame:
    """Typed weather rows: ``day`` at midnight, snow, rain, WGS84 position.

    Grid points repeat every day, so only distinct points are converted and
    joined back.  The point table is bounded by the grid, not by the days.
    """
    kept = weather_required(weather).withColumn("day", parse.compact_day(F.col("date")).cast("timestamp_ntz"))
    kept = kept.where(F.col("day").isNotNull()).withColumn("prenei", parse.nan_to_null(F.col("prenei")))
    points = grid_points_wgs84(kept)
    located = kept.join(points, ["lambx", "lamby"], "inner")
    cols = ["day", "prenei", "preliq", "latitude", "longitude"]
    return located.select(*(["lambx", "lamby"] if keep_grid else []), *cols)


# ------------------------------------------------------------ geolocation

def geolocate(clean: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Samples with the coordinates of their commune and a parsed start timestamp."""
    gaz = gazetteer.select("nom", "latitude", "longitude")
    joined = clean.join(gaz, clean["commune"] == gaz["nom"], "inner").drop("nom")
    joined = joined.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    joined = joined.withColumn("date_debut_prelevement", parse.start_timestamp(F.col("date_debut_prelevement")))
    return joined.where(F.col("date_debut_prelevement").isNotNull()).select(*RAW_COLUMNS, "latitude", "longitude")


# ------------------------------------------------------------------- link

WEATHER_TIES = ["w_latitude", "w_longitude", "w_preliq", "w_prenei"]


def weather_side(weather: DataFrame) -> DataFrame:
    return weather.select(F.col("day").alias("w_day"), F.col("latitude").alias("w_latitude"),
                          F.col("longitude").alias("w_longitude"), F.col("preliq").alias("w_preliq"),
                          F.col("prenei").alias("w_prenei"))


def sample_points(geolocated: DataFrame, calendar_day: bool = False) -> DataFrame:
    """Distinct (match day, latitude, longitude) of the samples: many samples share
    a commune centre and a day, so the spatial search runs once per point-day."""
    match = F.col("date_debut_prelevement")
    if calendar_day:
        match = F.to_date(match).cast("timestamp_ntz")
    return geolocated.select(match.alias("s_day"), "latitude", "longitude").distinct()


def nearest_weather(points: DataFrame, weather: DataFrame, bound_m: float = LINK_BOUND_M) -> DataFrame:
    """Per sample point-day: the nearest same-day weather row within the bound
    (ties: smaller latitude, longitude, rainfall, then snowfall with null first)."""
    return nearest_within(
        points, weather_side(weather), bound_m,
        left_id=["s_day", "latitude", "longitude"], left_lat="latitude", left_lon="longitude",
        right_lat="w_latitude", right_lon="w_longitude", keys=[("s_day", "w_day")],
        tie_break=WEATHER_TIES, payload=["w_day", "w_latitude", "w_longitude", "w_prenei", "w_preliq"],
    )


def link(geolocated: DataFrame, weather: DataFrame, bound_m: float = LINK_BOUND_M,
         calendar_day: bool = False, keep_grid_point: bool = False) -> DataFrame:
    """Each geolocated sample with its nearest same-day weather row, as the
    16-column linked table; samples without one are dropped."""
    nearest = nearest_weather(sample_points(geolocated, calendar_day), weather, bound_m)
    match = F.col("date_debut_prelevement")
    if calendar_day:
        match = F.to_date(match).cast("timestamp_ntz")
    rows = geolocated.withColumn("s_day", match)
    joined = rows.join(nearest, ["s_day", "latitude", "longitude"], "inner")
    cols = [F.col(src).alias(dst) for src, dst in LINKED_NAMES.items()]
    if keep_grid_point:
        cols += [F.col("w_latitude").alias("grid_latitude"), F.col("w_longitude").alias("grid_longitude")]
    return joined.select(*cols)


# ------------------------------------------------------------ job stages

def first_copies_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivered copy per sample key with its copy count, written once and
    shared by the clean run and the de-duplication audits."""
    def build() -> DataFrame:
        required = required_samples(tokenised_samples(read_table(spark, base_dir, "rad_samples")))
        return first_copies(required, count_col="copies")
    return written_stage(spark, base_dir, "first_copies", build)


def parsed_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First copies with parsed results, written once: the fence quantiles and
    the fence filter both read it instead of repeating the de-duplication."""
    return written_stage(spark, base_dir, "parsed", lambda: parsed_samples(
        first_copies_stage(spark, base_dir).select(*DELIVERY_ORDER, *RAW_COLUMNS)).select(*RAW_COLUMNS))


def clean_radiation_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return written_stage(spark, base_dir, "clean_radiation",
                         lambda: fenced(parsed_stage(spark, base_dir)).select(*RAW_COLUMNS))


def clean_gazetteer_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return written_stage(spark, base_dir, "clean_gazetteer",
                         lambda: clean_gazetteer_rows(read_table(spark, base_dir, "commune_gazetteer")))


def clean_weather_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean weather with its grid coordinates kept (dropped by the public job)."""
    return written_stage(spark, base_dir, "clean_weather",
                         lambda: clean_weather_rows(read_table(spark, base_dir, "weather_daily"), keep_grid=True))


def geolocated_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return written_stage(spark, base_dir, "geolocated", lambda: geolocate(
        clean_radiation_stage(spark, base_dir), clean_gazetteer_stage(spark, base_dir)))


@dataclass
class StageReport:
    stage: str
    kept: int
    total: int

    @property
    def rate(self) -> float | None:
        return self.kept / self.total if self.total else None


def geolocation_counts(clean: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """kept/total as the clean run reports geolocation: a sample counts as kept
    when its commune has a gazetteer row with a latitude, whatever its date."""
    gaz = gazetteer.where(F.col("latitude").isNotNull()).select(F.col("nom").alias("commune")).distinct()
    marked = clean.join(gaz.withColumn("__hit", F.lit(1)), "commune", "left")
    return marked.agg(F.count(F.col("__hit")).alias("kept"), F.count(F.lit(1)).alias("total"))


def linked_grid_stage(spark: SparkSession, base_dir: str, bound_m: float = LINK_BOUND_M) -> DataFrame:
    """The linked rows plus the chosen grid point (``grid_latitude``, ``grid_longitude``)."""
    return written_stage(spark, base_dir, f"linked_grid_{bound_m:g}", lambda: link(
        geolocated_stage(spark, base_dir), clean_weather_stage(spark, base_dir), bound_m, keep_grid_point=True))


def run_clean(spark: SparkSession, base_dir: str, out_dir: str,
              bound_m: float = LINK_BOUND_M) -> dict[str, StageReport]:
    """The clean run end to end: writes ``out_dir/linked`` (Parquet partitioned by
    year of the sampling start) and ``out_dir/linked_csv`` (gzipped ``;`` CSV with
    header), replacing earlier output in full, and returns the stage reports."""
    clean = clean_radiation_stage(spark, base_dir)
    gazetteer = clean_gazetteer_stage(spark, base_dir)
    geolocated = geolocated_stage(spark, base_dir)
    linked = linked_grid_stage(spark, base_dir, bound_m).select(*LINKED_COLUMNS)
    (linked.withColumn("year", F.year("date_start_sampling_radioactivity"))
     .write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/linked", compression="zstd"))
    written = spark.read.schema(f"{LINKED_SCHEMA}, year int").parquet(f"{out_dir}/linked").drop("year")
    (written.write.mode("overwrite").option("sep", ";").option("header", True).option("compression", "gzip")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{out_dir}/linked_csv"))
    geo_counts = geolocation_counts(clean, gazetteer).first()
    reports = {
        "geolocate": StageReport("geolocate", geo_counts["kept"], geo_counts["total"]),
        "link": StageReport("link", written.count(), geolocated.count()),
    }
    for r in reports.values():
        log.info("%s: kept %d of %d (rate %s)", r.stage, r.kept, r.total, r.rate)
    return reports


def linked_stage(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """The linked table of ``base_dir`` for this session, running the clean run once.

    With ``year``, only that year's partition of the written table is read.
    """
    path = known_path(spark, base_dir, "linked")
    if path is None:
        out_dir = run_folder(spark, "clean-run")
        run_clean(spark, base_dir, out_dir)
        path = f"{out_dir}/linked"
        remember(spark, base_dir, "linked", path)
    linked = spark.read.schema(f"{LINKED_SCHEMA}, year int").parquet(path)
    if year is not None:
        linked = linked.where(F.col("year") == F.lit(year))
    return linked.drop("year").select(*LINKED_COLUMNS)


def dashboard_rows(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Linked rows ready for analysis: result and start present, medium labels in English
    (with ``year``, read from that year's partition only)."""
    linked = linked_stage(spark, base_dir, year)
    return (linked.where(F.col("result_radioactivity").isNotNull()
                         & F.col("date_start_sampling_radioactivity").isNotNull())
            .withColumn("measurement_environment", text.english_medium(F.col("measurement_environment"))))


# ------------------------------------------------------------- the jobs

def clean_radiation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sample rows (ten columns, numeric result)."""
    return clean_radiation_stage(spark, base_dir)


def clean_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per normalised commune name with its coordinates."""
    return clean_gazetteer_stage(spark, base_dir)


def clean_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed weather rows with WGS84 coordinates."""
    return clean_weather_stage(spark, base_dir).drop("lambx", "lamby")


def geolocate_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned samples with commune coordinates and a parsed start timestamp."""
    return geolocated_stage(spark, base_dir)


def link_samples_to_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """The linked 16-column table (runs the clean run once per session)."""
    return linked_stage(spark, base_dir)


LINKED_SCHEMA = (
    "date_start_sampling_radioactivity timestamp_ntz, date_end_sampling_radioactivity string, "
    "result_radioactivity double, absolute_uncertainty_radioactivity string, unit_radioactivity string, "
    "municipality_name string, species_measurement_environment_radioactivity string, "
    "nature_measurement_environment_radioactivity string, radionuclide string, measurement_environment string, "
    "latitude double, longitude double, date_weather timestamp_ntz, snowfall double, rainfall double, "
    "distance_measurement_weather_and_radiation_m double"
)


def load_linked_table(spark: SparkSession, path: str) -> DataFrame:
    """Dashboard rows from a written linked table; a typed empty table when
    nothing was written there yet (so every view shows "no data")."""
    from raintrace.operators.joins import require_columns

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], LINKED_SCHEMA)
    linked = spark.read.parquet(path)
    require_columns(linked, LINKED_COLUMNS, f"linked table at {path}")
    linked = linked.select(*LINKED_COLUMNS)
    return (linked.where(F.col("result_radioactivity").isNotNull()
                         & F.col("date_start_sampling_radioactivity").isNotNull())
            .withColumn("measurement_environment", text.english_medium(F.col("measurement_environment"))))


def load_linked_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The linked table loaded for analysis (the rows every dashboard job reads)."""
    return dashboard_rows(spark, base_dir)


def link_by_calendar_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link variant matching weather on the calendar day of the sampling start."""
    return link(geolocated_stage(spark, base_dir), clean_weather_stage(spark, base_dir), calendar_day=True)
