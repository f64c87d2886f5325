"""Check SQL (DuckDB dialect) for the clean run, used by the tests to check
the Spark jobs against an independent formulation over the same tables.

The link is stated as a brute-force same-day join ranked by distance; names use
DuckDB's own accent stripping; the projection is written out step by step.
"""

from __future__ import annotations

from raintrace.functions.geo import (
    CLARKE_A, CLARKE_B, LAMBERT2E_C, LAMBERT2E_E, LAMBERT2E_LON0_DEG, LAMBERT2E_N, LAMBERT2E_XS,
    LAMBERT2E_YS, NTF_TO_WGS84_SHIFT, WGS84_A, WGS84_INV_F,
)

_TOKENS = "('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'NaN', 'nan', '#N/A', '<NA>')"
_RAW = ["date_debut_prelevement", "date_fin_prelevement", "resultat", "incertitude_absolue", "unite",
        "commune", "espece", "nature", "radion"]


def _key(expr: str) -> str:
    ascii_ = (f"replace(replace(replace(replace(replace(strip_accents(upper({expr})), 'Œ', 'OE'), 'Æ', 'AE'), "
              f"'ß', 'SS'), '’', ''''), '‘', '''')")
    return f"regexp_replace({ascii_}, '^L''', '')"


def _number(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') "
            f"THEN CASE WHEN starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END")


def _start(expr: str) -> str:
    return (f"COALESCE("
            f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({expr}, '%Y-%m-%d') END, "
            f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({expr}, '%d/%m/%Y') END)")


_tok_cols = ",\n    ".join(f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}" for c in _RAW)

SAMPLE_STAGES_SQL = f"""
tok AS (
  SELECT source_file, line_no, landed_at,
    {_tok_cols},
    CASE split_part(source_file, '_', 2) WHEN 'soil' THEN 'Sol' WHEN 'water' THEN 'Eau'
         ELSE split_part(source_file, '_', 2) END AS milieu_de_collecte
  FROM rad_samples),
req AS (
  SELECT * FROM tok WHERE commune IS NOT NULL AND date_debut_prelevement IS NOT NULL AND resultat IS NOT NULL
    AND unite IS NOT NULL AND radion IS NOT NULL),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_debut_prelevement, date_fin_prelevement, commune, radion,
                                 milieu_de_collecte ORDER BY source_file, line_no) AS rn FROM req) WHERE rn = 1),
parsed AS (
  SELECT * REPLACE ({_key('commune')} AS commune, {_number('resultat')} AS resultat) FROM firsts),
vals AS (SELECT * FROM parsed WHERE resultat IS NOT NULL),
quart AS (SELECT quantile_cont(resultat, 0.25) AS q1, quantile_cont(resultat, 0.75) AS q3 FROM vals),
clean AS (
  SELECT date_debut_prelevement, date_fin_prelevement, resultat, incertitude_absolue, unite, commune, espece,
         nature, radion, milieu_de_collecte
  FROM vals, quart WHERE resultat BETWEEN q1 - 1000 * (q3 - q1) AND q3 + 1000 * (q3 - q1))
"""

GAZETTEER_STAGES_SQL = f"""
gaz_keyed AS (
  SELECT {_key('nom_standard_majuscule')} AS nom,
         coalesce(latitude_centre, latitude_mairie) AS latitude,
         coalesce(longitude_centre, longitude_mairie) AS longitude, population, code_commune
  FROM commune_gazetteer WHERE nom_standard_majuscule IS NOT NULL),
gaz AS (
  SELECT nom, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY nom ORDER BY population DESC NULLS LAST, code_commune) AS rn
    FROM gaz_keyed) WHERE rn = 1)
"""


def _weather_sql() -> str:
    import math

    e = LAMBERT2E_E
    e2n = (CLARKE_A ** 2 - CLARKE_B ** 2) / CLARKE_A ** 2
    f = 1.0 / WGS84_INV_F
    e2w = f * (2.0 - f)
    sx, sy, sz = NTF_TO_WGS84_SHIFT
    parts = [f"""
w_kept AS (
  SELECT lambx, lamby, CAST(try_strptime(CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN date END, '%Y%m%d') AS TIMESTAMP) AS day,
         CASE WHEN isnan(prenei) THEN NULL ELSE prenei END AS prenei, preliq,
         100.0 * lambx - {LAMBERT2E_XS} AS dx, {LAMBERT2E_YS} - 100.0 * lamby AS dy
  FROM weather_daily
  WHERE lambx IS NOT NULL AND lamby IS NOT NULL AND date IS NOT NULL AND preliq IS NOT NULL AND NOT isnan(preliq)),
w0 AS (
  SELECT *, ln(sqrt(dx * dx + dy * dy) / {LAMBERT2E_C}) / -{LAMBERT2E_N} AS iso,
         {math.radians(LAMBERT2E_LON0_DEG)} + atan2(dx, dy) / {LAMBERT2E_N} AS lam
  FROM w_kept WHERE day IS NOT NULL),
p0 AS (SELECT *, 2 * atan(exp(iso)) - pi() / 2 AS phi FROM w0)"""]
    for i in range(1, 9):
        parts.append(f"""
p{i} AS (SELECT * REPLACE (2 * atan(pow((1 + {e} * sin(phi)) / (1 - {e} * sin(phi)), {e / 2}) * exp(iso)) - pi() / 2 AS phi) FROM p{i - 1})""")
    parts.append(f"""
g0 AS (
  SELECT *, {CLARKE_A} / sqrt(1 - {e2n} * sin(phi) * sin(phi)) AS nu FROM p8),
g1 AS (
  SELECT *, nu * cos(phi) * cos(lam) + ({sx}) AS gx, nu * cos(phi) * sin(lam) + ({sy}) AS gy,
         nu * (1 - {e2n}) * sin(phi) + ({sz}) AS gz FROM g0),
l0 AS (SELECT *, sqrt(gx * gx + gy * gy) AS pp, atan2(gz, sqrt(gx * gx + gy * gy) * (1 - {e2w})) AS lt FROM g1)""")
    for i in range(1, 7):
        parts.append(f"""
l{i} AS (SELECT * REPLACE (atan2(gz + {e2w} * ({WGS84_A} / sqrt(1 - {e2w} * sin(lt) * sin(lt))) * sin(lt), pp) AS lt) FROM l{i - 1})""")
    parts.append("""
weather AS (SELECT lambx, lamby, day, prenei, preliq, degrees(lt) AS latitude, degrees(atan2(gy, gx)) AS longitude FROM l6)
""")
    return ",".join(parts)


WEATHER_STAGES_SQL = _weather_sql()

GEO_STAGES_SQL = f"""
geo AS (
  SELECT {_start('c.date_debut_prelevement')} AS date_debut_prelevement, c.date_fin_prelevement, c.resultat,
         c.incertitude_absolue, c.unite, c.commune, c.espece, c.nature, c.radion, c.milieu_de_collecte,
         g.latitude, g.longitude
  FROM clean c JOIN gaz g ON c.commune = g.nom
  WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL AND {_start('c.date_debut_prelevement')} IS NOT NULL)
"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


def _link_sql(day_expr: str) -> str:
    return f"""
geo_id AS (SELECT *, row_number() OVER () AS sid FROM geo),
cand AS (
  SELECT s.*, w.day AS w_day, w.latitude AS w_lat, w.longitude AS w_lon, w.prenei AS w_snow, w.preliq AS w_rain,
         {_haversine('s.latitude', 's.longitude', 'w.latitude', 'w.longitude')} AS dist
  FROM geo_id s JOIN weather w ON w.day = {day_expr}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY dist, w_lat, w_lon, w_rain, w_snow NULLS FIRST) AS rk
  FROM cand WHERE dist <= 50000),
linked AS (
  SELECT date_debut_prelevement AS date_start_sampling_radioactivity,
         date_fin_prelevement AS date_end_sampling_radioactivity, resultat AS result_radioactivity,
         incertitude_absolue AS absolute_uncertainty_radioactivity, unite AS unit_radioactivity,
         commune AS municipality_name, espece AS species_measurement_environment_radioactivity,
         nature AS nature_measurement_environment_radioactivity, radion AS radionuclide,
         milieu_de_collecte AS measurement_environment, latitude, longitude, w_day AS date_weather,
         w_snow AS snowfall, w_rain AS rainfall, dist AS distance_measurement_weather_and_radiation_m,
         w_lat AS grid_latitude, w_lon AS grid_longitude, sid
  FROM ranked WHERE rk = 1)
"""


LINK_STAGES_SQL = _link_sql("s.date_debut_prelevement")

# Every stage of the clean run as one WITH list; queries append a SELECT.
CLEAN_RUN_CTES = "WITH " + ",".join([SAMPLE_STAGES_SQL, GAZETTEER_STAGES_SQL, WEATHER_STAGES_SQL,
                                     GEO_STAGES_SQL, LINK_STAGES_SQL])

LINKED_COLUMNS_SQL = """date_start_sampling_radioactivity, date_end_sampling_radioactivity, result_radioactivity,
  absolute_uncertainty_radioactivity, unit_radioactivity, municipality_name,
  species_measurement_environment_radioactivity, nature_measurement_environment_radioactivity, radionuclide,
  measurement_environment, latitude, longitude, date_weather, snowfall, rainfall,
  distance_measurement_weather_and_radiation_m"""

# Dashboard rows: the linked table with English medium labels.
DASHBOARD_CTES = CLEAN_RUN_CTES + """,
dash AS (
  SELECT * REPLACE (CASE measurement_environment WHEN 'Sol' THEN 'Soil' WHEN 'sol' THEN 'Soil'
                    WHEN 'Eau' THEN 'Water' WHEN 'eau' THEN 'Water' ELSE measurement_environment END
                    AS measurement_environment)
  FROM linked WHERE result_radioactivity IS NOT NULL AND date_start_sampling_radioactivity IS NOT NULL)
"""

CLEAN_RADIATION_SQL = "WITH " + SAMPLE_STAGES_SQL + " SELECT * FROM clean"
CLEAN_GAZETTEER_SQL = "WITH " + GAZETTEER_STAGES_SQL + " SELECT * FROM gaz"
CLEAN_WEATHER_SQL = "WITH " + WEATHER_STAGES_SQL + " SELECT day, prenei, preliq, latitude, longitude FROM weather"
GEOLOCATE_SAMPLES_SQL = CLEAN_RUN_CTES + " SELECT * FROM geo"
LINK_SAMPLES_TO_WEATHER_SQL = CLEAN_RUN_CTES + f" SELECT {LINKED_COLUMNS_SQL} FROM linked"
LOAD_LINKED_DATASET_SQL = DASHBOARD_CTES + f" SELECT {LINKED_COLUMNS_SQL} FROM dash"
LINK_BY_CALENDAR_DAY_SQL = ("WITH " + ",".join([SAMPLE_STAGES_SQL, GAZETTEER_STAGES_SQL, WEATHER_STAGES_SQL,
                                                 GEO_STAGES_SQL, _link_sql("CAST(CAST(s.date_debut_prelevement AS DATE) AS TIMESTAMP)")])
                            + f" SELECT {LINKED_COLUMNS_SQL} FROM linked")
