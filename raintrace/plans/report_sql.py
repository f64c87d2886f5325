"""Check SQL (DuckDB dialect) for the analysis, audit and spatial jobs.

Each statement restates a job's result over the same tables from scratch --
the clean run as CTEs (``clean_sql``), then plain grouping, windows and, for
the spatial jobs, brute-force distance joins -- so the tests compare two
independent formulations.
"""

from __future__ import annotations

from raintrace.plans.clean_sql import (
    CLEAN_RUN_CTES, DASHBOARD_CTES, GAZETTEER_STAGES_SQL, LINKED_COLUMNS_SQL, SAMPLE_STAGES_SQL,
    WEATHER_STAGES_SQL, _haversine, _key, _number, _start,
)

_RAIN_CLASS = ("CASE WHEN rainfall <= 0 THEN '0' WHEN rainfall < 5 THEN '1–5' "
               "WHEN rainfall < 10 THEN '5–10' ELSE '>10' END")
_CLASSES = "(VALUES ('0', 1), ('1–5', 2), ('5–10', 3), ('>10', 4)) AS c(rain_class, ordinal)"
_EDGES = [0.0] + [0.0125 * 2 ** i for i in range(16)] + [1000.0]
_BINS = "(VALUES " + ", ".join(f"({i}, '{_EDGES[i - 1]:g} - {_EDGES[i]:g}', {_EDGES[i - 1]!r}, {_EDGES[i]!r})"
                                 for i in range(1, 18)) + ") AS b(bin, label, lo, hi)"

KPI_CARDS_SQL = DASHBOARD_CTES + """,
k AS (
  SELECT count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) AS pairs,
         count(DISTINCT municipality_name) AS munis, count(*) AS samples,
         max(date_start_sampling_radioactivity) AS latest FROM dash)
SELECT CAST(CASE WHEN pairs = 0 THEN munis ELSE pairs END AS BIGINT) AS sites, samples, latest,
       format('{:,}', CASE WHEN pairs = 0 THEN munis ELSE pairs END) AS sites_text, format('{:,}', samples) AS samples_text,
       coalesce(strftime(latest, '%b %d, %Y'), '—') AS latest_text
FROM k"""

RAIN_HISTOGRAM_PCT_SQL = DASHBOARD_CTES + f""",
r AS (SELECT CASE WHEN rainfall < 0.1 THEN 'Dry' ELSE 'Rainy' END AS category, result_radioactivity AS v
      FROM dash WHERE unit_radioactivity = 'becquerel par litre'),
binned AS (SELECT r.category, b.bin, b.label FROM r JOIN {_BINS}
           ON (r.v > b.lo OR (b.bin = 1 AND r.v = 0)) AND r.v <= b.hi),
cats AS (SELECT DISTINCT category FROM binned),
spine AS (SELECT cats.category, b.bin, b.label FROM cats, {_BINS}),
counts AS (SELECT category, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT s.category, CAST(s.bin AS INTEGER) AS bin, s.label, coalesce(c.n, 0) AS n,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY s.category) AS pct
FROM spine s LEFT JOIN counts c USING (category, bin)"""

MAP_POINTS_WINSORISED_SQL = DASHBOARD_CTES + """,
rows AS (SELECT * FROM dash WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
q AS (SELECT count(result_radioactivity) AS n, quantile_cont(result_radioactivity, 0.05) AS lo,
             quantile_cont(result_radioactivity, 0.95) AS hi FROM rows)
SELECT municipality_name, latitude, longitude, date_start_sampling_radioactivity, result_radioactivity,
       CASE WHEN q.n >= 2 AND q.lo <> q.hi AND result_radioactivity IS NOT NULL
            THEN greatest(q.lo, least(q.hi, result_radioactivity)) ELSE result_radioactivity END AS colour,
       printf('%.3f', round(result_radioactivity, 3)) AS result_text
FROM rows, q"""

DAILY_SAMPLE_COUNTS_SQL = DASHBOARD_CTES + """
SELECT CAST(date_start_sampling_radioactivity AS DATE) AS day, count(*) AS samples FROM dash GROUP BY 1"""

_BOX_CTES = DASHBOARD_CTES + f""",
r AS (SELECT *, {_RAIN_CLASS} AS rain_class FROM dash),
st AS (SELECT rain_class, count(*) AS n, avg(result_radioactivity) AS mean,
              quantile_cont(result_radioactivity, 0.25) AS q1, quantile_cont(result_radioactivity, 0.5) AS median,
              quantile_cont(result_radioactivity, 0.75) AS q3 FROM r GROUP BY 1),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM st)
"""

RAIN_CLASS_BOX_STATS_SQL = _BOX_CTES + f""",
w AS (SELECT r.rain_class,
             min(CASE WHEN result_radioactivity BETWEEN lo AND hi THEN result_radioactivity END) AS whisker_low,
             max(CASE WHEN result_radioactivity BETWEEN lo AND hi THEN result_radioactivity END) AS whisker_high,
             count(CASE WHEN NOT (result_radioactivity BETWEEN lo AND hi) THEN 1 END) AS n_outliers
      FROM r JOIN fe USING (rain_class) GROUP BY 1)
SELECT c.rain_class, CAST(c.ordinal AS INTEGER) AS ordinal, coalesce(fe.n, 0) AS n, fe.mean, fe.q1, fe.median, fe.q3,
       w.whisker_low, w.whisker_high, coalesce(w.n_outliers, 0) AS n_outliers,
       c.rain_class || ' (n=' || coalesce(fe.n, 0) || ')' AS label
FROM {_CLASSES} LEFT JOIN fe USING (rain_class) LEFT JOIN w USING (rain_class)"""

RAIN_CLASS_BOX_OUTLIERS_SQL = _BOX_CTES + """
SELECT r.rain_class, result_radioactivity, rainfall, municipality_name, date_start_sampling_radioactivity
FROM r JOIN fe USING (rain_class) WHERE NOT (result_radioactivity BETWEEN lo AND hi)"""

FILTER_OPTIONS_SQL = DASHBOARD_CTES + """,
v AS (
  SELECT 'unit' AS field, unit_radioactivity AS raw FROM dash UNION ALL
  SELECT 'radionuclide', radionuclide FROM dash UNION ALL
  SELECT 'municipality', municipality_name FROM dash UNION ALL
  SELECT 'medium', measurement_environment FROM dash),
t AS (SELECT DISTINCT field, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS value FROM v WHERE raw IS NOT NULL)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS ordinal
FROM t WHERE value <> '' AND lower(value) NOT IN ('nan', 'none')"""

YEAR_MONTH_OPTIONS_SQL = DASHBOARD_CTES + """
SELECT DISTINCT 'year' AS kind, CAST(year(date_start_sampling_radioactivity) AS INTEGER) AS number,
       CAST(year(date_start_sampling_radioactivity) AS VARCHAR) AS name FROM dash
UNION ALL
SELECT 'month', CAST(m AS INTEGER), strftime(make_date(2000, m, 1), '%B') FROM range(1, 13) AS t(m)"""

DATE_SPAN_BOUNDS_SQL = DASHBOARD_CTES + """,
a AS (SELECT min(date_start_sampling_radioactivity) AS first_date, max(date_start_sampling_radioactivity) AS last_date,
             list_sort(list(DISTINCT year(date_start_sampling_radioactivity))) AS years, count(*) AS n FROM dash)
SELECT first_date, last_date, CAST(epoch(first_date) AS BIGINT) AS start_epoch,
       CAST(CASE WHEN first_date = last_date THEN epoch(first_date) + 86400 ELSE epoch(last_date) END AS BIGINT) AS end_epoch,
       CASE WHEN n > 0 THEN list_transform(years, lambda y: CAST(epoch(make_timestamp(y, 1, 1, 0, 0, 0)) AS BIGINT)) END AS year_marks
FROM a"""

DISTINCT_SITE_POINTS_SQL = DASHBOARD_CTES + """
SELECT latitude AS Latitude, longitude AS Longitude, count(*) AS samples, count(DISTINCT municipality_name) AS municipalities
FROM dash WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"""

JSON_RECORDS_ROUNDTRIP_SQL = DASHBOARD_CTES + f" SELECT {LINKED_COLUMNS_SQL} FROM dash"

DATASET_OVERVIEW_SQL = DASHBOARD_CTES + """,
per AS (SELECT measurement_environment AS medium, count(*) AS rows, min(date_start_sampling_radioactivity) AS first_date,
               max(date_start_sampling_radioactivity) AS last_date, count(DISTINCT municipality_name) AS municipalities
        FROM dash GROUP BY 1
        UNION ALL
        SELECT 'ALL', count(*), min(date_start_sampling_radioactivity), max(date_start_sampling_radioactivity),
               count(DISTINCT municipality_name) FROM dash)
SELECT medium, rows, rows / (SELECT count(*) FROM dash) AS share, first_date, last_date, municipalities FROM per"""

HEAVY_RAIN_MEDIANS_SQL = DASHBOARD_CTES + """
SELECT rainfall >= 5 AS heavy, count(*) AS rows, count(*) / (SELECT count(*) FROM dash) AS share,
       quantile_cont(result_radioactivity, 0.5) AS median_result FROM dash GROUP BY 1"""

MEDIAN_RESULT_PER_MEDIUM_SQL = DASHBOARD_CTES + """,
u AS (SELECT measurement_environment, unit_radioactivity, count(*) AS c FROM dash
      WHERE unit_radioactivity IS NOT NULL GROUP BY ALL),
top AS (SELECT measurement_environment, unit_radioactivity AS main_unit FROM (
          SELECT *, row_number() OVER (PARTITION BY measurement_environment ORDER BY c DESC, unit_radioactivity) AS rk
          FROM u) WHERE rk = 1),
m AS (SELECT measurement_environment, count(*) AS rows, quantile_cont(result_radioactivity, 0.5) AS median_result
      FROM dash GROUP BY 1)
SELECT m.measurement_environment AS medium, rows, median_result, main_unit
FROM m LEFT JOIN top ON m.measurement_environment IS NOT DISTINCT FROM top.measurement_environment"""

TOP_DECILE_RAINY_SHARE_SQL = DASHBOARD_CTES + """,
p AS (SELECT quantile_cont(result_radioactivity, 0.9) AS p90 FROM dash),
a AS (SELECT p90, count(*) AS rows, count(CASE WHEN result_radioactivity >= p90 THEN 1 END) AS top_rows,
             count(CASE WHEN result_radioactivity >= p90 AND rainfall >= 1 THEN 1 END) AS top_rainy,
             count(CASE WHEN rainfall >= 1 THEN 1 END) AS rainy FROM dash, p GROUP BY p90)
SELECT p90, rows, top_rows, top_rainy / top_rows AS top_rainy_share, rainy / rows AS overall_rainy_share FROM a"""

RAIN_CLASS_SUMMARY_SQL = DASHBOARD_CTES + f""",
r AS (SELECT unit_radioactivity AS unit, {_RAIN_CLASS} AS rain_class, result_radioactivity FROM dash),
units AS (SELECT DISTINCT unit FROM r),
agg AS (SELECT unit, rain_class, count(*) AS n, avg(result_radioactivity) AS mean FROM r GROUP BY ALL)
SELECT u.unit, c.rain_class, CAST(c.ordinal AS INTEGER) AS ordinal, coalesce(a.n, 0) AS n, a.mean,
       c.rain_class || ' (n=' || coalesce(a.n, 0) || ')' AS label
FROM units u CROSS JOIN {_CLASSES}
LEFT JOIN agg a ON a.unit IS NOT DISTINCT FROM u.unit AND a.rain_class = c.rain_class"""

FD_BIN_COUNT_SQL = DASHBOARD_CTES + """,
f AS (SELECT unit_radioactivity AS unit,
             CASE WHEN isfinite(result_radioactivity) THEN result_radioactivity END AS v,
             result_radioactivity IS NOT NULL AS present FROM dash),
s AS (SELECT unit, bool_or(present) AS any_value, count(v) AS n, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.75) AS q3, min(v) AS lo, max(v) AS hi FROM f GROUP BY 1)
SELECT unit, n, CAST(CASE WHEN NOT any_value THEN 10 WHEN n <= 1 THEN 5
  WHEN q3 - q1 <= 0 THEN least(50, greatest(5, CAST(round_even(sqrt(n), 0) AS INTEGER)))
  WHEN hi = lo THEN 5
  ELSE least(60, greatest(6, CAST(ceil((hi - lo) / (2 * (q3 - q1) / cbrt(n))) AS INTEGER))) END AS INTEGER) AS bins
FROM s"""

AXIS_LABEL_PER_UNIT_SQL = DASHBOARD_CTES + """
SELECT unit_radioactivity AS unit,
  CASE WHEN contains(lower(unit_radioactivity), 'nanoseivert') OR contains(lower(unit_radioactivity), 'nsv')
         THEN 'Gamma dose (nSv/h)'
       WHEN contains(lower(unit_radioactivity), 'par litre') THEN 'Radioactivity (Bq/L)'
       WHEN contains(lower(unit_radioactivity), 'par kg') THEN 'Radioactivity (Bq/kg)'
       ELSE 'Radioactivity (' || unit_radioactivity || ')' END AS label, count(*) AS rows
FROM dash WHERE unit_radioactivity IS NOT NULL GROUP BY 1"""

MONTHLY_MEDIANS_PER_NUCLIDE_SQL = DASHBOARD_CTES + """
SELECT measurement_environment AS medium, radionuclide, unit_radioactivity AS unit,
       CAST(date_trunc('month', date_start_sampling_radioactivity) AS DATE) AS month, count(*) AS samples,
       quantile_cont(result_radioactivity, 0.5) AS median_result, max(result_radioactivity) AS max_result,
       count(DISTINCT municipality_name) AS municipalities
FROM dash GROUP BY 1, 2, 3, 4"""

RADIONUCLIDE_RAIN_RESPONSE_SQL = DASHBOARD_CTES + """,
a AS (SELECT radionuclide, unit_radioactivity AS unit,
             count(CASE WHEN rainfall < 1 THEN 1 END) AS n_dry, count(CASE WHEN rainfall >= 1 THEN 1 END) AS n_rainy,
             quantile_cont(CASE WHEN rainfall < 1 THEN result_radioactivity END, 0.5) AS median_dry,
             quantile_cont(CASE WHEN rainfall >= 1 THEN result_radioactivity END, 0.5) AS median_rainy
      FROM dash GROUP BY 1, 2)
SELECT *, CASE WHEN median_dry <> 0 THEN median_rainy / median_dry END AS ratio FROM a"""

COMMUNE_RESULT_RANKING_SQL = DASHBOARD_CTES + """,
g AS (SELECT unit_radioactivity AS unit, municipality_name AS municipality, count(*) AS samples,
             quantile_cont(result_radioactivity, 0.5) AS median_result
      FROM dash WHERE unit_radioactivity IS NOT NULL AND municipality_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 30),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY unit ORDER BY median_result DESC, municipality) AS INTEGER) AS rank FROM g)
SELECT unit, municipality, rank, samples, median_result FROM r WHERE rank <= 20"""

SITE_RESULT_PERCENTILES_SQL = DASHBOARD_CTES + """
SELECT municipality_name AS municipality, radionuclide, unit_radioactivity AS unit, count(*) AS samples,
       quantile_cont(result_radioactivity, 0.5) AS p50, quantile_cont(result_radioactivity, 0.9) AS p90,
       quantile_cont(result_radioactivity, 0.99) AS p99, max(result_radioactivity) AS max_result
FROM dash GROUP BY 1, 2, 3"""

SAMPLING_GAPS_SQL = DASHBOARD_CTES + """,
d AS (SELECT municipality_name AS municipality, radionuclide, CAST(date_start_sampling_radioactivity AS DATE) AS day,
             count(*) AS n FROM dash GROUP BY 1, 2, 3),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY municipality, radionuclide ORDER BY day) AS gap FROM d)
SELECT municipality, radionuclide, sum(n) AS samples, count(*) AS distinct_days, min(day) AS first_day,
       max(day) AS last_day, CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1, 2"""

RAIN_RESULT_SPEARMAN_SQL = DASHBOARD_CTES + """,
r AS (SELECT measurement_environment AS medium, unit_radioactivity AS unit, rainfall, result_radioactivity,
  rank() OVER (PARTITION BY measurement_environment, unit_radioactivity ORDER BY rainfall)
   + (count(*) OVER (PARTITION BY measurement_environment, unit_radioactivity, rainfall) - 1) / 2.0 AS r1,
  rank() OVER (PARTITION BY measurement_environment, unit_radioactivity ORDER BY result_radioactivity)
   + (count(*) OVER (PARTITION BY measurement_environment, unit_radioactivity, result_radioactivity) - 1) / 2.0 AS r2
  FROM dash)
SELECT medium, unit, count(*) AS n,
       CASE WHEN count(*) >= 3 AND stddev_pop(rainfall) > 0 AND stddev_pop(result_radioactivity) > 0
            THEN corr(r1, r2) END AS rho
FROM r GROUP BY 1, 2"""

KEEP_FIRST_PER_SAMPLE_KEY_SQL = "WITH " + SAMPLE_STAGES_SQL + """
SELECT date_debut_prelevement, date_fin_prelevement, commune, radion, milieu_de_collecte, source_file, line_no,
       resultat, unite, copies FROM (
  SELECT *, row_number() OVER k AS rn, count(*) OVER (PARTITION BY date_debut_prelevement, date_fin_prelevement,
         commune, radion, milieu_de_collecte) AS copies
  FROM req WINDOW k AS (PARTITION BY date_debut_prelevement, date_fin_prelevement, commune, radion,
                        milieu_de_collecte ORDER BY source_file, line_no)) WHERE rn = 1"""

DUPLICATE_CONFLICT_REPORT_SQL = "WITH " + SAMPLE_STAGES_SQL + """
SELECT date_debut_prelevement, date_fin_prelevement, commune, radion, milieu_de_collecte, count(*) AS copies,
       count(DISTINCT source_file) AS files, count(DISTINCT resultat) AS results, count(DISTINCT unite) AS units,
       arg_min(resultat, (source_file, line_no)) AS kept_result,
       count(DISTINCT resultat) > 1 OR count(DISTINCT unite) > 1 AS conflict
FROM req GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2"""

RESULT_PARSE_AUDIT_SQL = f"""
WITH s AS (
  SELECT split_part(source_file, '_', 2) AS medium, radion,
    CASE WHEN resultat IS NULL OR resultat IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'NaN', 'nan', '#N/A', '<NA>')
           THEN 'null_or_token'
         WHEN starts_with(regexp_replace(resultat, '^\\s+|\\s+$', '', 'g'), '<') THEN 'detection_limit'
         WHEN ({_number('resultat')}) IS NOT NULL THEN 'numeric' ELSE 'other' END AS shape
  FROM rad_samples)
SELECT medium, radion, count(*) AS rows, count(CASE WHEN shape = 'null_or_token' THEN 1 END) AS null_or_token,
       count(CASE WHEN shape = 'detection_limit' THEN 1 END) AS detection_limit,
       count(CASE WHEN shape = 'numeric' THEN 1 END) AS numeric, count(CASE WHEN shape = 'other' THEN 1 END) AS other
FROM s GROUP BY 1, 2"""

SAMPLE_DATE_PARSE_AUDIT_SQL = f"""
SELECT date_debut_prelevement AS raw, {_start('date_debut_prelevement')} AS parsed,
  CASE WHEN regexp_full_match(date_debut_prelevement, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND try_strptime(date_debut_prelevement, '%Y-%m-%d') IS NOT NULL THEN 'date'
       WHEN regexp_full_match(date_debut_prelevement, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            AND try_strptime(date_debut_prelevement, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'datetime'
       WHEN regexp_full_match(date_debut_prelevement, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            AND try_strptime(date_debut_prelevement, '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS shape, count(*) AS rows
FROM rad_samples WHERE date_debut_prelevement IS NOT NULL GROUP BY 1"""

COMMUNE_NAME_NORMALISE_SQL = "WITH " + GAZETTEER_STAGES_SQL + f""",
r AS (SELECT commune AS raw, count(*) AS rows FROM rad_samples WHERE commune IS NOT NULL GROUP BY 1)
SELECT raw, {_key('raw')} AS nom, {_key('raw')} IN (SELECT nom FROM gaz) AS matched, rows FROM r"""

GAZETTEER_NAME_COLLISIONS_SQL = "WITH " + GAZETTEER_STAGES_SQL + """,
k AS (SELECT *, max(population) OVER (PARTITION BY nom) AS top_pop,
             row_number() OVER (PARTITION BY nom ORDER BY population DESC NULLS LAST, code_commune) AS rk
      FROM (SELECT gk.*, g.nom_standard_majuscule FROM gaz_keyed gk JOIN (
              SELECT code_commune, nom_standard_majuscule FROM commune_gazetteer) g USING (code_commune)))
SELECT nom, count(*) AS communes, count(DISTINCT nom_standard_majuscule) AS raw_spellings,
       any_value(CASE WHEN rk = 1 THEN code_commune END) AS kept_code,
       count(CASE WHEN population = top_pop THEN 1 END) >= 2 AS tied,
       bool_or(rk = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL) AS kept_has_coordinates
FROM k GROUP BY 1 HAVING count(*) >= 2"""

IQR_OUTLIER_FENCES_SQL = "WITH " + SAMPLE_STAGES_SQL + """
SELECT 1000.0 AS t, count(*) AS n, q1, q3, q1 - 1000 * (q3 - q1) AS lo, q3 + 1000 * (q3 - q1) AS hi,
       count(CASE WHEN resultat BETWEEN q1 - 1000 * (q3 - q1) AND q3 + 1000 * (q3 - q1) THEN 1 END) AS kept,
       count(*) - count(CASE WHEN resultat BETWEEN q1 - 1000 * (q3 - q1) AND q3 + 1000 * (q3 - q1) THEN 1 END) AS dropped
FROM vals, quart GROUP BY q1, q3"""

IQR_FENCES_BY_RADIONUCLIDE_SQL = "WITH " + SAMPLE_STAGES_SQL + """,
g AS (SELECT radion, unite, quantile_cont(resultat, 0.25) AS q1, quantile_cont(resultat, 0.75) AS q3 FROM vals GROUP BY 1, 2)
SELECT radion, unite, count(*) AS n, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi,
       count(CASE WHEN resultat BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN 1 END) AS kept,
       count(*) - count(CASE WHEN resultat BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN 1 END) AS dropped
FROM vals JOIN g USING (radion, unite) GROUP BY radion, unite, q1, q3"""

CLEAN_FUNNEL_COUNTS_SQL = CLEAN_RUN_CTES + """
SELECT 'raw' AS stage, 1 AS ordinal, (SELECT count(*) FROM rad_samples) AS rows
UNION ALL SELECT 'required', 2, (SELECT count(*) FROM req)
UNION ALL SELECT 'first_copy', 3, (SELECT count(*) FROM firsts)
UNION ALL SELECT 'numeric', 4, (SELECT count(*) FROM vals)
UNION ALL SELECT 'fenced', 5, (SELECT count(*) FROM clean)
UNION ALL SELECT 'geolocated', 6, (SELECT count(*) FROM geo)
UNION ALL SELECT 'linked', 7, (SELECT count(*) FROM linked)"""

LINK_QUALITY_REPORT_SQL = CLEAN_RUN_CTES + """
SELECT 'geolocate' AS stage, count(CASE WHEN commune IN (SELECT nom FROM gaz WHERE latitude IS NOT NULL) THEN 1 END) AS kept,
       count(*) AS total,
       count(CASE WHEN commune IN (SELECT nom FROM gaz WHERE latitude IS NOT NULL) THEN 1 END) / nullif(count(*), 0) AS rate
FROM clean
UNION ALL
SELECT 'link', (SELECT count(*) FROM linked), (SELECT count(*) FROM geo),
       (SELECT count(*) FROM linked) / nullif((SELECT count(*) FROM geo), 0)"""

UNLINKED_SAMPLES_BY_REASON_SQL = CLEAN_RUN_CTES + f""",
c AS (SELECT clean.*, g.nom IS NOT NULL AS hit, g.latitude, g.longitude,
             {_start('clean.date_debut_prelevement')} AS st FROM clean LEFT JOIN gaz g ON clean.commune = g.nom),
wd AS (SELECT DISTINCT day FROM weather),
r AS (SELECT CASE WHEN NOT hit THEN 'no_commune_match' WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
                  WHEN st IS NULL THEN 'bad_start_date' WHEN st NOT IN (SELECT day FROM wd) THEN 'no_weather_that_day'
                  ELSE 'reach' END AS reason FROM c),
n AS (SELECT reason, count(*) AS k FROM r GROUP BY 1)
SELECT v.reason, CAST(CASE WHEN v.reason = 'beyond_bound'
    THEN coalesce((SELECT k FROM n WHERE reason = 'reach'), 0) - (SELECT count(*) FROM linked)
    ELSE coalesce((SELECT k FROM n WHERE n.reason = v.reason), 0) END AS BIGINT) AS samples
FROM (VALUES ('no_commune_match'), ('no_coordinates'), ('bad_start_date'), ('no_weather_that_day'), ('beyond_bound')) v(reason)"""

LATE_FILE_REPORT_SQL = f"""
WITH f AS (SELECT source_file, count(*) AS rows, max(CAST({_start('date_debut_prelevement')} AS DATE)) AS last_sample_day,
                  max(landed_at) AS landed_at FROM rad_samples GROUP BY 1)
SELECT source_file, rows, last_sample_day, landed_at,
       CAST(CAST(landed_at AS DATE) - last_sample_day AS INTEGER) AS lag_days,
       CAST(landed_at AS DATE) - last_sample_day > 90 AS late FROM f"""

SLICE_DELIVERY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT file_name FROM slice_manifest),
d AS (SELECT source_file AS file_name, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines FROM rad_samples GROUP BY 1),
a AS (SELECT file_name FROM m UNION SELECT file_name FROM d)
SELECT a.file_name, split_part(a.file_name, '_', 2) AS medium, m.file_name IS NOT NULL AS requested,
       coalesce(d.rows, 0) AS rows, coalesce(d.distinct_lines, 0) AS distinct_lines,
       m.file_name IS NOT NULL AND coalesce(d.rows, 0) = 0 AS missing,
       m.file_name IS NULL AND coalesce(d.rows, 0) > 0 AS unexpected
FROM a LEFT JOIN m USING (file_name) LEFT JOIN d USING (file_name)"""

WEATHER_DUPLICATE_CONFLICTS_SQL = """
WITH w AS (SELECT *, CAST(try_strptime(CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN date END, '%Y%m%d') AS DATE) AS day
           FROM weather_daily WHERE lambx IS NOT NULL AND lamby IS NOT NULL)
SELECT lambx, lamby, day, count(*) AS copies,
       count(DISTINCT CASE WHEN isnan(preliq) THEN NULL ELSE preliq END)
         + max(CASE WHEN preliq IS NULL OR isnan(preliq) THEN 1 ELSE 0 END) AS rain_values,
       count(DISTINCT (lambx, lamby, date, prenei, preliq, t_q, ff_q)) = 1 AS identical
FROM w WHERE day IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

WEATHER_MONTHLY_RAIN_STATS_SQL = "WITH " + WEATHER_STAGES_SQL + """
SELECT lambx, lamby, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rows,
       count(CASE WHEN preliq >= 1 THEN 1 END) AS rain_days, sum(preliq) AS total_rain, max(preliq) AS max_rain,
       count(CASE WHEN prenei > 0 THEN 1 END) AS snow_days
FROM weather GROUP BY 1, 2, 3"""

WEATHER_COVERAGE_PER_DAY_SQL = CLEAN_RUN_CTES + """,
w AS (SELECT CAST(day AS DATE) AS day, count(DISTINCT (lambx, lamby)) AS grid_points FROM weather GROUP BY 1),
g AS (SELECT CAST(date_debut_prelevement AS DATE) AS day,
             count(CASE WHEN date_debut_prelevement = CAST(CAST(date_debut_prelevement AS DATE) AS TIMESTAMP) THEN 1 END) AS samples
      FROM geo GROUP BY 1),
l AS (SELECT CAST(date_start_sampling_radioactivity AS DATE) AS day, count(*) AS linked FROM linked
      WHERE date_start_sampling_radioactivity = CAST(CAST(date_start_sampling_radioactivity AS DATE) AS TIMESTAMP) GROUP BY 1),
d AS (SELECT day FROM w UNION SELECT day FROM g)
SELECT d.day, coalesce(grid_points, 0) AS grid_points, coalesce(samples, 0) AS samples, coalesce(linked, 0) AS linked,
       CASE WHEN coalesce(samples, 0) > 0 THEN coalesce(linked, 0) / samples END AS link_rate
FROM d LEFT JOIN w USING (day) LEFT JOIN g USING (day) LEFT JOIN l USING (day)"""

UNIT_BY_MEDIUM_SQL = "WITH " + SAMPLE_STAGES_SQL + """
SELECT milieu_de_collecte AS medium, unite AS unit, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY milieu_de_collecte) AS share_in_medium,
       lower(regexp_replace(unite, '^\\s+|\\s+$', '', 'g')) AS unit_key
FROM clean GROUP BY 1, 2"""

STATION_PAIRS_WITHIN_BOUND_SQL = CLEAN_RUN_CTES + f""",
s AS (SELECT DISTINCT latitude AS site_latitude, longitude AS site_longitude FROM geo),
p AS (SELECT DISTINCT latitude AS grid_latitude, longitude AS grid_longitude FROM weather),
d AS (SELECT *, {_haversine('site_latitude', 'site_longitude', 'grid_latitude', 'grid_longitude')} AS distance_m FROM s, p)
SELECT * FROM d WHERE distance_m <= 50000"""

NEAREST_THREE_GRID_POINTS_SQL = CLEAN_RUN_CTES + """,
r3 AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY dist, w_lat, w_lon, w_rain, w_snow NULLS FIRST) AS rk
       FROM cand WHERE dist <= 50000)
SELECT date_debut_prelevement, commune, radion, resultat, CAST(rk AS INTEGER) AS rank, w_lat AS grid_latitude,
       w_lon AS grid_longitude, dist AS distance_m, w_rain AS rainfall
FROM r3 WHERE rk <= 3"""

IDW_RAINFALL_WITHIN_BOUND_SQL = CLEAN_RUN_CTES + """,
c AS (SELECT sid, count(*) AS n_points,
             sum(CASE WHEN dist > 0 THEN w_rain / (dist * dist) END) AS num,
             sum(CASE WHEN dist > 0 THEN 1 / (dist * dist) END) AS den,
             avg(CASE WHEN dist = 0 THEN w_rain END) AS at_zero
      FROM cand WHERE dist <= 50000 GROUP BY 1)
SELECT date_debut_prelevement, commune, radion, resultat, latitude, longitude, coalesce(n_points, 0) AS n_points,
       CASE WHEN at_zero IS NOT NULL THEN at_zero ELSE num / den END AS idw_rain
FROM geo_id LEFT JOIN c USING (sid)"""

LINK_BOUND_SENSITIVITY_SQL = CLEAN_RUN_CTES + """,
nd AS (SELECT sid, min(dist) AS d FROM cand GROUP BY 1),
all_rows AS (SELECT geo_id.sid, nd.d FROM geo_id LEFT JOIN nd USING (sid)),
b AS (SELECT * FROM (VALUES (10000.0), (25000.0), (50000.0), (100000.0)) t(bound_m))
SELECT CAST(bound_m AS DOUBLE) AS bound_m, count(CASE WHEN d <= bound_m THEN 1 END) AS linked,
       count(CASE WHEN d <= bound_m THEN 1 END) / nullif(count(*), 0) AS rate,
       quantile_cont(CASE WHEN d <= bound_m THEN d END, 0.5) AS median_distance_m
FROM b, all_rows GROUP BY 1"""

STATION_LINK_LOAD_SQL = CLEAN_RUN_CTES + """
SELECT grid_latitude, grid_longitude, count(*) AS samples, count(DISTINCT municipality_name) AS municipalities,
       count(DISTINCT date_weather) AS days, avg(distance_measurement_weather_and_radiation_m) AS mean_distance_m,
       max(distance_measurement_weather_and_radiation_m) AS max_distance_m
FROM linked GROUP BY 1, 2"""

LINK_DISTANCE_DISTRIBUTION_SQL = CLEAN_RUN_CTES + """,
b AS (SELECT least(CAST(floor(distance_measurement_weather_and_radiation_m / 5000) AS INTEGER), 9) AS band, count(*) AS n
      FROM linked GROUP BY 1),
s AS (SELECT CAST(k AS INTEGER) AS band FROM range(0, 10) t(k)),
f AS (SELECT s.band, coalesce(b.n, 0) AS n FROM s LEFT JOIN b USING (band))
SELECT band, 5000.0 * band AS lower_m, 5000.0 * (band + 1) AS upper_m, n,
       CASE WHEN sum(n) OVER () > 0 THEN sum(n) OVER (ORDER BY band) / sum(n) OVER () END AS cum_share
FROM f"""

ANTECEDENT_RAIN_3DAY_SQL = CLEAN_RUN_CTES + """,
daily AS (SELECT latitude, longitude, CAST(day AS DATE) AS day, max(preliq) AS rain FROM weather GROUP BY 1, 2, 3),
a AS (SELECT l.sid, count(d.day) AS days_found, sum(d.rain) AS rain_3d
      FROM linked l LEFT JOIN daily d ON d.latitude = l.grid_latitude AND d.longitude = l.grid_longitude
        AND d.day BETWEEN CAST(l.date_start_sampling_radioactivity AS DATE) - 2 AND CAST(l.date_start_sampling_radioactivity AS DATE)
      GROUP BY 1)
SELECT date_start_sampling_radioactivity, municipality_name, radionuclide, result_radioactivity, rainfall,
       CAST(days_found AS INTEGER) AS days_found, CASE WHEN days_found > 0 THEN rain_3d END AS rain_3d
FROM linked JOIN a USING (sid)"""

ANTECEDENT_RAIN_SPEARMAN_SQL = CLEAN_RUN_CTES + """,
daily AS (SELECT latitude, longitude, CAST(day AS DATE) AS day, max(preliq) AS rain FROM weather GROUP BY 1, 2, 3),
a AS (SELECT l.sid, sum(d.rain) AS rain_3d
      FROM linked l JOIN daily d ON d.latitude = l.grid_latitude AND d.longitude = l.grid_longitude
        AND d.day BETWEEN CAST(l.date_start_sampling_radioactivity AS DATE) - 2 AND CAST(l.date_start_sampling_radioactivity AS DATE)
      GROUP BY 1),
r AS (SELECT CASE measurement_environment WHEN 'Sol' THEN 'Soil' WHEN 'sol' THEN 'Soil' WHEN 'Eau' THEN 'Water'
                  WHEN 'eau' THEN 'Water' ELSE measurement_environment END AS medium,
             unit_radioactivity AS unit, round(rain_3d, 6) AS rain_3d, result_radioactivity AS result
      FROM linked JOIN a USING (sid)),
k AS (SELECT *,
  rank() OVER (PARTITION BY medium, unit ORDER BY rain_3d) + (count(*) OVER (PARTITION BY medium, unit, rain_3d) - 1) / 2.0 AS r1,
  rank() OVER (PARTITION BY medium, unit ORDER BY result) + (count(*) OVER (PARTITION BY medium, unit, result) - 1) / 2.0 AS r2
  FROM r)
SELECT medium, unit, count(*) AS n,
       CASE WHEN count(*) >= 3 AND stddev_pop(rain_3d) > 0 AND stddev_pop(result) > 0 THEN corr(r1, r2) END AS rho
FROM k GROUP BY 1, 2"""

LAMBERT_GRID_TO_WGS84_SQL = "WITH " + WEATHER_STAGES_SQL.replace(
    "WHERE lambx IS NOT NULL AND lamby IS NOT NULL AND date IS NOT NULL AND preliq IS NOT NULL AND NOT isnan(preliq)),",
    "WHERE lambx IS NOT NULL AND lamby IS NOT NULL),").replace(
    "FROM w_kept WHERE day IS NOT NULL)", "FROM w_kept)") + """
SELECT lambx, lamby, any_value(latitude) AS latitude, any_value(longitude) AS longitude, count(*) AS rows
FROM weather GROUP BY 1, 2"""

_DISPLAY_KEY = ("coalesce(trim(replace(lower(regexp_replace(strip_accents({0}), '[^\\x00-\\x7F]', '', 'g')), '-', ' ')), '')")

INGEST_COMMUNE_FEATURES_SQL = f"""
SELECT feature_id, properties.code AS code, properties.nom AS nom, {_DISPLAY_KEY.format('properties.nom')} AS name_key,
       CAST(len(geometry.coordinates[1]) AS INTEGER) AS n_vertices
FROM commune_shapes"""

SHAPE_NAME_JOIN_SQL = f"""
WITH s AS (SELECT feature_id, {_DISPLAY_KEY.format('properties.nom')} AS name_key FROM commune_shapes),
g AS (SELECT {_DISPLAY_KEY.format('nom_standard_majuscule')} AS name_key, count(*) AS matches, max(population) AS max_population
      FROM commune_gazetteer WHERE nom_standard_majuscule IS NOT NULL GROUP BY 1)
SELECT feature_id, name_key, coalesce(matches, 0) AS matches, max_population FROM s LEFT JOIN g USING (name_key)
WHERE name_key <> ''"""

LAND_WEATHER_GRID_SQL = """
SELECT lambx, lamby, date, CAST(try_strptime(CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN date END, '%Y%m%d') AS DATE) AS day,
       CASE WHEN isnan(prenei) THEN NULL ELSE prenei END AS prenei, CASE WHEN isnan(preliq) THEN NULL ELSE preliq END AS preliq,
       t_q, ff_q
FROM weather_daily"""


REPORT_SQL = {
    "kpi_cards": KPI_CARDS_SQL,
    "rain_histogram_pct": RAIN_HISTOGRAM_PCT_SQL,
    "map_points_winsorised": MAP_POINTS_WINSORISED_SQL,
    "daily_sample_counts": DAILY_SAMPLE_COUNTS_SQL,
    "rain_class_box_stats": RAIN_CLASS_BOX_STATS_SQL,
    "rain_class_box_outliers": RAIN_CLASS_BOX_OUTLIERS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "year_month_options": YEAR_MONTH_OPTIONS_SQL,
    "date_span_bounds": DATE_SPAN_BOUNDS_SQL,
    "distinct_site_points": DISTINCT_SITE_POINTS_SQL,
    "json_records_roundtrip": JSON_RECORDS_ROUNDTRIP_SQL,
    "dataset_overview": DATASET_OVERVIEW_SQL,
    "heavy_rain_medians": HEAVY_RAIN_MEDIANS_SQL,
    "median_result_per_medium": MEDIAN_RESULT_PER_MEDIUM_SQL,
    "top_decile_rainy_share": TOP_DECILE_RAINY_SHARE_SQL,
    "rain_class_summary": RAIN_CLASS_SUMMARY_SQL,
    "fd_bin_count": FD_BIN_COUNT_SQL,
    "axis_label_per_unit": AXIS_LABEL_PER_UNIT_SQL,
    "monthly_medians_per_nuclide": MONTHLY_MEDIANS_PER_NUCLIDE_SQL,
    "radionuclide_rain_response": RADIONUCLIDE_RAIN_RESPONSE_SQL,
    "commune_result_ranking": COMMUNE_RESULT_RANKING_SQL,
    "site_result_percentiles": SITE_RESULT_PERCENTILES_SQL,
    "sampling_gaps": SAMPLING_GAPS_SQL,
    "rain_result_spearman": RAIN_RESULT_SPEARMAN_SQL,
    "keep_first_per_sample_key": KEEP_FIRST_PER_SAMPLE_KEY_SQL,
    "duplicate_conflict_report": DUPLICATE_CONFLICT_REPORT_SQL,
    "result_parse_audit": RESULT_PARSE_AUDIT_SQL,
    "sample_date_parse_audit": SAMPLE_DATE_PARSE_AUDIT_SQL,
    "commune_name_normalise": COMMUNE_NAME_NORMALISE_SQL,
    "gazetteer_name_collisions": GAZETTEER_NAME_COLLISIONS_SQL,
    "iqr_outlier_fences": IQR_OUTLIER_FENCES_SQL,
    "iqr_fences_by_radionuclide": IQR_FENCES_BY_RADIONUCLIDE_SQL,
    "clean_funnel_counts": CLEAN_FUNNEL_COUNTS_SQL,
    "link_quality_report": LINK_QUALITY_REPORT_SQL,
    "unlinked_samples_by_reason": UNLINKED_SAMPLES_BY_REASON_SQL,
    "late_file_report": LATE_FILE_REPORT_SQL,
    "slice_delivery_report": SLICE_DELIVERY_REPORT_SQL,
    "weather_duplicate_conflicts": WEATHER_DUPLICATE_CONFLICTS_SQL,
    "weather_monthly_rain_stats": WEATHER_MONTHLY_RAIN_STATS_SQL,
    "weather_coverage_per_day": WEATHER_COVERAGE_PER_DAY_SQL,
    "unit_by_medium": UNIT_BY_MEDIUM_SQL,
    "lambert_grid_to_wgs84": LAMBERT_GRID_TO_WGS84_SQL,
    "land_weather_grid": LAND_WEATHER_GRID_SQL,
}
