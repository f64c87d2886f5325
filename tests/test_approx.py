"""Sketch-based jobs stay within their stated error against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from raintrace.plans import audits, clean, published


def _bracket_ok(values, q, p, tol):
    n = len(values)
    below = sum(v < q for v in values)
    at_or_below = sum(v <= q for v in values)
    return q in values and below <= p * n + tol * n and at_or_below >= p * n - tol * n


def test_sketch_medians_and_deciles(spark, mid_dir):
    rows = clean.dashboard_rows(spark, mid_dir).select("measurement_environment", "result_radioactivity",
                                                        "rainfall").collect()
    for r in published.approx_median_per_medium(spark, mid_dir).collect():
        vals = [x["result_radioactivity"] for x in rows if x["measurement_environment"] == r["medium"]]
        assert r["rows"] == len(vals) and _bracket_ok(vals, r["median_result"], 0.5, 0.01)
    d = published.approx_top_decile_share(spark, mid_dir).first()
    vals = [x["result_radioactivity"] for x in rows]
    assert _bracket_ok(vals, d["p90"], 0.9, 0.001)
    top = [x for x in rows if x["result_radioactivity"] >= d["p90"]]
    assert d["top_rows"] == len(top)
    assert abs(d["top_rainy_share"] - sum(x["rainfall"] >= 1 for x in top) / len(top)) < 1e-12


def test_sketch_fences_count_exactly_for_their_quartiles(spark, mid_dir):
    f = audits.approx_outlier_fences(spark, mid_dir).first()
    values = [r[0] for r in audits._parsed_values(spark, mid_dir).select("resultat").collect()]
    assert f["n"] == len(values)
    assert _bracket_ok(values, f["q1"], 0.25, 0.001) and _bracket_ok(values, f["q3"], 0.75, 0.001)
    assert f["kept"] == sum(f["lo"] <= v <= f["hi"] for v in values) and f["dropped"] == f["n"] - f["kept"]


def test_sketch_distinct_counts(spark, mid_dir):
    rows = clean.dashboard_rows(spark, mid_dir)
    month = F.trunc("date_start_sampling_radioactivity", "month")
    point = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))
    exact = {r["m"]: r for r in rows.groupBy(month.alias("m")).agg(
        F.count_distinct(point).alias("sites"), F.count_distinct("municipality_name").alias("munis")).collect()}
    for r in published.approx_distinct_sites_per_month(spark, mid_dir).collect():
        for ex, ap in ((exact[r["month"]]["sites"], r["sites"]), (exact[r["month"]]["munis"], r["municipalities"])):
            assert ap == ex if ex <= 10 else abs(ap - ex) <= 0.05 * ex
