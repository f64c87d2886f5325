"""Operators and column rules on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from raintrace.functions import classes, parse, text
from raintrace.functions.geo import haversine_m, with_wgs84_from_lambert2e
from raintrace.operators.dedup import first_per_key
from raintrace.operators.nearest import nearest_within, pairs_within
from raintrace.operators.quantiles import exact_percentiles, global_fences


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(min(1.0, h)))


def test_great_circle_distances(spark):
    row = spark.range(1).select(
        haversine_m(F.lit(45.0), F.lit(2.0), F.lit(46.0), F.lit(2.0)).alias("deg"),
        haversine_m(F.lit(45.0), F.lit(2.0), F.lit(45.449), F.lit(2.0)).alias("in"),
        haversine_m(F.lit(45.0), F.lit(2.0), F.lit(45.45), F.lit(2.0)).alias("out")).first()
    assert row["deg"] == pytest.approx(111_194.927, abs=1e-3)
    assert row["in"] == pytest.approx(49_926.5, abs=0.1)
    assert row["out"] == pytest.approx(50_037.7, abs=0.1)


@pytest.mark.parametrize("x,y,lat,lon", [
    (600000, 2200000, 46.79994878, 2.33653361),
    (100000, 1700000, 42.13201670, -3.69805642),
    (600000, 2428000, 48.85034659, 2.33650567),
    (1000000, 1800000, 43.09034462, 7.24301053),
])
def test_lambert_check_points(spark, x, y, lat, lon):
    df = spark.createDataFrame([(float(x), float(y))], "x double, y double")
    row = with_wgs84_from_lambert2e(df, "x", "y").first()
    assert row["latitude"] == pytest.approx(lat, abs=5e-9)
    assert row["longitude"] == pytest.approx(lon, abs=5e-9)


def _random_points(rng, n, lat_range, lon_range):
    return [(rng.uniform(*lat_range), rng.uniform(*lon_range)) for _ in range(n)]


@pytest.mark.parametrize("lat_range,lon_range", [
    ((42.0, 51.0), (-5.0, 8.0)),       # the project's area
    ((88.5, 90.0), (-180.0, 180.0)),   # circles that contain the pole
    ((-60.0, -58.0), (178.5, 180.0)),  # across the antimeridian
])
def test_nearest_matches_brute_force(spark, lat_range, lon_range):
    rng = random.Random(7)
    days = [dt.datetime(2021, 1, d) for d in (1, 2)]
    left = [(i, days[i % 2], la, lo) for i, (la, lo) in enumerate(_random_points(rng, 120, lat_range, lon_range))]
    right_pts = _random_points(rng, 200, lat_range, lon_range)
    if lon_range[1] == 180.0:  # grid points just west of the antimeridian as well
        right_pts += _random_points(rng, 60, lat_range, (-180.0, -178.5))
    right = [(days[j % 2], la, lo, float(j % 7), None if j % 5 == 0 else 1.0) for j, (la, lo) in enumerate(right_pts)]
    right.append(right[0])  # a repeated row: a duplicate candidate
    ldf = spark.createDataFrame(left, "id long, day timestamp_ntz, lat double, lon double")
    rdf = spark.createDataFrame(right, "w_day timestamp_ntz, w_lat double, w_lon double, rain double, snow double")
    bound = 50_000.0
    got = nearest_within(ldf, rdf, bound, left_id=["id"], left_lat="lat", left_lon="lon", right_lat="w_lat",
                         right_lon="w_lon", tie_break=["w_lat", "w_lon", "rain", "snow"],
                         payload=["w_lat", "w_lon"], keys=[("day", "w_day")])
    got = {r["id"]: (r["distance_m"], r["w_lat"], r["w_lon"]) for r in got.collect()}
    want = {}
    for i, day, la, lo in left:
        cands = [(_hav(la, lo, r[1], r[2]), r[1], r[2]) for r in right if r[0] == day]
        cands = [c for c in cands if c[0] <= bound]
        if cands:
            want[i] = min(cands)
    assert set(got) == set(want)
    for i, (d, la, lo) in want.items():
        assert got[i][0] == pytest.approx(d, abs=1e-6)
        assert (got[i][1], got[i][2]) == (la, lo)


def test_pairs_within_every_pair_and_no_other(spark):
    rng = random.Random(3)
    sites = _random_points(rng, 60, (44.0, 46.0), (0.0, 3.0))
    grid = _random_points(rng, 80, (44.0, 46.0), (0.0, 3.0))
    sdf = spark.createDataFrame(sites, "lat double, lon double")
    gdf = spark.createDataFrame(grid, "glat double, glon double")
    got = pairs_within(sdf, gdf, 25_000.0, left_lat="lat", left_lon="lon", right_lat="glat", right_lon="glon")
    got = {(r["lat"], r["lon"], r["glat"], r["glon"]) for r in got.collect()}
    want = {(a, b, c, d) for a, b in sites for c, d in grid if _hav(a, b, c, d) <= 25_000.0}
    assert got == want


def test_grid_join_plan_has_no_cartesian_or_nested_loop(spark):
    l = spark.createDataFrame([(1.0, 1.0)], "lat double, lon double")
    r = spark.createDataFrame([(1.0, 1.1)], "glat double, glon double")
    plan = pairs_within(l, r, 50_000.0, left_lat="lat", left_lon="lon", right_lat="glat",
                        right_lon="glon")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_keep_first_by_file_then_line_with_null_keys(spark):
    rows = [("f1", 1, "a", None), ("f1", 2, "a", None), ("f1", 3, "b", "x"),
            ("f2", 9, "b", "x"), ("f2", 8, "a", None), ("f2", 7, "c", "y")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, k1 string, k2 string")
    out = first_per_key(df, ["k1", "k2"], ["source_file", "line_no"], "copies")
    got = {(r["k1"], r["k2"]): (r["source_file"], r["line_no"], r["copies"]) for r in out.collect()}
    assert got == {("a", None): ("f1", 1, 3), ("b", "x"): ("f1", 3, 2), ("c", "y"): ("f2", 7, 1)}


def test_keep_first_of_rows_that_tie_does_not_depend_on_their_order(spark):
    rows = [("x", 1, "a"), ("x", 1, "b"), ("y", 1, "b"), ("y", 1, "a"), ("y", 2, None)]
    df = spark.createDataFrame(rows, "k string, line_no int, value string").coalesce(1)
    assert sorted(map(tuple, first_per_key(df, ["k"], ["line_no"]).collect())) == [("x", 1, "a"), ("y", 1, "a")]


def test_fences_and_quantiles(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, 100.0, None)], "v double")
    f = global_fences(df, "v", 1.5)
    row = df.select(f["q1"].alias("q1"), f["q3"].alias("q3"), f["lo"].alias("lo"), f["hi"].alias("hi")).first()
    assert (row["q1"], row["q3"], row["lo"], row["hi"]) == (2.0, 4.0, -1.0, 7.0)
    kept = df.where(F.col("v").between(f["lo"], f["hi"])).count()
    assert kept == 4
    box = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10)], "v double")
    q = exact_percentiles(box, "v", [0.25, 0.5, 0.75], count_out="n").first()
    assert list(q["q"]) == [2.0, 3.0, 4.0] and q["n"] == 5


def test_rain_classes_and_histogram_bins(spark):
    r = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 0.2, 5.0, 9.99, 10.0)], "r double")
    assert [x[0] for x in r.select(classes.rain_class(F.col("r"))).collect()] == ["0", "0", "1–5", "5–10", "5–10", ">10"]
    d = spark.createDataFrame([(0.0999,), (0.1,)], "r double")
    assert [x[0] for x in d.select(classes.dry_or_rainy(F.col("r"), 0.1)).collect()] == ["Dry", "Rainy"]
    h = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 0.0125, 0.0126, 1000.0, 1000.1, float("inf"))], "v double")
    assert [x[0] for x in h.select(classes.histogram_bin(F.col("v"))).collect()] == [None, 1, 1, 2, 17, None, None]
    assert classes.HIST_BINS[0][1] == "0 - 0.0125" and classes.HIST_BINS[-1][1] == "409.6 - 1000"


def test_display_texts(spark):
    row = spark.createDataFrame([(171545, dt.datetime(2024, 1, 5))], "n long, d timestamp_ntz").select(
        classes.thousands_text(F.col("n")).alias("n"), classes.day_text(F.col("d")).alias("d"),
        classes.day_text(F.lit(None).cast("timestamp_ntz")).alias("none"), classes.thousands_text(F.lit(None)).alias("no_number")).first()
    assert (row["n"], row["d"], row["none"], row["no_number"]) == ("171,545", "Jan 05, 2024", "—", "—")


def test_lenient_numbers(spark):
    cases = {" 1.5 ": 1.5, "1e3": 1000.0, "+2": 2.0, "1.5d": None, "0,5": None, "1_000": None, "0x10": None,
             "<0.5": None, "inf": float("inf"), "-Infinity": float("-inf"), "1 200": None, "n.d.": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse.lenient_double(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_start_dates_and_days(spark):
    cases = {"2021-04-27": dt.datetime(2021, 4, 27), "2020-02-29 10:11:12": dt.datetime(2020, 2, 29, 10, 11, 12),
             "09/08/2023": dt.datetime(2023, 8, 9), "00/00/0000": None, "2021-13-45": None, "2021-04-27 ": None,
             "2020-02-30": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse.start_timestamp(F.col("s")).alias("t")).collect()}
    assert got == cases
    days = spark.createDataFrame([("20200101",), ("20200230",), ("20200101.0",), ("",)], "s string")
    assert [r[0] for r in days.select(parse.compact_day(F.col("s"))).collect()] == [dt.date(2020, 1, 1), None, None, None]


def test_name_keys(spark):
    df = spark.createDataFrame([("L’Haÿ-les-Roses",), ("Œuf",), ("Straße",), ("L'Abc ",), (None,)], "s string")
    got = [r[0] for r in df.select(text.commune_key(F.col("s"))).collect()]
    assert got == ["HAY-LES-ROSES", "OEUF", "STRASSE", "ABC ", None]
    disp = spark.createDataFrame([("Saint-Étienne",), (None,), ("Œuf’s",)], "s string")
    assert [r[0] for r in disp.select(text.display_key(F.col("s"))).collect()] == ["saint etienne", "", "ufs"]


def test_axis_labels(spark):
    units = ["nanoseivert par heure", "nSv/h", "nanosievert par heure", "Becquerel par litre ", "becquerel par kg sec",
             "millibecquerel par m3", None]
    df = spark.createDataFrame([(u,) for u in units], "u string")
    got = [r[0] for r in df.select(text.axis_label(F.col("u"))).collect()]
    assert got == ["Gamma dose (nSv/h)", "Gamma dose (nSv/h)", "Radioactivity (nanosievert par heure)",
                   "Radioactivity (Bq/L)", "Radioactivity (Bq/kg)", "Radioactivity (millibecquerel par m3)",
                   "Radioactivity"]


def test_complete_per_group_fills_every_member(spark):
    df = spark.createDataFrame([("u", "0", 3), (None, ">10", 1)], "unit string, rain_class string, n long")
    members = [{"rain_class": c, "ordinal": o} for c, o in classes.RAIN_CLASSES]
    out = classes.complete_per_group(df, ["unit"], "rain_class", members, ["n"]).collect()
    assert len(out) == 8
    assert {(r["unit"], r["rain_class"]): r["n"] for r in out}[(None, ">10")] == 1


def test_seeded_sample_equals_full_sort_and_limit(spark):
    from raintrace.plans.dashboard import seeded_sample

    rows = [(i % 50, float(i % 7)) for i in range(5000)] + [(1, 1.0)] * 30  # repeated rows
    df = spark.createDataFrame(rows, "a long, b double")
    for cap in (10, 1000, 6000):
        got = sorted(tuple(r) for r in seeded_sample(df, cap, 42, ["a", "b"]).collect())
        h = F.xxhash64(F.lit(42), F.col("a"), F.col("b"))
        want = sorted(tuple(r) for r in df.orderBy(h, "a", "b").limit(cap).collect())
        assert got == want and len(got) == min(cap, len(rows))
    again = sorted(tuple(r) for r in seeded_sample(df, 10, 42, ["a", "b"]).collect())
    assert again == sorted(tuple(r) for r in seeded_sample(df, 10, 42, ["a", "b"]).collect())


def test_merge_keeps_both_keys_and_suffixes_clashes(spark):
    from raintrace.operators.joins import merge, require_columns

    left = spark.createDataFrame([("A", 1, "x"), ("B", 2, "y"), (None, 3, "z")], "nom string, v long, tag string")
    right = spark.createDataFrame([("A", 10.0, "r"), (None, 11.0, "s")], "name string, lat double, tag string")
    out = merge(left, right, "nom", "name", "left")
    assert out.columns == ["nom", "v", "tag", "name", "lat", "tag_right"]
    rows = {r["v"]: (r["name"], r["lat"], r["tag_right"]) for r in out.collect()}
    assert rows == {1: ("A", 10.0, "r"), 2: (None, None, None), 3: (None, None, None)}
    assert merge(left, right, "nom", "name", "inner").count() == 1
    with pytest.raises(ValueError, match="lacks required columns"):
        require_columns(left, ["nom", "population"])
    with pytest.raises(ValueError):
        merge(left, right, "nom", "name", "cross")


def test_guarded_load_gives_typed_empty_rows(spark, scratch):
    from raintrace.plans.clean import LINKED_COLUMNS, load_linked_table

    empty = load_linked_table(spark, f"{scratch}/nothing-here")
    assert empty.columns == LINKED_COLUMNS and empty.count() == 0


def test_nearest_in_dense_surroundings_compares_few_pairs(spark, monkeypatch):
    """3,000 right rows lie within the bound of every left one; three left ones lie apart from them."""
    rng = random.Random(5)
    right = [(i, rng.uniform(46.0, 46.4), rng.uniform(2.0, 2.4)) for i in range(3000)]
    left = [(i, rng.uniform(46.0, 46.4), rng.uniform(2.0, 2.4)) for i in range(300)] + [(300, 46.7, 2.2), (301, 45.8, 1.9), (302, 50.0, 2.0)]
    counts = []

    def counted(*args, **kwargs):
        pairs = pairs_within(*args, **kwargs)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr("raintrace.operators.nearest.pairs_within", counted)
    got = nearest_within(spark.createDataFrame(left, "id int, lat double, lon double"),
                         spark.createDataFrame(right, "r int, rlat double, rlon double"), 50_000.0, left_id=["id"],
                         left_lat="lat", left_lon="lon", right_lat="rlat", right_lon="rlon", tie_break=["r"], payload=["r"])
    want = {}
    for i, lat, lon in left:
        d, r = min((_hav(lat, lon, a, b), r) for r, a, b in right)
        if d <= 50_000.0:
            want[i] = r
    assert {row["id"]: row["r"] for row in got.collect()} == want and set(want) == set(range(302))
    assert sum(counts) < 30 * len(left)
