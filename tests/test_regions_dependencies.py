"""Neighbourhoods of sites and column dependencies against plain searches, on rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import numpy as np
from raintrace.plans import audits, regions


def _apart(a, b) -> float:
    p, q, d = radians(a[0]), radians(b[0]), radians(b[1]) - radians(a[1])
    return 2 * asin(sqrt(min(1, sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin(d / 2) ** 2)))


def test_surroundings_against_all_distances_and_all_draws(spark):
    rng = random.Random(3)
    rows = []
    for group, n in (("wide", 300), ("ten", 10), ("twelve", 12), ("nine", 9), ("two", 2), ("one", 1)):
        for i in range(n):
            place = (42 + 9 * rng.random(), -4 + 12 * rng.random()) if i % 7 else (45.0, 3.0)  # some sites share a place
            rows.append(("Soil", group, None, f"m{i:03}", rng.choice([0.0, 1.0, rng.random() * 3]), *place))
    sites = spark.createDataFrame(rows, "medium string, radionuclide string, unit string, municipality string, value double, latitude double, longitude double")
    got = {(r["radionuclide"], r["municipality"]): r for r in regions.surroundings(sites).collect()}
    assert len(got) == len(rows)
    for _, group, _, name, value, *place in rows:
        others = [r for r in rows if r[1] == group and r[3] != name]
        near = sorted(others, key=lambda r: (round(_apart(place, r[5:]), 12), r[3]))[:8]
        row = got[group, name]
        assert (row["value"], row["neighbours"]) == (value, len(near))
        if not near:
            assert row["neighbour_mean"] is None and row["p_high"] is None
            continue
        mean = sum(r[4] for r in near) / len(near)
        assert abs(row["neighbour_mean"] - mean) < 1e-9
        if len(others) <= 11:
            means = [sum(r[4] for r in some) / len(near) for some in combinations(others, len(near))]
        else:
            means = np.mean([[r[4] for r in rng.sample(others, 8)] for _ in range(1500)], axis=1)
        chance = np.mean(np.array(means) >= mean - 5e-10)
        assert abs(row["p_high"] - chance) < (0.02 if len(others) <= 11 else 0.07)


def test_levels_are_logs_of_medians(spark):
    rows = [("A", "Soil", "K40", None, r, 45.0, 3.0) for r in (1.0, 10.0, 100.0, 1000.0)] + [("B", "Soil", "K40", None, r, 46.0, 3.0) for r in (0.0, 0.0, 5.0)]
    samples = spark.createDataFrame(rows, "municipality string, medium string, radionuclide string, unit string, result double, latitude double, longitude double")
    found = regions.site_levels(samples).collect()
    assert [(r["municipality"], round(r["value"], 9), r["latitude"]) for r in found] == [("A", round(np.log10(55), 9), 45.0)]


def test_rows_delivered_twice_count_once(spark):
    schema = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in [*audits.KEY, "unite", "espece", "nature", "resultat"])
    row = lambda line, unit: ("f", line, "2020-01-01", None, f"c{line}", "K40", "Sol", unit, None, None, "1")
    rows = [row(line, "u") for line in range(99)] + [row(99, "v")] * 50
    found = {(r["target"], r["determinants"]): (r["error"], r["within_key"]) for r in audits.key_dependencies(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(t, ""): (0.01 if t == "unite" else 0.0, True) for t in ("resultat", "unite", "espece", "nature")}
