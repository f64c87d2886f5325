"""Job-level checks against brute force on the collected rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from raintrace.plans import clean, dashboard, published


def test_regression_matches_numpy_per_group(spark, mid_dir):
    rows = clean.dashboard_rows(spark, mid_dir).where("result_radioactivity > 0").select(
        "measurement_environment", "unit_radioactivity", "result_radioactivity", "rainfall", "snowfall").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    got = {(r["medium"], r["unit"]): r for r in published.rain_effect_regression(spark, mid_dir).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        y = np.array([math.log10(r[2]) for r in rs])
        x = np.column_stack([np.ones(len(rs)), [r[3] for r in rs], [r[4] or 0.0 for r in rs]])
        fit = got[key]
        assert fit["n"] == len(rs)
        if len(rs) < 10 or np.linalg.matrix_rank(x) < 3:
            assert fit["intercept"] is None
            continue
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert [fit["intercept"], fit["rain_coef"], fit["snow_coef"]] == pytest.approx(list(coef), rel=1e-6, abs=1e-9)


def test_scatter_sample_is_exact_size_subset(spark, mid_dir):
    cols = ["rainfall", "result_radioactivity", "municipality_name", "date_start_sampling_radioactivity"]
    qualifying = Counter(tuple(r) for r in clean.dashboard_rows(spark, mid_dir).where(
        "lower(trim(unit_radioactivity)) = 'becquerel par litre' AND rainfall > 0 AND result_radioactivity > 0"
    ).select(*cols).collect())
    first = dashboard.rainfall_result_scatter_sample(spark, mid_dir, unit=" Becquerel par litre", log_scale=True, cap=200)
    picked = Counter(tuple(r) for r in first.collect())
    assert sum(picked.values()) == 200 < sum(qualifying.values())
    assert all(picked[k] <= qualifying[k] for k in picked)
    again = Counter(tuple(r) for r in dashboard.rainfall_result_scatter_sample(
        spark, mid_dir, unit=" Becquerel par litre", log_scale=True, cap=200).collect())
    assert again == picked
    everything = dashboard.rainfall_result_scatter_sample(spark, mid_dir, unit="all", cap=10 ** 9).count()
    assert everything == clean.dashboard_rows(spark, mid_dir).count()
