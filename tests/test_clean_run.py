"""The clean run's stages against independent SQL over the same tables."""

from __future__ import annotations

import pytest

from raintrace.plans import clean, clean_sql

from .compare import assert_matches

STAGES = [
    ("clean_radiation", clean_sql.CLEAN_RADIATION_SQL),
    ("clean_gazetteer", clean_sql.CLEAN_GAZETTEER_SQL),
    ("clean_weather", clean_sql.CLEAN_WEATHER_SQL),
    ("geolocate_samples", clean_sql.GEOLOCATE_SAMPLES_SQL),
    ("link_samples_to_weather", clean_sql.LINK_SAMPLES_TO_WEATHER_SQL),
    ("link_by_calendar_day", clean_sql.LINK_BY_CALENDAR_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", STAGES, ids=[s[0] for s in STAGES])
def test_stage_matches_sql(spark, mid_dir, name, sql):
    df = getattr(clean, name)(spark, mid_dir)
    assert assert_matches(df, sql, mid_dir) > 0
