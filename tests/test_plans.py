"""Plan shape of the clean run: native expressions only, no pair explosion."""

from __future__ import annotations

from raintrace.plans import clean


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_run_has_no_python_or_cartesian_nodes(spark, small_dir):
    raw = clean.read_table(spark, small_dir, "rad_samples")
    gaz = clean.clean_gazetteer_rows(clean.read_table(spark, small_dir, "commune_gazetteer"))
    weather = clean.clean_weather_rows(clean.read_table(spark, small_dir, "weather_daily"))
    linked = clean.link(clean.geolocate(clean.clean_samples(raw), gaz), weather)
    plan = _plan(linked)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_sample_scan_prunes_columns(spark, small_dir):
    raw = clean.read_table(spark, small_dir, "rad_samples")
    plan = _plan(raw.select("commune").where("commune IS NOT NULL"))
    assert "ReadSchema: struct<commune:string>" in plan and "IsNotNull(commune)" in plan


def test_year_choice_prunes_linked_partitions(spark, small_dir):
    from raintrace.plans import dashboard

    df = dashboard.map_points_winsorised(spark, small_dir, year=2022)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    years = {r["date_start_sampling_radioactivity"].year for r in df.collect()}
    assert years <= {2022}
    full = dashboard.map_points_winsorised(spark, small_dir).where("year(date_start_sampling_radioactivity) = 2022")
    assert df.count() == full.count()
