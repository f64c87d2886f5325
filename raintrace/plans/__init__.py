"""Jobs: the clean run, the analysis behind the dashboard and the monitoring reports.

Each job is a function of ``(spark, base_dir)`` that reads the landed tables
under ``base_dir`` and returns a DataFrame; the transforms they are built from
are plain ``DataFrame -> DataFrame`` functions that other jobs reuse.
"""
