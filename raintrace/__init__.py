"""raintrace: clean environmental radioactivity samples, place them on a commune
gazetteer, link each to the nearest same-day weather grid point and summarise
whether readings rise after rain -- as Spark DataFrame jobs.

Layout
------
functions/   column expressions (parsing, names, geodesy, classes, display text)
operators/   reusable DataFrame -> DataFrame operators (ordered de-duplication,
             exact quantiles, bounded nearest-neighbour join, ranks, regression)
sources/     readers for delivered files, GeoJSON features, zip archives, tables
plans/       the clean run and the analysis jobs built from the operators
streaming/   Structured Streaming versions of landing, de-duplication and linking
"""

__version__ = "0.1.0"
