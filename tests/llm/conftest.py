import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with an extra column whose name clashes with results."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, score string, component_id long")
    return make
