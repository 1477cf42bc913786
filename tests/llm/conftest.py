import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts; the extra columns have names that operators use themselves."""

    def make(texts):
        rows = [(i, t, "x", 0.5, None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, component_id string, score double, ids string")

    return make
