import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with an extra column whose name an operator might want."""

    def build(rows):
        return spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, digest string").repartition(3)

    return build
