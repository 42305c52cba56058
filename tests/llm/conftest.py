import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from a list of texts; ids count from 0."""
    def make(texts, **columns):
        rows = [(i, t, *[v[i] for v in columns.values()]) for i, t in enumerate(texts)]
        kinds = "".join(f", {c} string" for c in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")
    return make
