import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of the given texts, numbered from 0, with two columns that the operators don't know."""

    def make(texts, first=0):
        rows = [(first + k, t, "x", None) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, component string, lang string")

    return make
