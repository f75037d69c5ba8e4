import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, extra string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts; ids count from 0 unless given as pairs."""

    def make(texts, source="s0"):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", source, len(t or ""), "x") for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)

    return make
