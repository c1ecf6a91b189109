import pytest

SCHEMA = "doc_id long, text string, lang string, source string, name string, id long"


@pytest.fixture
def make_docs(spark):
    """Documents from texts or (doc_id, text) pairs; two columns clash with names used inside."""
    def make(texts, sources=None):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        sources = sources or [None] * len(rows)
        return spark.createDataFrame([(i, t, None, s, "x", 7) for (i, t), s in zip(rows, sources)],
                                     SCHEMA).repartition(3)
    return make
