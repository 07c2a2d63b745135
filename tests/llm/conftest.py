import pytest


@pytest.fixture
def documents(spark):
    """Documents from ``(doc_id, text)`` rows, with the other columns of the stored table."""

    def make(rows):
        full = [(i, t, "en", "made", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)

    return make
