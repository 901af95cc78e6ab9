import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents table from {doc_id: text} or a list of (doc_id, text)."""
    def build(texts):
        rows = list(texts.items()) if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build


@pytest.fixture(scope="session")
def words():
    """Invented words from a seed, so that texts differ but never change."""
    import random

    def make(n, seed):
        draw = random.Random(seed)
        return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n)]
    return make
