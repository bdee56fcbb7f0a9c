import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from texts: ids count up from 0, or are given as (id, text)."""
    def build(texts, slices=4):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", "made-up", len(t or "")) for i, t in rows]
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, slices), SCHEMA)
    return build


@pytest.fixture
def prose():
    """Invented sentences from a seeded word list."""
    draw = random.Random(4)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(600)]
    return lambda n: " ".join(draw.choice(words) for _ in range(n))
