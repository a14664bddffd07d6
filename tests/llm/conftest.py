import random

import pytest
from pyspark import cloudpickle

DOCS = "doc_id long, text string"


@pytest.fixture(scope="session")
def prose():
    """Made-up prose of ``n`` words, the same for each seed."""

    def make(n: int, seed: int) -> str:
        rnd = random.Random(seed)
        words = ["".join(rnd.choice(("ta", "ri", "mo", "sel", "kun", "ve", "do")) for _ in range(rnd.randrange(1, 4))) for _ in range(n)]
        return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Nulls, empty, blank and very long texts, repeated rows, and columns whose names clash with results."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "x"), (5, prose(60, 5)), (6, prose(60, 5)), (6, prose(60, 5)),
            (7, prose(30_000, 7)), (None, prose(40, 8)), (9, None)]
    return spark.createDataFrame([(*r, "a", None, 3) for r in rows], DOCS + ", quality string, secrets string, n_chars int")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture
def changed_in_tasks(monkeypatch):
    """Set constants of a module for Spark's tasks too, which otherwise import it anew."""
    modules = []

    def change(module, **values):
        for name, value in values.items():
            monkeypatch.setattr(module, name, value)
        cloudpickle.register_pickle_by_value(module)
        modules.append(module)

    yield change
    for module in modules:
        cloudpickle.unregister_pickle_by_value(module)
