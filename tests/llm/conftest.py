"""Small invented documents for the corpus operators, odd rows among them."""

from __future__ import annotations

import os
import random
import sys

import pytest

# Python workers import the library too.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, _ROOT)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, short, empty, null and very long ones."""
    rnd = random.Random(5)
    stock = ["".join(rnd.choice("abdeghilmnorstu") for _ in range(rnd.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choice(stock) + rnd.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    texts = [prose(rnd.randint(20, 200)) for _ in range(30)]
    passage, base = prose(60), prose(150).split(" ")
    texts += [texts[0], texts[0], texts[1].upper(), *(f"{prose(15)} {passage} {prose(9)}" for _ in range(4))]
    for _ in range(8):
        near = list(base)
        near[rnd.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += ["", None, " \n\t", "one", "one", "Two words", "x\x00y z", "é É ß 字 " * 5, prose(6000), "a " * 900]
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[5], None, None, None), (None, None, "xx", "s", 0)]


@pytest.fixture(scope="session")
def rows():
    return _documents()


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
