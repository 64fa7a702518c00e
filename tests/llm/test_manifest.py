"""The Merkle manifest against a plain version that hashes every level anew."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lakehist.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, received string, tree string, digest int, place string"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes, arity=16):
    found = [nodes]
    while len(found[-1]) > 1:
        below = found[-1]
        found.append([_hash("".join(below[i:i + arity])) for i in range(0, len(below), arity)])
    return found


def expected(rows, arity=16):
    """All digests of every row, by hashing whole runs again for each of them."""
    groups = {}
    for doc, source, text, received, *_ in rows:
        groups.setdefault(source, []).append((doc, _leaf(doc, source, text), _leaf(doc, source, received)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    trees = {name: _levels([leaf for _, leaf, _ in groups[name]]) for name in names}
    top = _levels([trees[name][-1][0] for name in names])
    for number, name in enumerate(names):
        for at, (doc, leaf, folded) in enumerate(groups[name]):
            siblings = ""
            for levels, place in ((trees[name], at), (top, number)):
                for level in levels[:-1]:
                    first = place // arity * arity
                    run = level[first:first + arity]
                    left, right = "".join(run[:place - first]), "".join(run[place - first + 1:])
                    siblings, folded, place = siblings + left + right, _hash(left + folded + right), place // arity
            yield doc, leaf, trees[name][-1][0], top[-1][0], _hash(siblings), folded, folded == top[-1][0]


@pytest.fixture
def rows():
    """Made-up rows: one large source, a null source, sources of one row, repeated and null ids, null and empty texts."""
    found = [(i, "big", f"Text {i}", f"Text {i}", "x", 1, "y") for i in range(83)]
    found += [(i, f"s{i}é", "Some", "some", None, None, None) for i in range(5)]
    found += [(3, None, None, None, "", 0, ""), (4, None, "", "", "", 0, ""), (4, None, "", "", "", 0, ""), (4, None, "b", "c", "", 0, ""), (None, "big", "no id", None, "", 0, "")]
    return found


@pytest.mark.parametrize("more", [0, 2 * manifest.BLOCK])
def test_every_digest_equals_the_plain_version(spark, rows, more):
    rows = rows + [(1000 + i, "big", str(i), str(i % 7), None, None, None) for i in range(more)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = manifest.prove_rows(table, COLUMNS, {"text": "received"})
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(rows)))


def test_empty_table_and_single_row(spark):
    table = spark.createDataFrame([(1, "s", "a", "a", "", 0, "")], SCHEMA)
    assert manifest.prove_rows(table.where(F.lit(False)), COLUMNS).count() == 0
    only = manifest.prove_rows(table, COLUMNS).first()
    assert only.leaf == only.subroot == only.root == _leaf(1, "s", "a") and only.verified


def test_a_parent_resumes_in_front_of_any_child():
    children = [_hash(str(i)) for i in range(16)]
    parent = manifest.Parent(children)
    for slot in range(16):
        changed = [*children[:slot], "new", *children[slot + 1:]]
        assert manifest.resumed(parent.states[slot], "new", parent.siblings(slot)[1]) == _hash("".join(changed))
