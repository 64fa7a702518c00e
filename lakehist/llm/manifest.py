"""A Merkle manifest: one digest that vouches for every row of a dataset, with a proof per row.

Rows are leaves.  Each group (a source, say) has a tree over its rows in order
of their ids, and the groups' roots have a tree of their own.  A parent is the
SHA-256 of up to ``ARITY`` children.  It keeps a copy of its hash state in front
of each child, so that a changed child costs only the hashing of itself and of
the siblings to its right.

Trees are built in blocks of ``LEVELS`` levels.  A block has at most 4,096
nodes, whatever the size of its group, and the blocks' roots are the nodes of the
next, much smaller table.  On the way back each block learns the siblings on
the path from its own root to the top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehist.llm.storage import stored

ARITY, LEVELS = 16, 3
BLOCK = ARITY ** LEVELS
_NODE = "tree long, place long, total long, digest string"
# Siblings on the way up, one entry a level, and the root of the row's own group.
_PATH = "tree long, place long, left array<string>, right array<string>, subroot string"
_PROOFS = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Parent:
    """A node that keeps its hash state in front of every child."""

    def __init__(self, children: Sequence[str]):
        state, self.children, self.states = hashlib.sha256(), children, []
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        return "".join(self.children[:slot]), "".join(self.children[slot + 1:])


def resumed(state, child: str, right: str) -> str:
    """The parent's digest with another child where the state was copied."""
    state = state.copy()
    state.update((child + right).encode())
    return state.hexdigest()


def block_levels(nodes: Sequence[str], total: int) -> list[list[Parent]]:
    """The parents over the nodes of one block, level by level; ``total`` counts the nodes of the whole tree."""
    levels, below = [], list(nodes)
    while len(levels) < LEVELS if total > BLOCK else len(below) > 1:
        levels.append([Parent(below[i:i + ARITY]) for i in range(0, len(below), ARITY)])
        below = [parent.digest for parent in levels[-1]]
    return levels


def row_digest(columns: Sequence[str], replaced: dict[str, str] | None = None) -> Column:
    """SHA-256 of the columns' values, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    def entry(name: str) -> Column:
        value = F.col(f"`{(replaced or {}).get(name, name)}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(entry, columns)), 256)


def _placed(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """Number the rows of each group in order, gapless from 0, without gathering a group in one task.

    Adds ``place`` and ``total``, the size of the group.
    """
    sort = [F.col(group).asc_nulls_first(), *order]
    along = stored(rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("__at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("__at", 33)
    sizes = along.groupBy(F.col(group).alias("__group"), part.alias("__part")).agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    whole = Window.partitionBy("__group")
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")
    sizes = sizes.select("__group", "__part", shift.alias("__shift"), F.sum("__n").over(whole).alias("total"))
    found = along.join(sizes, F.col(group).eqNullSafe(F.col("__group")) & (part == F.col("__part")))
    return found.withColumn("place", F.col("__at") + F.col("__shift")).drop("__at", "__group", "__part", "__shift")


def _ordered(table: pa.Table) -> tuple[list[str], int]:
    return table.column("digest").to_pylist(), table.column("total")[0].as_py()


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The next table: one node for each block."""

    def climb(key: tuple, table: pa.Table) -> pa.Table:
        digests, total = _ordered(table.sort_by("place"))
        levels = block_levels(digests, total)
        top = levels[-1][0].digest if levels else digests[0]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "total": [-(-total // BLOCK)], "digest": [top]})

    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).applyInArrow(climb, _NODE)


def _descend(nodes: DataFrame, paths: DataFrame, visit: Callable, schema: str) -> DataFrame:
    """Hand each block its nodes and the path above it; ``visit`` returns the columns of the result."""
    above = paths.select("tree", F.col("place").alias("block"), "left", "right", "subroot")

    def block(key: tuple, table: pa.Table, path: pa.Table) -> pa.Table:
        table, path = table.sort_by("place"), path.to_pylist()[0]
        digests, total = _ordered(table)
        return pa.table(visit(table, digests, block_levels(digests, total), path))

    kept = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    return kept.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(block, schema)


def _paths_of_nodes(table: pa.Table, digests: list[str], levels: list[list[Parent]], path: dict) -> dict:
    """For each node of a block the siblings on the whole way up."""
    left, right = [], []
    for i in range(len(digests)):
        sides = [level[i // ARITY ** (h + 1)].siblings(i // ARITY ** h % ARITY) for h, level in enumerate(levels)]
        left.append([a for a, _ in sides] + path["left"])
        right.append([b for _, b in sides] + path["right"])
    return {"tree": table.column("tree"), "place": table.column("place"), "left": pa.array(left, pa.list_(pa.string())),
            "right": pa.array(right, pa.list_(pa.string())), "subroot": pa.array([path["subroot"]] * len(left), pa.string())}


def _fold_rows(root: str) -> Callable:
    """Proof and folded root of each row of a block of leaves."""

    def visit(table: pa.Table, digests: list[str], levels: list[list[Parent]], path: dict) -> dict:
        upper = [hashlib.sha256(left.encode()) for left in path["left"]]
        rest = "".join(a + b for a, b in zip(path["left"], path["right"])).encode()
        proofs, folded = [], []
        for i, claimed in enumerate(table.column("claimed").to_pylist()):
            proof = hashlib.sha256()
            for h, level in enumerate(levels):
                parent, slot = level[i // ARITY ** (h + 1)], i // ARITY ** h % ARITY
                left, right = parent.siblings(slot)
                proof.update((left + right).encode())
                claimed = resumed(parent.states[slot], claimed, right)
            proof.update(rest)
            for state, right in zip(upper, path["right"]):
                claimed = resumed(state, claimed, right)
            proofs.append(proof.hexdigest())
            folded.append(claimed)
        same = lambda value: pa.array([value] * len(digests), pa.string())
        return {"id": table.column("id"), "leaf": table.column("digest"), "subroot": same(path["subroot"]), "root": same(root),
                "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())}

    return visit


def _tables(nodes: DataFrame) -> list[DataFrame]:
    """All tables from the nodes up to the one that holds a single node for each tree."""
    tables = [nodes]
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        tables.append(stored(_block_roots(tables[-1]), "manifest"))
        largest = -(-largest // BLOCK)
    return tables


def prove_rows(rows: DataFrame, columns: Sequence[str], claimed: dict[str, str] | None = None, doc_id: str = "doc_id", group: str = "source") -> DataFrame:
    """Build the manifest of a table and check what is claimed of each row against it.

    ``columns`` are what a row's leaf covers.  ``claimed`` names, for columns of
    which a received copy is at hand, the column with that copy.  Returns one row
    per input row: doc_id, leaf, subroot (of its group), root (of the table),
    proof_sha256 (digest of all siblings from leaf to root), folded_root (what
    the claimed values give with those siblings) and verified.

    A null group is a group of its own and comes first; null ids come last in
    their group, and rows with equal ids are ordered by their leaves, so repeated
    rows are leaves side by side.  An empty table has no manifest and gives no
    rows.  Other columns are ignored, whatever their names.
    """
    leaf = rows.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{group}`").cast("string").alias("group"),
                       row_digest(columns).alias("digest"), row_digest(columns, claimed).alias("claimed"))
    leaf = _placed(stored(leaf, "manifest"), "group", F.asc_nulls_last("id"), F.asc("digest"))
    groups = _placed(leaf.select("group").distinct().withColumn("all", F.lit(0)), "all", F.asc_nulls_first("group"))
    numbers = groups.select(F.col("group").alias("__group"), F.col("place").alias("tree"))
    leaf = stored(leaf.join(numbers, F.col("group").eqNullSafe(F.col("__group"))).drop("group", "__group"), "manifest")

    trees = _tables(leaf)
    subroots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    count = F.lit(subroots.count()).cast("long")
    tops = _tables(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), count.alias("total"), F.col("subroot").alias("digest")))
    root = tops[-1].first()
    nothing = F.array().cast("array<string>")
    paths = tops[-1].select("tree", "place", nothing.alias("left"), nothing.alias("right"), F.lit("").alias("subroot"))
    for nodes in reversed(tops[:-1]):
        paths = _descend(nodes, paths, _paths_of_nodes, _PATH)
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right").join(subroots, "tree")
    for nodes in reversed(trees[1:-1]):
        paths = _descend(nodes, paths, _paths_of_nodes, _PATH)
    found = _descend(leaf, paths, _fold_rows(root.digest if root else ""), _PROOFS)
    return found.withColumnRenamed("id", doc_id).withColumn("verified", F.col("folded_root") == F.col("root"))
