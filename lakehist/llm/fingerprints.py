"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch.  Every paragraph digest is
XORed into four cells.  Subtracting two sketches leaves the digests that only
one version has, and *peeling* recovers them: a cell that holds a single digest
is recognised by the digest's own check bits, and is taken out of its other
cells, which may then hold a single one in turn.  If cells are left over, both
sketches are made again, larger.

Everything is built from SQL functions on arrays, row by row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Paragraphs end at a line break or at the end of a sentence.
PARAGRAPH_END = r"[.!?\\n]\\s*"
# A block has 4 rows of 16 cells; digests are spread over blocks of about this many.
CELLS, PER_BLOCK, ROUNDS = 64, 12, 12
_CHECK = "(xxhash64(shiftrightunsigned({0}, 24)) & 16777215L)"
# Each of a block's 4 rows deals digests by four bits of their own: the masks of bits 24-27, 28-31, 32-35 and 36-39.
_MASKS = ", ".join(f"{15 << shift}L" for shift in (24, 28, 32, 36))


def _cells(digests: str) -> str:
    """The cells of one block: for every mask and value the XOR of the digests that have it."""
    return (f"flatten(transform(array({_MASKS}), mask -> transform(sequence(0L, mask, mask div 15), "
            f"value -> aggregate({digests}, 0L, (s, x) -> if((x & mask) = value, s ^ x, s)))))")


def paragraph_digests(text: str) -> Column:
    """Distinct digests of a text's paragraphs: 40 bits of hash and 24 bits that check them."""
    parts = f"filter(split(coalesce({text}, ''), '{PARAGRAPH_END}'), p -> p <> '')"
    return F.expr(f"array_distinct(transform(transform({parts}, p -> xxhash64(p)), h -> (h & -16777216L) | {_CHECK.format('h')}))")


def sketch(digests: str, blocks: str) -> Column:
    """Cells of a sketch with the given number of blocks, a power of two.

    Digests are dealt to blocks by five bits at a time, so the work for each
    digest doesn't grow with the number of blocks.
    """
    dealt = f"array({digests})"
    for shift in (15, 10, 5, 0):
        width = f"greatest(1L, shiftright(n, {shift}))" if shift == 15 else f"greatest(1L, least(32L, shiftright(n, {shift})))"
        dealt = (f"flatten(transform({dealt}, g -> flatten(transform(array({width}), w -> transform(sequence(0L, w - 1L), "
                 f"v -> filter(g, x -> (shiftrightunsigned(x, {40 + shift}) & (w - 1L)) = v))))))")
    return F.expr(f"transform(array(cast({blocks} as bigint)), n -> flatten(transform({dealt}, m -> {_cells('m')})))[0]")


def _blocks(count: str) -> str:
    """Blocks for so many digests: the next power of two."""
    return f"cast(pow(2, ceil(log2(greatest({count}, {PER_BLOCK}) / {PER_BLOCK}))) as bigint)"


def _peeled(left: str, right: str) -> Column:
    """Digests recovered from the difference of two sketches of one size, or null if cells are left over."""
    blocks = f"transform(sequence(0, size({left}) div {CELLS} - 1), b -> transform(sequence(b * {CELLS}, b * {CELLS} + {CELLS - 1}), i -> {left}[i] ^ {right}[i]))"
    single = f"array_distinct(filter(s.cells, v -> v <> 0L and {_CHECK.format('v')} = (v & 16777215L)))"
    step = (f"transform(array({single}), found -> named_struct('cells', zip_with(s.cells, {_cells('found')}, (p, q) -> p ^ q), "
            "'found', concat(s.found, found)))[0]")
    peel = (f"aggregate(sequence(1, {ROUNDS}), named_struct('cells', block, 'found', cast(array() as array<bigint>)), "
            f"(s, n) -> if(exists(s.cells, v -> v <> 0L), {step}, s))")
    return F.expr(f"transform(array(transform({blocks}, block -> {peel})), all -> if(exists(all, s -> exists(s.cells, v -> v <> 0L)), null, flatten(transform(all, s -> s.found))))[0]")


def fingerprint_texts(df: DataFrame, texts: list[str]) -> DataFrame:
    """For each text column t add ``t_digests`` and ``t_cells``, the sketch; a null text is an empty one.

    Equal texts get equal sketches, so repeated rows do too.  Columns with the new
    names are replaced.
    """
    df = df.withColumns({f"{t}_digests": paragraph_digests(f"`{t}`") for t in texts})
    return df.withColumns({f"{t}_cells": sketch(f"`{t}_digests`", f"({_blocks(f'size(`{t}_digests`)')})") for t in texts})


def compare_fingerprints(df: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add ``name_changed``, the digests that only one of two texts has, and ``name``, their likeness from 0 to 1.

    Needs the columns of :func:`fingerprint_texts`.  Likeness is 1 less the
    share of changed paragraphs among those of both texts; two empty texts are
    alike.  The sketch of a much shorter text is first made again at the other's
    size.  Sketches that don't peel are both made again with more blocks, three
    times at most; after that the digests are compared as sets.
    """
    a, b = f"`{left}_digests`", f"`{right}_digests`"
    sizes = {side: f"size(`{side}_cells`)" for side in (left, right)}
    for side, other, digests in ((left, right, a), (right, left, b)):
        grown = sketch(digests, f"cast({sizes[other]} div {CELLS} as bigint)")
        df = df.withColumn(f"__{side}", F.when(F.expr(f"{sizes[side]} < {sizes[other]}"), grown).otherwise(F.col(f"{side}_cells")))
    df = df.withColumn("__found", _peeled(f"`__{left}`", f"`__{right}`"))
    for growth in (1, 4, 16):
        blocks = f"({growth}L * {_blocks(f'(size({a}) + size({b}))')})"
        larger = F.struct(sketch(a, blocks).alias("l"), sketch(b, blocks).alias("r"))
        df = df.withColumn("__larger", F.when(F.col("__found").isNull(), larger))
        df = df.withColumn("__found", F.coalesce("__found", F.when(F.col("__larger").isNotNull(), _peeled("__larger.l", "__larger.r"))))
    exact = F.expr(f"concat(array_except({a}, {b}), array_except({b}, {a}))")
    df = df.withColumn(f"{name}_changed", F.coalesce("__found", exact)).drop("__found", "__larger", f"__{left}", f"__{right}")
    return df.withColumn(name, F.expr(f"1D - size(`{name}_changed`) / greatest(size({a}) + size({b}), 1)"))
