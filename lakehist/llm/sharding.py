"""Shards of nearly equal size, cut from a key order by sampled splitters.

Documents are ordered by a hash of their text, so equal texts are neighbours.
A sample of keys, weighted by size, gives quantiles that cut the order into
ranges.  A range that a single text overfills is subdivided by document.
Exact totals of the ranges then give every document its place in the whole
order, and the shard is the share of all bytes before it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehist.llm.storage import stored

SHARDS = 24
# Bytes that the row of a document takes besides its text.
ROW_BYTES = 8
# Expected sampled keys of a range, and rows of a range.
SAMPLED, RANGE_ROWS = 20, 200_000
# Copies of a text stay in one shard while they fill at most this share of it.
TOGETHER = 0.005


def _splitters(rows: DataFrame, total: int, ranges: int) -> tuple[list[float], set[int]]:
    """Boundaries of the key ranges, and the ranges that hold one heavy key only."""
    chance = F.col("size") * (SAMPLED * ranges / total)
    drawn = rows.where(F.pmod(F.xxhash64("doc", "key"), F.lit(1 << 30)) < chance * (1 << 30)).select("key").collect()
    keys = sorted(r.key for r in drawn)
    cuts = [keys[i] for i in range(SAMPLED, len(keys), SAMPLED)]
    heavy = {k for k, after in zip(cuts, cuts[1:]) if k == after}
    splits = sorted({*cuts, *(k + 1 for k in heavy)})
    return splits, {splits.index(k) + 1 for k in heavy}


def shard_documents(documents: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, size (UTF-8 bytes and 8), text_crc32, shard (from 0) and slot (gapless from 0 in each shard).

    Copies of a text share a shard while they fill at most ``TOGETHER`` of it
    (0.5 %); more of them are split where a shard ends, so that sizes of shards
    differ by about that share or one document.  A null text has no bytes; repeated
    rows get a slot each; other columns are ignored.
    """
    spark = documents.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(documents.select(
        F.col(doc_id).alias("doc"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        # 52 bits, exact as a double.
        F.shiftrightunsigned(F.xxhash64(body), 12).cast("double").alias("key")), "sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if not count:
        return rows.select(F.col("doc").alias(doc_id), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = max(4 * shards, count // RANGE_ROWS)
    splits, heavy = _splitters(rows, total, ranges)
    dealt = Bucketizer(splits=[float("-inf"), *(splits or [0.0]), float("inf")], inputCol="key", outputCol="range").transform(rows)
    # A heavy key's range is subdivided by document.
    filled = {int(r["range"]): r["size"] for r in dealt.where(F.col("range").isin([float(x) for x in heavy])).groupBy("range").agg(F.sum("size").alias("size")).collect()}
    parts = F.lit(1)
    for number, size in filled.items():
        parts = F.when(F.col("range") == number, F.lit(size * ranges // total + 1)).otherwise(parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc"), parts))

    before_rows, before_size, starts = 0, 0, []
    for r in dealt.groupBy("range", "part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).orderBy("range", "part").collect():
        starts.append((r["range"], r["part"], before_rows, before_size))
        before_rows, before_size = before_rows + r["n"], before_size + r["bytes"]
    starts = spark.createDataFrame(starts, "range double, part long, rows_before long, size_before long")

    place = Window.partitionBy("range", "part").orderBy("key", "doc", "text_crc32")
    copies = Window.partitionBy("range", "part", "key")
    placed = dealt.join(F.broadcast(starts), ["range", "part"])
    placed = placed.withColumns({"end": F.col("size_before") + F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                                 "row": F.col("rows_before") + F.row_number().over(place) - 1})
    placed = placed.withColumns({"first": F.min(F.col("end") - F.col("size")).over(copies), "last": F.max("end").over(copies)})
    few = F.col("last") - F.col("first") <= TOGETHER * total / shards
    middle = F.when(few, F.col("first") + F.col("last")).otherwise(2 * F.col("end") - F.col("size")) / 2
    placed = stored(placed.select("doc", "size", "text_crc32", "row", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard")), "shards")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(F.col("doc").alias(doc_id), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))
