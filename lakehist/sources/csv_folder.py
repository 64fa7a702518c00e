"""Read a folder of CSV files, each by as many tasks as its size deserves.

A line break may lie inside quotes, so part of a file doesn't show by itself
where its records begin.  Files are therefore cut into chunks of whole lines, and
each chunk is summed up twice: as if it began between records, and as if it began
inside quotes.  Putting these summaries in order tells how every chunk really
begins and which number its first record has.  Then all chunks are parsed on
their own, and only records that cross a boundary are put together afterwards.

The rules are those of :mod:`lakehist.sources.csv_text`, and the rows are the
same whatever the size of blocks and chunks.  A single record must fit into
memory, a file need not.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehist.sources import tables
from lakehist.sources.csv_text import file_name

CHUNK_CHARS = 1 << 20
_PLACE = ["file_name", "block", "chunk"]
_CHUNKS = ("file_name string, block long, chunk long, file_size long, n_bytes long, content string, "
           "open_outside boolean, open_inside boolean, n_outside long, n_inside long")
_PARSED = "file_name string, record_no long, block long, chunk long, fields array<string>, piece string"
_BATCH_ROWS = 4096


def _reader(text: str, inside: bool):
    """The lines and the records of a text; one that begins inside quotes gets a quote in front."""
    lines = list(io.StringIO('"' * inside + text, newline=""))
    return lines, csv.reader(lines, delimiter=",", quotechar='"', doublequote=True, strict=False)


def _summary(text: str, inside: bool) -> tuple[bool, int]:
    """Whether the text ends inside quotes, and how many records begin in it."""
    if inside and '"' not in text:
        return True, 0
    # A line after the text is a record of its own only if no quotes are open.
    records = [r for r in _reader(text + "\nx", inside)[1] if r]
    is_open = records[-1] != ["x"]
    return is_open, len(records) - (not is_open) - inside


def _chunker(chunk_chars: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        place, chunk, lines, chars, size = None, 0, [], 0, 0

        def chunk_row() -> pd.DataFrame:
            text = "\n".join(lines)
            if place[1] == 0 and chunk == 0:
                text = text.removeprefix("﻿")
            (open_outside, n_outside), (open_inside, n_inside) = (_summary(text, inside) for inside in (False, True))
            return pd.DataFrame([(place[0], place[1], chunk, place[2], size, text, open_outside, open_inside, n_outside, n_inside)],
                                columns=[c.split()[0] for c in _CHUNKS.split(", ")])

        for batch in batches:
            for name, block, file_size, line, n_bytes in batch.itertuples(index=False, name=None):
                if lines and (place != (name, block, file_size) or chars >= chunk_chars):
                    yield chunk_row()
                    chunk, lines, chars, size = chunk + 1, [], 0, 0
                if place != (name, block, file_size):
                    place, chunk = (name, block, file_size), 0
                lines.append(line)
                chars, size = chars + len(line) + 1, size + n_bytes + 1
        if lines:
            yield chunk_row()

    return cut


def read_chunks(spark: SparkSession, path: str, work: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The chunks of all files in a folder, each with how it begins and the number of its first record.

    Chunks are written under ``work`` first: how Spark splits files may change between two reads of them.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_size").alias("file_size"),
        "value", F.octet_length("value").alias("n_bytes"))
    tables.write_table(lines.mapInPandas(_chunker(chunk_chars), _CHUNKS), work, "errorifexists")
    chunks = spark.read.schema(_CHUNKS).parquet(work)

    # Summaries alone, without texts.  A chunk keeps, flips or sets whether quotes are open.
    order = Window.partitionBy("file_name").orderBy("block", "chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flips = (F.col("open_outside") & ~F.col("open_inside")).cast("int")
    states = chunks.drop("content").withColumn("flips", F.sum(flips).over(order))
    settled = F.when(F.col("open_outside") == F.col("open_inside"), F.struct(F.col("open_outside").cast("int").alias("is_open"), "flips"))
    states = states.withColumns({"settled": F.last(settled, ignorenulls=True).over(before), "flipped": F.coalesce(F.lag("flips").over(order), F.lit(0))})
    since = F.coalesce("settled.is_open", F.lit(0)) + F.col("flipped") - F.coalesce("settled.flips", F.lit(0))
    states = states.withColumn("inside", since % 2 == 1)
    begun = F.when(F.col("inside"), F.col("n_inside")).otherwise(F.col("n_outside"))
    # Lines come without their ends; sizes tell whether the last one had any (three bytes more: a byte-order mark).
    spare = F.col("file_size") - F.sum("n_bytes").over(Window.partitionBy("file_name"))
    states = states.select(*_PLACE, "inside", F.when(F.col("inside"), F.col("open_inside")).otherwise(F.col("open_outside")).alias("is_open"),
                           F.coalesce(F.sum(begun).over(before), F.lit(0)).alias("first_no"),
                           (F.lead("chunk").over(order).isNull() & spare.isin(0, 3)).alias("ends_line"))
    return chunks.select(*_PLACE, "content").join(states, _PLACE)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    names, out = [c.split()[0] for c in _PARSED.split(", ")], []
    for batch in batches:
        for name, block, chunk, text, inside, is_open, first_no, ends_line in batch.itertuples(index=False, name=None):
            lines, reader = _reader(text + "\n" * ends_line, inside)
            number, start = first_no - inside, 0
            for record in reader:
                first, start = start, reader.line_num
                if not record:
                    continue
                if (inside and first == 0) or (is_open and start == len(lines)):
                    out.append((name, number, block, chunk, None, "".join(lines[first:start])[inside and first == 0:]))
                else:
                    out.append((name, number, block, chunk, [v or None for v in record], None))
                number += 1
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=names)
                    out = []
    if out:
        yield pd.DataFrame(out, columns=names)


def _records(chunks: DataFrame) -> DataFrame:
    parse = lambda rows: rows.select(*_PLACE, "content", "inside", "is_open", "first_no", "ends_line").mapInPandas(_parse, _PARSED)
    whole = parse(chunks).where("piece IS NULL")
    pieces = parse(chunks.where("inside OR is_open")).where("piece IS NOT NULL")
    joined = pieces.groupBy("file_name", F.col("record_no").alias("first_no")).agg(F.array_sort(F.collect_list(F.struct("block", "chunk", "piece"))).alias("p"))
    no = F.lit(False)
    joined = joined.select("file_name", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("chunk"), F.array_join("p.piece", "\n").alias("content"),
                           no.alias("inside"), no.alias("is_open"), "first_no", no.alias("ends_line"))
    return whole.unionByName(parse(joined)).select("file_name", "record_no", "fields")


def headers(chunks: DataFrame) -> DataFrame:
    """file_name and header of every file that has one, from the chunks that hold its first record."""
    first = _records(chunks.where(F.col("first_no") - F.col("inside").cast("int") <= 0)).where("record_no = 0")
    return first.select("file_name", F.transform("fields", lambda f: F.coalesce(f, F.lit(""))).alias("header"))


def records(chunks: DataFrame) -> DataFrame:
    """The records of all files as :func:`lakehist.sources.csv_text.parse_files` gives them, with file_name for file_id."""
    found = _records(chunks).join(headers(chunks), "file_name")
    return found.select("file_name", "record_no", F.size("fields").alias("n_fields"), F.size("header").alias("expected"), "header", "fields")
