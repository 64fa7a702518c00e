"""Parse landed CSV files held as text, one file per row, into records.

A CSV file whose quoted fields span lines cannot be split between tasks, so
each file is parsed inside one task by Python's C-accelerated ``csv``
module; Spark spreads the files over tasks and does everything else.  The
parser is permissive: records keep every field they have, and the header is
returned next to each record so that Spark can map fields to names.

Rules: comma delimiter, '"' quotes with doubled quotes inside, quoted fields
may span lines, LF or CRLF line ends, a leading byte-order mark is dropped,
blank lines are skipped, an empty field is NULL, and an unterminated quoted
field runs to the end of the file.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Collection, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

RECORD_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("record_no", IntegerType()),
    StructField("n_fields", IntegerType()),
    StructField("expected", IntegerType()),
    StructField("header", ArrayType(StringType())),
    StructField("fields", ArrayType(StringType())),
])

_BOM = "\ufeff"
_BATCH_ROWS = 4096


def _lines(pieces: Iterator[str]) -> Iterator[str]:
    """The lines, with their ends, of a text that was split at line feeds."""
    held = next(pieces, "").removeprefix(_BOM)
    for piece in pieces:
        # A carriage return alone ends a line as well.
        yield from io.StringIO(held + "\n", newline="") if "\r" in held else (held + "\n",)
        held = piece
    yield from io.StringIO(held, newline="")


def split_records(text: str) -> list[list[str]]:
    """All non-blank records of one CSV text, header first, fields as written."""
    return list(_records(iter(text.split("\n"))))


def _records(pieces: Iterator[str]) -> Iterator[list[str]]:
    """The records of a text that was split at line feeds."""
    return (rec for rec in csv.reader(_lines(pieces), delimiter=",", quotechar='"', doublequote=True, strict=False) if rec)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    out: dict[str, list] = {f.name: [] for f in RECORD_SCHEMA.fields}

    def flush() -> pd.DataFrame:
        frame = pd.DataFrame(out)
        for v in out.values():
            v.clear()
        return frame

    starts = itertools.count()
    place = 0

    def text_of(piece: tuple[int, int, str]) -> int:
        """A number for each text; piece 0 begins a new one."""
        nonlocal place
        place = next(starts) if piece[1] == 0 else place
        return place

    pieces = itertools.chain.from_iterable(zip(b["file_id"], b["pos"], b["piece"], strict=True) for b in batches)
    for _text, group in itertools.groupby(pieces, text_of):
        first = next(group)
        header = None
        for no, rec in enumerate(_records(itertools.chain([first[2]], (p[2] for p in group)))):
            header = header or rec
            out["file_id"].append(int(first[0]))
            out["record_no"].append(no)
            out["n_fields"].append(len(rec))
            out["expected"].append(len(header))
            out["header"].append(header)
            out["fields"].append([v if v != "" else None for v in rec])
            if len(out["file_id"]) >= _BATCH_ROWS:
                yield flush()
    if out["file_id"]:
        yield flush()


def parse_files(files: DataFrame, file_id: str = "file_id", content: str = "content") -> DataFrame:
    """One row per CSV record of every file; record_no 0 is the header line.

    Columns: file_id, record_no, n_fields (fields in the record), expected
    (fields in the header), header (names as written) and fields (NULL for
    empty fields).

    Texts reach Python line by line, so its memory depends neither on their
    size nor on how many a task has.
    """
    lines = files.select(F.col(file_id).cast("long").alias("file_id"), F.posexplode(F.split(content, "\n")).alias("pos", "piece"))
    return lines.mapInPandas(_parse_batches, RECORD_SCHEMA)


def _cut(content: str, removed: Collection[int]) -> str:
    """One CSV text without the records of these numbers, with their line ends; the rest stays as it is."""
    mark = content[:1] if content.startswith(_BOM) else ""
    lines = list(io.StringIO(content[len(mark):], newline=""))
    reader = csv.reader(lines, delimiter=",", quotechar='"', doublequote=True, strict=False)
    kept, start, number = [mark], 0, 0
    for record in reader:
        if not (record and number in removed):
            kept += lines[start:reader.line_num]
        start, number = reader.line_num, number + bool(record)
    return "".join(kept)


def remove_records(files: DataFrame, removed: str = "record_nos") -> DataFrame:
    """Files (any columns, with ``content``) without the records whose numbers the array column ``removed`` lists.

    Numbers are those of :func:`parse_files`.  Everything else in a text stays
    character for character.
    """
    def cut(text: str, numbers: list[int]) -> str:
        csv.field_size_limit(sys.maxsize)
        return _cut(text, set(numbers))

    # Without Arrow, Python gets few texts at a time, however many a task has.
    cut_text = F.udf(cut, "string", useArrow=False)
    touched = files.where(F.size(removed) > 0).withColumn("content", cut_text("content", removed))
    return touched.unionByName(files.where(F.coalesce(F.size(removed), F.lit(0)) <= 0))


def file_name() -> Column:
    """The name, without its folders, of the file that a row was read from."""
    # Spark gives names as parts of a URI, where a plus sign stands for itself.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def parse_headers(files: DataFrame, file_id: str = "file_id", content: str = "content") -> DataFrame:
    """The header record of every file, as :func:`parse_files` gives it, without parsing the rest."""
    line = F.substring_index(content, "\n", 1)
    whole = (F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2 == 0
    # A header that spans lines, or follows blank ones, is found by parsing the file.
    first = F.when(whole & (F.trim(F.translate(line, "\r\ufeff", "")) != ""), line).otherwise(F.col(content))
    return parse_files(files.select(F.col(file_id).alias("file_id"), first.alias("content"))).where("record_no = 0")


def clean_header_name(name: Column) -> Column:
    """Raw header name to column name: lower case, spaces and hyphens to underscores."""
    return F.translate(F.lower(name), " -", "__")


def records_to_columns(records: DataFrame, columns: list[str], keep: list[str] | None = None, rest: str | None = None) -> DataFrame:
    """Data records as all-string columns named by their file's cleaned header.

    A name missing from a file's header is NULL; missing fields are NULL and
    fields beyond the header are dropped.  With ``rest``, a map column of that
    name holds the fields whose header names are not in ``columns``.
    """
    data = records.where(F.col("record_no") > 0)
    cleaned = F.transform("header", clean_header_name)
    data = data.withColumn("_names", cleaned)
    cols = []
    for name in columns:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        cols.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).cast("string").alias(name))
    if rest:
        others = F.array_except("_names", F.array(*[F.lit(c) for c in columns]).cast("array<string>"))
        values = F.transform(others, lambda name: F.try_element_at(F.col("fields"), F.array_position(F.col("_names"), name).cast("int")))
        cols.append(F.map_from_arrays(others, values).alias(rest))
    return data.select(*cols, *(keep or []))


def header_columns(records: DataFrame) -> DataFrame:
    """Distinct cleaned header names with the position and file where each first appears."""
    heads = records.where(F.col("record_no") == 0).select("file_id", F.posexplode("header").alias("pos", "name"))
    return (heads.groupBy(clean_header_name(F.col("name")).alias("column_name"))
            .agg(F.min(F.struct("pos", "file_id")).alias("first")))
