"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lakehist.llm.tokens import token_table
from lakehist.llm.words import slices


def count_tokens(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text, without added special tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Vocabulary strings that are one token are counted directly and only other
    pre-tokens are merged.  A null text counts as empty; repeated rows are each
    counted; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(tokenizer)
        for batch in slices(batches, text):
            _, tokens = table.encode(batch.column(text).to_pylist(), only_count=True)
            size = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), size, pa.array(tokens, pa.int64())], names=[doc_id, "n_bytes", "n_tokens"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(count, f"`{doc_id}` {kind}, n_bytes long, n_tokens long")
