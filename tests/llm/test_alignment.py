"""The alignment of two tokenizers against the libraries themselves and loops over tokens."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from lakehist.llm.alignment import align_tokenizers
from lakehist.llm.tokens import byte_letters, token_table

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def expected(rows):
    """One document and one token at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, letters = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), byte_letters()
    first.encode_special_tokens = True
    documents = []
    for doc, text in rows:
        a = first.encode(f" {text or ''}", add_special_tokens=False)
        b = second.encode(text or "")
        names = [second.id_to_piece(i) for i in b]
        bytes_a = [bytes(letters[c] for c in t) for t in a.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names)]
        groups = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            sides, at, ends = ([*zip(a.ids, bytes_a)], [*zip(b, bytes_b)]), [0, 0], [0, 0]
            group = ([], [])
            while at[0] < len(sides[0]) or at[1] < len(sides[1]):
                side = 0 if ends[0] <= ends[1] and at[0] < len(sides[0]) else 1
                token, piece = sides[side][at[side]]
                group[side].append(token)
                at[side], ends[side] = at[side] + 1, ends[side] + len(piece)
                if ends[0] == ends[1]:
                    groups.append(group)
                    group = ([], [])
        documents.append((doc, groups))
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, groups in documents]
    count = collections.Counter(pair for found in links for pair in set(found))
    best = collections.defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for (doc, groups), found in zip(documents, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
               sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), text)


@pytest.fixture(scope="module")
def odd_rows(rows):
    """The shared documents and some made-up ones with special strings, rare letters and signs that a tokenizer changes."""
    more = ["<|endoftext|> and </s> <s>", "a▁b", "   many    spaces\t\n\n", "\U00013808 Ɤ new", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "日本語のテキスト", "　x"]
    return [(r[0], r[1]) for r in rows] + [(900 + i, t) for i, t in enumerate(more)]


@pytest.mark.parametrize("most_pairs", [4_000_000, 500])
def test_equals_the_plain_version(spark, odd_rows, most_pairs):
    table = spark.createDataFrame(odd_rows, "doc_id long, text string").withColumns({"row": F.lit("x"), "a": F.lit(1), "id": F.lit(None)}).repartition(3)
    got = align_tokenizers(table, BYTES, PIECES, most_pairs=most_pairs)
    assert got.columns == COLUMNS
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(expected(odd_rows))


def test_empty_table(nothing):
    assert align_tokenizers(nothing, BYTES, PIECES).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_letters_newer_than_the_unicode_table(name):
    table = token_table(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["a\U00013808b c", "xꟋy", "plain é"]
    _, counts = table.encode(texts)
    assert counts.tolist() == [len(table.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
