"""Round trips of tokens, sequences, conversations and archives."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from lakehist.llm.chat import format_conversations, text_under_loss
from lakehist.llm.packing import hilbert_index, pack_sequences
from lakehist.llm.token_counts import count_tokens
from lakehist.llm.tokens import token_table
from lakehist.llm.warc import frames, pack_archive, parse_record, read_archives, write_archives
from lakehist.sources.tables import run_folder

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_ids_equal_those_of_the_library(name):
    rnd = random.Random(3)
    texts = [None, "", "x<|endoftext|>y", "\x1c a\x85", "Σας ΟΔΟΣ İ ½", "don't 'S ''s it's5", " \n\n b  ", "long" * 3000, "word " * 200_000]
    texts += ["".join(rnd.choice(" \n\t'’aesStlvrmdxé1٣.,! ") for _ in range(rnd.randint(1, 40))) for _ in range(3000)]
    table = token_table(_path(name))
    expected = [x.ids for x in table.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    ids, counts = table.encode(texts)
    assert list(counts) == [len(x) for x in expected] and list(ids) == [i for x in expected for i in x]


def test_packed_pieces_make_up_every_document(documents, rows, nothing):
    table = token_table(_path(TOKENIZERS[0]))
    expected = collections.Counter((i, tuple(table.tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, *_ in rows)
    pieces = [r.asDict() for r in pack_sequences(documents, _path(TOKENIZERS[0]), 1, length=256).collect()]
    by_id, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        by_id[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    counts = collections.Counter(i for i, *_ in rows)
    for (i, ids), n in expected.items():
        if counts[i] == 1:
            parts = sorted(by_id[i], key=lambda p: p["start"])
            assert tuple(np.frombuffer(b"".join(p["ids"] for p in parts), "<u4")) == ids and parts[0]["doc_tokens"] == len(ids)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256 and at & (at - 1) == 0
    assert sum(p["length"] for p in pieces) == sum(len(ids) * n for (_, ids), n in expected.items())
    assert pack_sequences(nothing, _path(TOKENIZERS[0]), 1).count() == count_tokens(nothing, _path(TOKENIZERS[1])).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = hilbert_index(points, bits=3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_conversations_read_back(spark):
    # Made-up turns full of control strings.
    hard = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|x", "", None, "plain\n", "<", "|>", "<|line|>", "a<|"]
    turns = [(c, t, role, text) for c in range(3) for t, text in enumerate(hard) for role in ["user", "assistant", "odd\n<|role", None][c:c + 2]]
    turns += [turns[0], (None, None, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    source = collections.defaultdict(list)
    for c, t, role, text in turns:
        source[c].append((-1 if t is None else t, role or "", text or ""))
    found = format_conversations(df).withColumn("learnt", text_under_loss()).collect()
    assert len(found) == len(source)
    for r in found:
        expected = sorted(source[r.conv_id])
        assert [(x.role, x.text) for x in r.recovered] == [(role, text) for _, role, text in expected]
        assert r.learnt == "".join(text for _, role, text in expected if role == "assistant")
    assert format_conversations(df.limit(0)).count() == 0


def test_archives_read_back(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "u v", big), (2, "u", big), (9, None, big), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (6, "u", "x" * 300_000)]
    pages += [(i, f"http://example.org/{i}", f"<html>{i}" + "text " * (i % 90)) for i in range(10, 300)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = "file://" + run_folder(spark, "warc").removeprefix("file:").replace("//", "/")
    found = {int(r.page): r for r in read_archives(write_archives(df, folder), folder).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        r, body = found[page], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "9") if page in (1, 2) else ("response", None))
        assert r.payload is None if page in (1, 2) else bytes(r.payload) == body
    assert read_archives(write_archives(df.limit(0), folder), folder).count() == 0


def test_damaged_records_are_refused():
    with pytest.raises(ValueError, match="ends within"):
        list(frames(pack_archive([b"x" * 5000])[:-3]))
    with pytest.raises(ValueError, match="WARC header"):
        parse_record(b"nothing")
