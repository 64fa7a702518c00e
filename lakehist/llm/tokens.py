"""Token ids of whole texts through a table of known pre-tokens.

A byte-pair tokenizer first splits a text into pre-tokens (words, numbers,
punctuation, white space) and then merges each on its own.  Equal pre-tokens
therefore always give equal ids.  This module splits texts with array
operations, looks the pre-tokens up by hash, and gives only unknown ones to
the tokenizer.  The table starts with the vocabulary strings that are proved
to encode alone as one token.

Texts that hold the string of a special token go to the tokenizer as a whole,
and so do texts with characters that are newer than this Python's Unicode table.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np

from lakehist.llm.words import mix

CHARS = 1 << 19
_SLOT_BITS = 21
_POOL = 1 << 23
_SPACE, _LETTER, _NUMBER, _OTHER, _END = range(5)
_STOP = 0x110000
_POWERS = np.cumprod(np.full(4096, np.uint64(0xD6E8FEB86659FD93)), dtype=np.uint64)
_SAFE_CUT = re.compile(r"(?<=\S)\s")


@lru_cache(1)
def _unassigned() -> np.ndarray:
    """Code points that this Python's Unicode table doesn't know; the tokenizer's own table may know them."""
    return np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(_STOP)), bool, _STOP)


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point, as the split patterns see it; one more entry marks the end of a text."""
    kind = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(_STOP)), np.uint8, _STOP)
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return np.append(table, np.uint8(_END))


def byte_letters() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class TokenTable:
    """Ids of pre-tokens for one tokenizer file; use :func:`token_table` to share it within a process."""

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.letters = {b: c for c, b in byte_letters().items()}
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        self.tokenizer.encode_special_tokens = plain_specials
        self.special = [] if plain_specials else [t["content"] for t in rules["added_tokens"]]
        # Two split patterns are known: one puts a space in front of the next word, the other drops white space
        # after lower-casing and takes each digit alone.
        kind = rules["pre_tokenizer"]["type"]
        if kind not in ("ByteLevel", "Sequence"):
            raise ValueError(f"unknown pre-tokenizer {kind!r} in {path}")
        self.joins_space = kind == "ByteLevel"
        self.value = mix(np.arange(1, _STOP + 2, dtype=np.uint64))
        if not self.joins_space:
            self.value[:-1][_classes()[:-1] == _SPACE] = 0
        self.value[_STOP] = 0
        self._clear()
        self._learn_whole_tokens(rules["model"]["vocab"], rules["model"].get("end_of_word_suffix") or "")

    def _clear(self) -> None:
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.begin = np.zeros(1 << _SLOT_BITS, np.int32)
        self.size = np.zeros(1 << _SLOT_BITS, np.int32)
        self.pool, self.used = np.zeros(_POOL, np.uint32), 0

    def _learn_whole_tokens(self, vocabulary: dict[str, int], suffix: str) -> None:
        """Enter the vocabulary strings that encode alone as one token."""
        letters = byte_letters()
        texts = []
        for entry in vocabulary:
            if entry.endswith(suffix):
                try:
                    text = bytes(letters[c] for c in entry[:len(entry) - len(suffix)]).decode()
                except (KeyError, UnicodeDecodeError):
                    continue
                if text:
                    texts.append(text)
        whole = []
        for at in range(0, len(texts), 5_000):  # encodings are large objects
            part = texts[at:at + 5_000]
            ids = self.tokenizer.encode_batch(part, add_special_tokens=False)
            whole += [text for text, x in zip(part, ids) if len(x.ids) == 1 and vocabulary.get(x.tokens[0]) is not None]
        self.whole_tokens = len(whole)
        for at in range(0, len(whole), 10_000):
            self.encode(whole[at:at + 10_000])

    def _split(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pre-tokens start, among them one for the end of each text."""
        kind = _classes()[code]
        before = np.concatenate([[np.uint8(_END)], kind[:-1]])
        space = kind == _SPACE
        start = ~space & (kind != before)
        if self.joins_space:
            after_space = np.flatnonzero(start & (before == _SPACE) & (kind != _END)) - 1
            start |= space & (before != _SPACE)
            start[after_space] = True
            start[after_space[code[after_space] == 0x20] + 1] = False
        else:
            start |= kind == _NUMBER
        start |= kind == _END
        # English contractions: an apostrophe that starts a pre-token and s, t, m, d, re, ve or ll.
        quote = np.flatnonzero(start & (code == 0x27))
        one, two = code[quote + 1], code[np.minimum(quote + 2, len(code) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        quote, length = quote[short | long], np.where(short, 2, 3)[short | long]
        start[quote + 1] = False
        start[quote + length] |= kind[quote + length] != _SPACE
        return np.flatnonzero(start), kind

    def _lookup(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per pre-token its ids' place in the pool and their number, and how many pre-tokens precede each text's end."""
        start, kind = self._split(code)
        length = np.diff(start, append=len(code))
        place = np.arange(start[0], len(code)) - np.repeat(start, length)
        weight = _POWERS[place & 4095]
        if length.max() > 4096:
            weight *= mix((place >> 12).astype(np.uint64)) | np.uint64(1)
        key = mix(np.add.reduceat(self.value[code[start[0]:]] * weight, start - start[0]))
        end = kind[start] == _END
        stops = np.flatnonzero(end)
        key, start, length = key[~end], start[~end], length[~end]
        slot = (key >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        missed = np.flatnonzero(self.keys[slot] != key)
        if self.used + 4 * int(length[missed].sum()) > len(self.pool):
            self._clear()
            self.pool = np.zeros(max(_POOL, 8 * int(length.sum())), np.uint32)
            missed = np.arange(len(key))
        begin, size = self.begin[slot], self.size[slot]
        if len(missed):
            new, first, which = np.unique(key[missed], return_index=True, return_inverse=True)
            first = missed[first]
            texts = []
            for a, n in zip(start[first].tolist(), length[first].tolist()):
                token = code[a:a + n]
                if not self.joins_space:
                    token = token[kind[a:a + n] != _SPACE]
                texts.append(token.tobytes().decode("utf-32-le"))
            # Merging alone is enough here: normalising and splitting are done.
            ids = [[x.id for x in self.merges.tokenize(t.encode().decode("latin-1").translate(self.letters))] for t in texts]
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            begins = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
            total = int(sizes.sum())
            self.pool[self.used:self.used + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
            self.used += total
            begin[missed], size[missed] = begins[which], sizes[which]
            slot = (new >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            self.keys[slot], self.begin[slot], self.size[slot] = new, begins, sizes
            # Where two new keys want one slot, the last one written owns all three entries.
        return begin, size, stops - np.arange(len(stops))

    def _pieces(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, dict[int, np.ndarray]]:
        """Texts as the splitter takes them, cut where no pre-token can span; and the ids of texts with special tokens."""
        pieces, owner, whole = [], [], {}
        for i, text in enumerate(texts):
            text = text or ""
            new_letters = not text.isascii() and _unassigned()[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any()
            if new_letters or any(s in text for s in self.special):
                whole[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                continue
            if not self.joins_space:
                text = (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()
            at = 0
            while len(text) - at > CHARS and (cut := _SAFE_CUT.search(text, at + CHARS)):
                pieces.append(text[at:cut.start()])
                owner.append(i)
                at = cut.start()
            pieces.append(text[at:])
            owner.append(i)
        return pieces, np.array(owner, np.int64), whole

    def encode(self, texts: list[str | None], only_count: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another (none with ``only_count``), and the number of each text's tokens."""
        pieces, owner, whole = self._pieces(texts)
        counts, ids = np.zeros(len(texts), np.int64), []
        at = 0
        while at < len(pieces):
            stop, chars = at, 0
            while stop < len(pieces) and (stop == at or chars + len(pieces[stop]) <= CHARS):
                chars += len(pieces[stop]) + 1
                stop += 1
            stopper = _STOP.to_bytes(4, "little")
            code = np.frombuffer(b"".join(x for p in pieces[at:stop] for x in (p.encode("utf-32-le"), stopper)), np.uint32)
            begin, size, ends = self._lookup(code)
            total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
            np.add.at(counts, owner[at:stop], np.diff(total[ends], prepend=0))
            if not only_count:
                place = np.arange(total[-1]) + np.repeat(begin - total[:-1], size)
                ids.append(self.pool[place])
            at = stop
        flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        if whole:
            first = np.cumsum(counts) - counts
            flat = flat if only_count else np.insert(flat, np.repeat([first[i] for i in whole], [len(x) for x in whole.values()]).astype(np.int64), np.concatenate(list(whole.values())))
            for i, x in whole.items():
                counts[i] = len(x)
        return flat, counts


@lru_cache(2)
def token_table(path: str, plain_specials: bool = False) -> TokenTable:
    """The table of a tokenizer file, made once in each Python process.

    With ``plain_specials`` the strings of special tokens are ordinary text.
    """
    return TokenTable(path, plain_specials)
