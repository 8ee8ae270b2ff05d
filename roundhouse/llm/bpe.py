"""Byte-pair encoding of whole texts, exactly as a tokenizer file defines it.

The files handled here describe a BPE with a word-end suffix: text is put in
normal form C and lower case, white space is dropped, and letters, single
digits and runs of other characters are encoded apart.  Text between white
space is therefore encoded on its own, and each distinct piece of a batch once.

Long text without white space is encoded by tree concatenation: its halves are
encoded apart on several threads, down to short leaves, and joined by encoding a window around the
join again, which grows until its outermost tokens equal those found before.
Such a join is exact: a token sequence is the encoding of its text if and only
if each pair of neighbours is the encoding of the pair's text.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .work import text_slices, word_codes

# Characters whose lower case, normal form and class are plain: printable ASCII,
# Latin letters up to U+024F, general punctuation.  Text with others takes the
# tokenizer's own path.
_PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ɏ‐-‧]*")
# What the split pattern sets apart from letters.
_APART = re.compile("('(?:s|t|re|ve|m|ll|d)|[0-9]|[^a-zà-öø-ɏß0-9\x00 ]+)")
_MARK = " \x00 "  # between pieces; never in a plain piece


class WordEndBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str, leaf_bytes: int = 2048, threads: int = 4):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>":
            raise ValueError(f"{path} is not a BPE with the word-end suffix </w>")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.leaf_bytes, self.threads = leaf_bytes, threads
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        byte_of = _byte_characters()
        # In rank order: single bytes, bytes at a word's end, then the merges.
        # A trailing space stands for the word's end, as pieces hold no space.
        names = [*byte_of, *(c + "</w>" for c in byte_of), *(a + b for a, b in merges)]
        raw = {}
        for name in names:
            word = name.removesuffix("</w>")
            raw.setdefault(bytes(byte_of[c] for c in word) + b" " * (word != name), (len(raw), vocab[name]))
        self.text = sorted(raw, key=lambda k: raw[k][0])
        self.ids = np.array([raw[k][1] for k in self.text], np.uint32)
        self.rank = tiktoken.Encoding("pieces", pat_str="[^ ]+ ?", special_tokens={},
                                      mergeable_ranks={k: r for k, (r, _) in raw.items()})
        self.mark = raw[b"\x00 "][0]
        self.tokens = [(self.library.id_to_token(i) or "").encode() for i in range(self.library.get_vocab_size())]

    def _piece(self, raw: bytes) -> list[int]:
        return self.rank._encode_single_piece(raw)

    def tree(self, raw: bytes) -> list[int]:
        """Ranks for one long piece (with its word-end mark, if it has its end)."""
        parts = [raw]
        while len(parts[0]) > self.leaf_bytes:
            parts = [p for whole in parts for p in (whole[:(len(whole) + 1) // 2], whole[(len(whole) + 1) // 2:])]
        with ThreadPoolExecutor(self.threads) as pool:
            done = list(pool.map(self._piece, parts))
            while len(done) > 1:
                done = list(pool.map(self.join, done[::2], done[1::2]))
        return done[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring stretches from their own encodings."""
        for width in (4 << k for k in itertools.count()):
            a, b = left[-width:], right[:width]
            window = self._piece(b"".join(self.text[r] for r in a + b))
            if ((len(a) == len(left) or window[0] == a[0])
                    and (len(b) == len(right) or window[-1] == b[-1])):
                return left[:-width] + window + right[width:]

    def _long(self, text: str) -> list[int]:
        """Ids of long text without white space."""
        out = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) if self.special else [text]:
            if part in self.special:
                out.append(np.array([self.library.token_to_id(part)], np.uint32))
            elif part:
                norm = self.library.normalizer.normalize_str(part)
                byte_of = _byte_characters()
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(norm):
                    out.append(self.ids[self.tree(bytes(byte_of[c] for c in piece) + b" ")])
        return np.concatenate(out) if out else np.empty(0, np.uint32)

    def encode_distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, end to end, and each word's number of ids."""
        plain, slow = [], {}
        for i, word in enumerate(words):
            if len(word) * 4 > self.leaf_bytes and len(word.encode()) > self.leaf_bytes:
                slow[i] = self._long(word)
            elif not _PLAIN.fullmatch(word) or "<|" in word:
                slow[i] = np.array(self.library.encode(word, add_special_tokens=False).ids, np.uint32)
            if i in slow:
                word = ""
            plain.append(word)
        joined = _APART.sub(r" \1 ", _MARK.join(plain).lower()) + _MARK
        found = np.array(self.rank._core_bpe.encode_ordinary(joined), np.int64)
        ends = np.flatnonzero(found == self.mark)
        size = np.diff(ends, prepend=-1) - 1
        flat = self.ids[found[found != self.mark]]
        if slow:
            parts = np.split(flat, np.cumsum(size)[:-1])
            for i, ids in slow.items():
                parts[i], size[i] = ids, len(ids)
            flat = np.concatenate(parts)
        return flat, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and offsets of each text in them."""
        offsets, codes, words = word_codes(texts)
        flat, size = self.encode_distinct(words.to_pylist())
        start = np.cumsum(size) - size
        each = size[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        place = np.repeat(start[codes] - ends[:-1], each) + np.arange(ends[-1])
        return flat[place], ends[offsets]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids`` in UTF-8: its tokens, special ones included, with spaces between."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> WordEndBpe:
    """The encoder of a file, built once per Python worker."""
    return WordEndBpe(path)


@lru_cache(maxsize=1)
def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: each whole text's token ids and their decoded text.

    ``ids`` are little-endian unsigned 32-bit integers.  A null text counts as
    empty and has no ids.  ``tokenizer`` is the path of a tokenizer file that
    every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for part in text_slices(batches):
            ids, offsets = bpe.encode(part.column("text"))
            each = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x.astype("<u4").tobytes() for x in each], pa.binary()),
                 pa.array([bpe.decode(x) for x in each], pa.binary()).cast(pa.string())],
                names=["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, ids binary, decoded string")
