"""Token counts of whole texts, without keeping any token.

For a tokenizer that drops white space, the white space between words is a safe
place to split: a text has as many tokens as its words have apart.  So texts
are cut into stretches of bounded size there, each distinct word of a stretch is
encoded once, in batches of about equal bytes, and only lengths are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .work import from_utf8, text_slices, utf8, word_codes

# Where a long run without white space may be split too: the tokenizer sets letters,
# digits and other characters apart.  Apostrophes and the characters around
# special tokens are left out, as they can bind to a letter.
_CHANGE = re.compile(r"(?<=[A-Za-z])(?=[0-9.,;:!?/=+_-])|(?<=[0-9])(?=[A-Za-z0-9])")
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class TokenCounter:
    """Counts tokens by a tokenizer file; stretches and batches have bounded sizes."""

    def __init__(self, path: str, stretch_bytes: int = 4 << 20, batch_bytes: int = 256 << 10, run_chars: int = 4096):
        # Spark runs one task per core; the library's own threads would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.stretch_bytes, self.batch_bytes, self.run_chars = stretch_bytes, batch_bytes, run_chars
        apart = self._encoded(["a", "1", "b"])
        if self._encoded([" a \n1b "]) != [sum(apart)] or self._encoded(["a b", "a"]) != [apart[0] + apart[2], apart[0]]:
            raise ValueError(f"{path} does not drop white space between words")

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def lengths(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; batches of words have about ``batch_bytes`` each."""
        pieces, owner = [], []
        for i, word in enumerate(words):
            at = 0
            while len(word) - at > self.run_chars and (cut := _CHANGE.search(word, at + self.run_chars)):
                pieces.append(word[at:cut.start()])
                owner.append(i)
                at = cut.start()
            pieces.append(word[at:])
            owner.append(i)
        size = np.cumsum([len(p) for p in pieces])
        cuts = np.flatnonzero(np.diff(size // self.batch_bytes, prepend=0)) if len(pieces) else []
        found = [n for a, b in zip([0, *cuts], [*cuts, len(pieces)]) if b > a for n in self._encoded(pieces[a:b])]
        return np.bincount(np.array(owner, np.int64), weights=found, minlength=len(words)).astype(np.int64)

    def stretches(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Texts cut at white space into stretches of about ``stretch_bytes``, with each one's text number."""
        offsets, data = utf8(texts)
        starts, owner = [], []
        for i, (at, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            starts.append(at)
            owner.append(i)
            while end - at > self.stretch_bytes:
                at += self.stretch_bytes
                while at < end and not (white := _WHITE[data[at:min(at + 4096, end)]]).any():
                    at += 4096
                if at >= end:
                    break
                at += int(white.argmax())
                starts.append(at)
                owner.append(i)
        return np.array(owner, np.int64), from_utf8(np.array([*starts, offsets[-1]]), data)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        total = np.zeros(len(texts), np.int64)
        owner, parts = self.stretches(texts)
        rows = pa.RecordBatch.from_arrays([pa.array(owner), parts], names=["owner", "text"])
        for part in text_slices(iter([rows]), max_bytes=self.stretch_bytes):
            offsets, codes, words = word_codes(part.column("text"))
            ends = np.concatenate([[0], np.cumsum(self.lengths(words.to_pylist())[codes])])
            np.add.at(total, part.column("owner").to_numpy(), np.diff(ends[offsets]))
        return total


@lru_cache(maxsize=2)
def load(path: str) -> TokenCounter:
    """The counter of a file, built once per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row, from its whole text.

    Counts are those of the tokenizers library without begin and end tokens;
    special tokens written in a text count as one.  A null or empty text has no
    tokens; repeated rows and null ids keep a row each.  ``tokenizer`` is the
    path of a tokenizer file that drops white space and that every executor
    can read.  A run of one kind of character without a break is encoded whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(tokenizer)
        for part in text_slices(batches, max_bytes=counter.stretch_bytes):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"), pa.array(counter.count(part.column("text")))],
                names=["doc_id", "n_bytes", "n_tokens"])

    text = F.col(text_column)
    return docs.select(F.col(id_column).alias("doc_id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")).mapInArrow(
        run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, n_bytes long, n_tokens long")
