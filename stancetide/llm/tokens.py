"""Exact token ids of whole texts, at dictionary-lookup speed."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BPE = "word_bpe_49k.json"
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64


def _byte_letters() -> dict[int, int]:
    """Byte-level tokenizers write bytes without a visible Latin-1 character as code points from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + k for k, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of texts for a lower-casing byte-level tokenizer that drops white space.

    Such a tokenizer gives a text the ids of its space-separated words in turn,
    so each distinct word is encoded once and then looked up.  Ids are
    little-endian unsigned 32-bit integers.  The memory is emptied once it holds
    ``REMEMBERED_WORDS`` words.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._units = self._tokenizer.model
        self._letters = _byte_letters()
        self._known: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        """Ids of one word.  A run of Latin letters is a single unit, also before a stop."""
        if word[-1] in ".," and word[:-1].isalpha():
            return self._look_up(word[:-1]) + self._look_up(word[-1])
        if word.isalpha() and max(word) < "\u0100":
            unit = word.lower()
            if not unit.isascii():
                unit = unit.encode().decode("latin-1").translate(self._letters)
            ids = [t.id for t in self._units.tokenize(unit)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4").tobytes()

    def _look_up(self, word: str) -> bytes:
        coded = self._known.get(word)
        if coded is None:
            coded = self._word(word)
            if len(word) <= LONGEST_REMEMBERED:
                self._known[word] = coded
        return coded

    def encode(self, text: str) -> bytes:
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {"": b""}
        words = text.replace("\n", " ").split(" ")
        coded = list(map(self._known.get, words))
        if None in coded:
            coded = [self._look_up(w) if c is None else c for w, c in zip(words, coded)]
        return b"".join(coded)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process for one tokenizer file."""
    return WordEncoder(tokenizer_file)


PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int = 0) -> DataFrame:
    """Each document's token ids followed by ``end_id``, in pieces of at most ``max_tokens``.

    Only longer documents are cut, after every ``max_tokens`` ids.  A null text
    counts as empty and gives the end id alone; repeated rows each give their
    own pieces.  ``start`` is the number of the document's ids before the piece
    and ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers.
    """
    width = 4 * max_tokens
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            doc_id, piece, start, ids = [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(coded), width):
                    doc_id.append(key)
                    piece.append(at // width)
                    start.append(at // 4)
                    ids.append(coded[at : at + width])
            length = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
