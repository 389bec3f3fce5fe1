"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Byte-level tokenizers split a text before they merge: a blank that follows a
visible character always starts a new piece. A text can thus be cut there,
each distinct cut encoded once per Python worker, and the ids put together
again. The result is that of encoding the whole text, several times faster.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from linkpulse.llm.words import BLANKS, Words, _byte_table, gather, raw_texts, word_hashes

KNOWN_CUTS = 1_000_000


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR.

    Tasks get the content, so only the driver needs the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _cuts(column: pa.Array) -> Words:
    """Each text cut before every blank that follows a visible ASCII character or a Latin letter."""
    data, offsets = raw_texts(column)
    blank = ~_byte_table(BLANKS)[data]
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= data[:-1] == 0xC3  # second byte of U+00C0 to U+00FF, none of which is a blank
    begins = np.zeros(len(data), bool)
    begins[1:] = blank[1:] & visible[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    return Words(data, start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(start, offsets), offsets)


class Encoder:
    """Encodes columns of texts; keeps the ids of up to ``KNOWN_CUTS`` distinct cuts it has met."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, self.dtype)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), self.dtype, int(length.sum()))
        begin = len(self.ids) + np.cumsum(length) - length
        at = np.searchsorted(self.keys, keys)
        self.ids = np.concatenate([self.ids, flat])
        self.keys, self.begin, self.length = (np.insert(a, at, b) for a, b in (
            (self.keys, keys), (self.begin, begin), (self.length, length)))

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids start (and the number of all).

        ``end_id`` is put after each text's ids. A null text counts as empty.
        """
        cuts = _cuts(column)
        keys, first, of = np.unique(word_hashes(cuts), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > KNOWN_CUTS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if new.any():
            self._learn(keys[new], [cuts.text(i) for i in first[new]])
            at = np.searchsorted(self.keys, keys)
        length = self.length[at][of]
        flat = self.ids[gather(self.begin[at][of], length)]
        starts = np.concatenate([[0], np.cumsum(length)])[cuts.first]
        if end_id is not None:
            flat = np.insert(flat, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
        return flat, starts


@cache
def encoder(content: str) -> Encoder:
    """The worker's encoder for a tokenizer file's content."""
    return Encoder(content)
