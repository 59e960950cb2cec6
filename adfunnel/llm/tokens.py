"""Token ids of many texts at once, for word-level tokenizers of the ``tokenizers`` library.

Texts repeat their words, so a task encodes each word once and copies its ids from then on.  New words are parted into
letters, digits and other characters as the tokenizer itself does, because many of them are known pieces put together in a
new way.
"""

from __future__ import annotations

import os
import re

import numpy as np

from adfunnel.llm import textbytes as tb

#: Words and pieces that a task remembers; beyond that the memory starts afresh.
WORDS_KEPT, PIECES_KEPT = 1_000_000, 200_000

#: Words whose parts are certain: printable ASCII but for apostrophes (contractions) and "<" (special tokens), and the
#: letters of Latin-1.  Others go to the tokenizer as they are.
_PLAIN = re.compile(r"[ -&(-;=-~À-ÖØ-öø-ÿ]+")
_PIECE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_PROBE = "Größe, x2 (1024) été... ÀB##c_d-9%"


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordIds:
    """The ids of single words, each as the bytes of unsigned 32-bit numbers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.characters = _byte_characters()
        self.pieces: dict[str, bytes] = {}
        self.by_piece = True
        probe = _PROBE.split()
        self.by_piece = self(probe) == self._whole(probe)

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _learn(self, pieces: set[str]) -> None:
        tokenize = self.tokenizer.model.tokenize
        ordered = list(pieces)
        for piece, text in zip(ordered, "\n".join(ordered).encode().decode("latin-1").translate(self.characters)
                               .split(chr(self.characters[10]))):
            self.pieces[piece] = np.array([t.id for t in tokenize(text)], np.uint32).tobytes()

    def __call__(self, words: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._whole(words)
        parts = [_PIECE.findall(w.lower()) if _PLAIN.fullmatch(w) else None for w in words]
        if len(self.pieces) > PIECES_KEPT:
            self.pieces = {}
        self._learn({p for part in parts if part for p in part} - self.pieces.keys())
        whole = iter(self._whole([w for w, part in zip(words, parts) if part is None]))
        known = self.pieces
        return [next(whole) if part is None else b"".join([known[p] for p in part]) for part in parts]


class TextEncoder:
    """Token ids of whole texts, for tokenizers that drop white space and encode the words between it on their own."""

    def __init__(self, path: str):
        self.encode = WordIds(path)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self.encode(words)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block in one array, and the number of ids before each text."""
        starts, ends, first = tb.word_spans(data, offsets)
        hashes, one, place = np.unique(tb.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > WORDS_KEPT:
            self.clear()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
        at = np.searchsorted(self.hashes, hashes)[place]
        lengths = self.lengths[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[tb.ranges(self.starts[at], lengths)], before[first]
