"""Token ids of whole texts, with each different word encoded once.

The tokenizers served here drop white space and never join what it separates,
so a text's ids are those of its words in a row.  A task keeps the ids of the
words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tidemark.llm.text import buffers, word_bounds, word_hashes

#: About 130 bytes each; a smaller number makes tasks encode the same words again.
_KEPT_WORDS = 1_000_000


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Whether a text's ids are those of its words in a row, as far as a sample shows."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return (ids("  Some words,\n\n\tin  3 lines.\r\n ") == ids("Some words, in 3 lines.")
            == [i for word in "Some words, in 3 lines.".split() for i in ids(word)])


class WordEncoder:
    """Encodes texts with a tokenizer given as its JSON document."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        if not drops_white_space(self.tokenizer):
            raise ValueError("this tokenizer encodes white space; words can't be encoded alone")
        self._clear()
        # Latin letters in the tokenizer's spelling of bytes, for its model alone.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [c for c in map(chr, range(0x24F)) if c.isalpha() and len(c.lower()) == 1]
        self._spelling = {ord(c): spell.pre_tokenize_str(c.lower())[0][0] for c in letters}
        self._letters = re.compile(f"[{''.join(letters)}]+")
        probe = "ÀéßŁabC"
        if self._by_model(probe) != self._by_library([probe])[0]:
            self._letters = re.compile(r"(?!)")

    def _clear(self) -> None:
        self._known: dict[int, int] = {}
        self._lengths: list[np.ndarray] = [np.zeros(0, np.int64)]
        self._ids: list[np.ndarray] = [np.zeros(0, np.uint32)]

    def _by_model(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self._spelling))]

    def _by_library(self, words: list[str]) -> list[list[int]]:
        # The tokenizer's own result for a word takes far more memory than its ids.
        return [e.ids for i in range(0, len(words), 2048) for e in
                self.tokenizer.encode_batch_fast(words[i:i + 2048], add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [self._letters.fullmatch(w) is not None for w in words]
        others = iter(self._by_library([w for w, p in zip(words, plain, strict=True) if not p]))
        ids = [self._by_model(w) if p else next(others) for w, p in zip(words, plain, strict=True)]
        self._lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        self._ids.append(np.fromiter((i for word in ids for i in word), np.uint32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (null: none)."""
        data, at = buffers(texts)
        starts, ends, words = word_bounds(data, at) if len(data) else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64))
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        codes, different = pd.factorize(word_hashes(data, starts, ends))
        if len(self._known) > _KEPT_WORDS:
            self._clear()
        places = [self._known.get(h, -1) for h in different.tolist()]
        new = [i for i, place in enumerate(places) if place < 0]
        if new:
            first = np.empty(len(different), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            self._learn([raw[starts[i]:ends[i]].decode() for i in first[new].tolist()])
            for i, h in zip(new, different[new].tolist(), strict=True):
                places[i] = self._known[h] = len(self._known)
        if len(self._ids) > 1:
            self._lengths = [np.concatenate(self._lengths)]
            self._ids = [np.concatenate(self._ids)]
            self._starts = np.cumsum(self._lengths[0]) - self._lengths[0]
        place = np.array(places)[codes]
        lengths = self._lengths[0][place]
        offset = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[0][np.repeat(self._starts[place] - offset[:-1], lengths)
                           + np.arange(offset[-1])]
        return ids, offset[words]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share, with the words it has met."""
    return WordEncoder(tokenizer_json)
