"""Encoding words once each."""

from __future__ import annotations

import pyarrow as pa

from tidemark.llm.token_files import tokenizer_document
from tidemark.llm.tokens import WordEncoder


def test_words_of_a_long_task_are_encoded_once(monkeypatch):
    encoder, learned = WordEncoder(tokenizer_document()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: learned.append(len(words)) or learn(words))
    # Numbers stand for the many rare words of a large corpus.
    texts = [pa.array([" ".join(map(str, range(a, a + 150_000)))]) for a in (0, 150_000, 300_000)]
    first = [encoder.encode(text)[0].tolist() for text in texts]
    again = [encoder.encode(text)[0].tolist() for text in texts]
    assert learned == [150_000] * 3
    assert first == again
