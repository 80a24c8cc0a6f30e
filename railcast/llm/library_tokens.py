"""Tokens of texts by public tokenizer libraries, which meet each word only once per task.

Tokenizers never join characters on both sides of a break between words, so the
tokens of a text are those of its words in order.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import numpy as np

#: Different words that a task knows at a time, unless told otherwise; then it drops the rare ones.
KEPT_WORDS = 300_000


class Numbers:
    """Numbers words in the order in which they are first met, and knows which are frequent."""

    def __init__(self, most: int = KEPT_WORDS) -> None:
        self.most = most
        self._restart([])
        self.uses = np.zeros(0, np.int64)

    def _restart(self, words: list[str]) -> None:
        self.index: dict[str, int] = defaultdict()
        self.index.update(zip(words, range(len(words))))
        self.index.default_factory = self.index.__len__
        self.learnt = len(words)

    def of(self, texts: list[list[str]]) -> tuple[list[np.ndarray], list[str]]:
        """Numbers of the words of each text, and the words that weren't known."""
        numbers = [np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)) for words in texts]
        uses = np.bincount(np.concatenate(numbers), minlength=len(self.index)) if numbers else 0
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        new = list(islice(self.index, self.learnt, None))
        self.learnt = len(self.index)
        return numbers, new

    def drop_rare(self) -> np.ndarray | None:
        """Once there are too many words, keep at most half of them; returns their numbers until now."""
        if len(self.index) <= self.most:
            return None
        least = max(2, int(np.partition(self.uses, -self.most // 2)[-self.most // 2]) + 1)
        kept = np.flatnonzero(self.uses >= least)
        words = list(self.index)
        self._restart([words[i] for i in kept.tolist()])
        self.uses = self.uses[kept] // 2
        return kept


def read_shared(path: str) -> bytes:
    """A tokenizer's file, to be broadcast; its size doesn't depend on the data."""
    with open(path, "rb") as file:
        return file.read()
