"""Made-up texts for the tests."""

from __future__ import annotations

import random

#: Odd texts: none, empty, blank, one word, marks and letters of several bytes.
ODD_TEXTS = [None, "", " \n\t ", "word", "é" * 300, "日本語 🎉 text", "a\x00b", "<|endoftext|> &amp; <p>", "x " * 3000, "long" * 20_000]


def prose(rng: random.Random, words: int) -> str:
    """Made-up words, so that nothing repeats by chance."""
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(words))
