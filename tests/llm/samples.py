"""Small documents made up for the tests: copies, near copies, shared lines,
odd and missing values."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, line string, version string, fingerprint int, source string"


def documents(seed: int = 5, n: int = 120) -> list[tuple]:
    """Rows of SCHEMA, whose extra columns clash with names used inside jobs."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß漢 ", k=rng.randint(1, 7))).strip() or "x" for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=9)) for _ in range(6)]

    def text() -> str:
        lines = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 8))]
        return "\n".join(lines + rng.sample(shared, rng.randint(0, 3)))

    texts = [text() for _ in range(n)]
    for _ in range(n // 3):
        parts = rng.choice(texts).split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    odd = [None, "", " \n\t\r\x0b\x0c", "\n", "one", "One two", "a\r\nb", " nbsp wide", "word " * 30000,
           "z" * 70000, shared[0].upper() + "\n  " + shared[0] + "\t\n" + shared[0]]
    texts += odd + rng.choices(texts, k=n // 4) + [rng.choice(texts)] * 40
    rng.shuffle(texts)
    return [(i * 7 % 1009, t, "clash", "clash", i, rng.choice(["a", "b", None])) for i, t in enumerate(texts)]
