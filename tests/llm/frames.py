"""Made-up documents for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, word string, id long, label string"


def documents(spark, rows):
    """A ``documents`` table from (doc_id, text) or (doc_id, text, lang, source), with further columns whose names operators use inside."""
    full = [(*row, *(None,) * (4 - len(row)), 1, "x", 7, "y") for row in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows(texts):
    """The texts under ascending ids with nulls, empties, repeated rows and a row without an id among them."""
    rows = [(i + 10, text) for i, text in enumerate(texts)]
    return [*rows, (1, None), (2, ""), (3, " \n "), (4, "short"), rows[0], rows[-1], (None, texts[0]), (5, "é" * 5000)]


def near_copies(seed: int = 3, groups: int = 4, copies: int = 8, words: int = 60):
    """Groups of texts that differ in a few words each, so that some pairs reach a similarity of 0.8 and others don't."""
    rng = random.Random(seed)
    texts = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(words)]
        for copy in range(copies):
            changed = list(base)
            for _ in range(copy % 4):
                changed[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(changed))
    return texts
