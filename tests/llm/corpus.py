"""Small made-up corpora for the tests, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import Row

BLANKS = " \t\n\x0b\x0c\r"
# Null, empty, blank, non-Latin and control-character texts.
ODD_TEXTS = [None, "", " ", "\n\t ", "one", "é ü 漢字 🙂 \x00 \x1c x", "a" * 300, "tail\n", "  lead"]


def made_up_docs(seed: int, count: int = 60, vocabulary: int = 40, longest: int = 160) -> list[tuple[int, str | None]]:
    """(doc_id, text) with shared passages, copies, edited copies, repeated rows and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(vocabulary)]
    passages = [[rng.choice(words) for _ in range(rng.randint(5, 60))] for _ in range(6)]
    texts: list[str | None] = list(ODD_TEXTS)
    while len(texts) < count:
        kind = rng.random()
        if kind < 0.15 and len(texts) > 12:
            texts.append(rng.choice(texts))
            continue
        if kind < 0.35 and len(texts) > 12 and (old := rng.choice(texts)):
            parts = old.split(" ")
            parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
            continue
        parts = []
        while len(parts) < rng.randint(0, longest):
            parts += rng.choice(passages) if rng.random() < 0.2 else [rng.choice(words)]
        texts.append("".join(p + rng.choice(BLANKS) for p in parts))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def document_rows(pairs) -> list[Row]:
    return [Row(doc_id=i, text=t, lang=("en", "de", None)[k % 3], source=f"src{k % 4}", n_chars=len(t or ""))
            for k, (i, t) in enumerate(pairs)]


DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, pairs):
    return spark.createDataFrame(document_rows(pairs), DOCUMENT_SCHEMA).repartition(3)
