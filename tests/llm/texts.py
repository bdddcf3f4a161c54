"""Made-up documents with the oddities that operators must bear."""

from __future__ import annotations

import random


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """``n`` invented words in lines of up to 30."""
    rng = random.Random(seed)
    words = ["".join(random.Random(k).choices("aeiourstnlé", k=2 + k % 7)) for k in range(vocabulary)]
    picked = [words[min(int(rng.paretovariate(0.6)), vocabulary) - 1] for _ in range(n)]
    lines, at = [], 0
    while at < n:
        size = rng.randint(1, 30)
        lines.append(" ".join(picked[at:at + size]).capitalize() + ".")
        at += size
    return "\n".join(lines)


def edited(text: str, seed: int, changes: int) -> str:
    """``text`` with some words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


PASSAGE = prose(999, 70)

#: (doc_id, text, lang): empty and null texts, repeats, near copies, a shared passage, one very long text.
DOCUMENTS = [
    *((k, prose(k, 40 + 30 * k), "en") for k in range(8)),
    (8, None, "en"), (9, "", None), (10, " \n\t\n", "en"), (11, "Ein Wort", "de"), (12, "ein wort", "de"),
    *((20 + k, edited(prose(5, 190), k, k), "en") for k in range(8)),
    *((30 + k, f"{prose(50 + k, 60)}\n{PASSAGE}\n{prose(80 + k, 20 + k)}", "en") for k in range(4)),
    (40, "\n".join(["same again and again"] * 60), "en"), (41, "x " * 300, "en"),
    (42, "Ünï <|endoftext|> it's 12:30, \u00a0 \x1c end\u2028of", None),
    (50, prose(77, 30_000), "en"),
]

SCHEMA = "doc_id long, text string, lang string"


def frame(spark, rows=None, schema=SCHEMA):
    """The documents over several partitions."""
    rows = DOCUMENTS if rows is None else rows
    return spark.createDataFrame(rows, schema).repartition(3)


def clashing(docs):
    """``docs`` with columns named like those that operators use inside."""
    names = ("id", "body", "row", "key", "lines", "shard", "node", "group", "words", "_bucket", "hash", "n_chars")
    return docs.selectExpr("*", *(f"doc_id * 2 AS {n}" for n in names))
