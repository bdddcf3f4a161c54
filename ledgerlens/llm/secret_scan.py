"""Find credentials in texts: by rules for known forms, and by how random a string looks.

The rules find values assigned to names such as ``password``, access keys and
long hexadecimal strings.  Two character Markov models find what has no known
form: one of random strings and one of ordinary identifiers.  A string is a
secret if the first explains its characters so much better than the second
that it stands out among all the ordinary strings of a corpus.

The models learn from samples that the rules label: characters inside what
they find are random ones.  All others are ordinary, as they stand and as the
parts of names like ``firstWord``, ``first_word`` or ``FIRST/WORD``.  Spark counts
character pairs over all texts; the table has 68 x 68 cells per label, whatever the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import chunks

#: Kinds of secrets in the order in which those that start at the same place are listed.
KINDS = ("assign", "access", "hex", "random")

#: A pattern for each known form, the group in it that holds the secret, and how long that must be.
_RULES = [
    (re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE), 2, 12),
    (re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(rb"[0-9a-f]{16,}"), 0, 16),
]

#: What strings are made of; anything else, letters beyond ASCII included, is one more sign.
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+=/_-"
_SIGNS = len(_ALPHABET) + 1
_SIGN = np.full(256, _SIGNS - 1, np.uint16)
_SIGN[np.frombuffer(_ALPHABET, np.uint8)] = np.arange(_SIGNS - 1)
#: The capital of each small letter; other signs stay.
_CAPITAL = np.where((np.arange(_SIGNS) >= 26) & (np.arange(_SIGNS) < 52), np.arange(_SIGNS) - 26, np.arange(_SIGNS))


def known_secrets(text: bytes) -> Iterator[tuple[int, re.Match]]:
    """Kind and match of all that the rules find; matches of one kind don't overlap."""
    for kind, (pattern, value, least) in enumerate(_RULES):
        for match in pattern.finditer(text):
            if match.end(value) - match.start(value) >= least:
                yield kind, match


def pair_counts(docs: DataFrame) -> DataFrame:
    """``secret, pair, n``: how often each sign follows another, inside and outside of known secrets.

    ``docs`` has a binary column ``text``.  Of an assignment, only the value counts as a secret.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, _SIGNS * _SIGNS), np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in chunks(texts):
                text = b"\n".join(t or b"" for t in texts[low:high])
                if len(text) < 2:
                    continue
                secret = np.zeros(len(text), bool)
                for kind, match in known_secrets(text):
                    secret[slice(*match.span(_RULES[kind][1]))] = True
                signs = _SIGN[np.frombuffer(text, np.uint8)]
                pairs = signs[:-1] * np.uint16(_SIGNS) + signs[1:]
                inside = secret[:-1] & secret[1:]
                table[1] += np.bincount(pairs[inside], minlength=_SIGNS * _SIGNS)
                table[0] += np.bincount(pairs[~(secret[:-1] | secret[1:])], minlength=_SIGNS * _SIGNS)
        secret, pair = np.nonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array(secret == 1), pa.array(pair.astype(np.int32)), pa.array(table[secret, pair])], ["secret", "pair", "n"])

    rows = docs.select("text").mapInArrow(count, "secret boolean, pair int, n long")
    return rows.groupBy("secret", "pair").agg(F.sum("n").alias("n"))


def identifier_pairs(ordinary: np.ndarray) -> np.ndarray:
    """Counts of pairs as they would be if words were also joined to identifiers in the usual ways.

    From the pairs of running text, one share stays as it is.  In others a
    separator or nothing but a capital stands between words, or all letters are capitals.
    """
    ends, begins = ordinary[:-1, -1], ordinary[-1, :-1]
    joined = ordinary.copy()
    for separator in range(_SIGNS - 4, _SIGNS - 1):
        joined[:-1, separator] += ends
        joined[separator, :-1] += begins
    marks = np.arange(_SIGNS - 6, _SIGNS - 1)
    joined[marks, marks] += ends.sum()  # lines drawn with one sign
    hump = np.zeros_like(ordinary)
    np.add.at(hump, (slice(0, _SIGNS - 1), _CAPITAL[:-1]), np.outer(ends, begins / max(begins.sum(), 1)))
    follow = ordinary / np.maximum(ordinary.sum(1, keepdims=True), 1)
    np.add.at(hump, _CAPITAL[:-1], begins[:, None] * follow[:-1])
    capitals = np.zeros_like(ordinary)
    np.add.at(capitals, (_CAPITAL[:, None], _CAPITAL[None]), joined)
    return joined + hump + capitals


def log_ratios(secret: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """For each pair of signs, log2 of how much likelier the second is in random strings than in ordinary ones.

    Half of the random model is learnt, and half gives each sign the same
    probability: secrets in an alphabet that no rule knows are random too.  The
    ordinary model leaves a twentieth to any sign, for names from other languages.
    """
    even = 1 / (_SIGNS - 1)
    random, usual = ((n + even) / (n.sum(1, keepdims=True) + 1) for n in (secret, identifier_pairs(ordinary)))
    return np.log2((random + even) / 2) - np.log2(0.95 * usual + 0.05 * even)


def find_secrets(docs: DataFrame, least: int = 16, odds: float = 1e-6, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array of ``start, kind, end``.

    Places count characters (code points) from 0; ``end`` is exclusive.  They are in order
    of start, then of ``KINDS``.  Strings of ``least`` characters or more that
    overlap nothing the rules find are judged by the Markov models: ``odds``
    are those of a secret among ordinary strings before one looks at the
    characters.  A null or empty text has none; repeated rows are judged
    alike; other columns don't matter.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    table = np.zeros((2, _SIGNS, _SIGNS))
    for secret, pair, n in pair_counts(rows).collect():  # 2 x 68 x 68 rows at most
        table[int(secret)].flat[pair] = n
    ratios, needed = log_ratios(table[1], table[0]), -np.log2(odds)
    string = re.compile(rb"(?<![A-Za-z0-9+/_=\x80-\xff-])[A-Za-z0-9+/_=-]{%d,}(?![\x80-\xff])" % least)

    def scan(text: bytes) -> list[tuple[int, int, int]]:
        known = [(m.start(), kind, m.end()) for kind, m in known_secrets(text)]
        found = list(known)
        for m in string.finditer(text):
            start, end = m.span()
            signs = _SIGN[np.frombuffer(text, np.uint8, end - start, start)]
            if ratios[signs[:-1], signs[1:]].sum() > needed and not any(a < end and start < b for a, _, b in known):
                found.append((start, 3, end))
        if found and not text.isascii():
            # a character begins at every byte that doesn't continue one
            before = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
            found = [(int(before[a]), kind, int(before[b])) for a, kind, b in found]
        return sorted(found)

    kind = T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())])
    schema = T.StructType([rows.schema["id"], T.StructField("secrets", T.ArrayType(kind))])
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in scan(t.as_py() or b"")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, arrow)], ["id", "secrets"])

    return rows.mapInArrow(search, schema).withColumnRenamed("id", id)
