"""Reject documents of poor quality by simple rules and by perplexity.

Two n-gram models per language, both with modified Kneser-Ney smoothing, learn
from counts that Spark makes over all documents.  One predicts each byte of a word, its
marks and the space behind it from the two bytes before.  The other predicts each word
from the word before it: frequent words stand for themselves, others for
their endings.  It tells prose from a list of the same words.  A language's
models learn from its texts with few symbols, or from all of its texts where
nearly all hold many, as code and tables do.  A table holds at most 256 ** 3
triples or 2,064 ** 2 pairs of words, whatever the corpus; tasks look them up in sorted arrays.

A document is rejected if its perplexity lies outside its language's band:
text that is much harder to predict than its language (broken markup, symbols
between words, capitals throughout) or much easier (lists of a few words).  It
is also rejected if the order of its words tells clearly less about them than in its language.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import chunks, mixed, offsets, received, sent, stored

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
#: Words that make up 1 in so many of their language's words stand for themselves; others share units by their endings.
FREQUENT, ENDINGS = 1000, 64
#: What a text's first word follows, in pairs of units.
START = 0xFFFF
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, a space behind each one, and where each word starts."""
    return np.frombuffer(b" ".join(words) + b" ", np.uint8), offsets(len(w) + 1 for w in words)


def _triples(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the two before it as one number; a word begins behind two spaces."""
    x = letters.astype(np.int64)
    one, two = np.roll(x, 1), np.roll(x, 2)
    first = starts[:-1]
    one[first] = two[first] = 32
    two[(first + 1)[first + 1 < len(x)]] = 32
    return two << 16 | one << 8 | x


def _is_plain(text: bytes, words: list[bytes]) -> bool:
    return 10 * (len(text) - len(text.translate(None, SYMBOLS))) <= len(words)


def count_triples(docs: DataFrame, most: int = 200_000) -> DataFrame:
    """``lang, plain, triple, word, n`` over the words of all texts.

    Rows count a triple of bytes or a word that may be frequent.  A task leaves out words
    that make up less than half of 1 in ``FREQUENT`` of its words.  So a word that makes up
    1 in ``FREQUENT`` of all words keeps over half of that, and none is missed;
    ``count_pairs`` then counts these words exactly.

    ``plain`` texts have a symbol in ten words at most.  Others are markup, code
    or junk, which a model learns only where there is hardly anything else.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[tuple[str | None, bool], Counter[bytes]] = defaultdict(Counter)

        def tables() -> Iterator[pa.RecordBatch]:
            for (lang, plain), words in counts.items():
                names, times = list(words), np.fromiter(words.values(), np.int64)
                letters, starts = _letters(names)
                triples, place = np.unique(_triples(letters, starts), return_inverse=True)
                n = np.bincount(place, np.repeat(times, np.diff(starts)), len(triples)).astype(np.int64)
                often = np.flatnonzero(times * 2 * FREQUENT >= times.sum())
                size = len(n) + len(often)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * size, pa.string()), pa.array([plain] * size, pa.bool_()),
                    pa.array([*triples.tolist(), *[None] * len(often)], pa.int64()),
                    pa.array([*[None] * len(n), *(names[k] for k in often)], pa.binary()),
                    pa.array(np.concatenate((n, times[often])))], ["lang", "plain", "triple", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = (text or b"").split()
                if words:
                    counts[lang, _is_plain(text, words)].update(words)
            if sum(map(len, counts.values())) > most:
                yield from tables()
        yield from tables()

    rows = docs.select("lang", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, plain boolean, triple long, word binary, n long")
    return rows.groupBy("lang", "plain", "triple", "word").agg(F.sum("n").alias("n"))


def unit_of(word: bytes, own: dict[bytes, int]) -> int:
    """The number that stands for ``word`` in pairs of words: its own, or that of its ending."""
    return own.get(word, zlib.crc32(word[-2:]) % ENDINGS)


class _Units(dict):
    """The unit of each word, worked out once."""

    def __init__(self, own: dict[bytes, int]):
        super().__init__()
        self.own = own

    def __missing__(self, word: bytes) -> int:
        unit = self[word] = unit_of(word, self.own)
        return unit


def count_pairs(docs: DataFrame, own: dict[str | None, dict[bytes, int]], most: int = 200_000) -> DataFrame:
    """``lang, plain, pair, n``: how often one unit follows another within texts, as ``first << 16 | second``.

    A text's first word follows ``START``, so each word is the second one of one pair.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = {lang: _Units(words) for lang, words in own.items()}
        pairs: defaultdict[tuple[str | None, bool], list[np.ndarray]] = defaultdict(list)
        waiting = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, known = (text or b"").split(), units[lang]
                if words:
                    unit = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                    pairs[lang, _is_plain(text, words)].append(np.concatenate(([START], unit[:-1])) << 16 | unit)
                    waiting += len(words)
                if waiting > 1_000_000:
                    waiting = 0
                    yield from tables(pairs)
            if sum(map(len, units.values())) > most:
                for known in units.values():
                    known.clear()
        yield from tables(pairs)

    def tables(pairs: dict[tuple[str | None, bool], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for (lang, plain), some in pairs.items():
            pair, n = np.unique(np.concatenate(some), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([plain] * len(n), pa.bool_()), pa.array(pair), pa.array(n)],
                ["lang", "plain", "pair", "n"])
        pairs.clear()

    rows = docs.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, plain boolean, pair long, n long")
    return rows.groupBy("lang", "plain", "pair").agg(F.sum("n").alias("n"))


@dataclass
class TripleModel:
    """Modified Kneser-Ney probabilities in sorted arrays: of seen triples, of seen pairs, and what unseen ones fall back to."""

    triples: np.ndarray
    triple_logs: np.ndarray
    pairs: np.ndarray
    pair_logs: np.ndarray
    byte_logs: np.ndarray
    contexts: np.ndarray
    context_logs: np.ndarray
    byte_backoff: np.ndarray

    def logs(self, triples: np.ndarray) -> np.ndarray:
        """log2 of each byte's probability behind the two before it."""
        out, seen = _looked_up(self.triples, self.triple_logs, triples)
        rest = triples[~seen]
        lower, paired = _looked_up(self.pairs, self.pair_logs, rest & 0xFFFF)
        lone = rest[~paired]
        lower[~paired] = self.byte_backoff[lone >> 8 & 0xFF] + self.byte_logs[lone & 0xFF]
        out[~seen] = lower + _looked_up(self.contexts, self.context_logs, rest >> 8)[0]
        return out


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the sorted ``keys``, 0 where there is none, and which were found."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[place] == wanted
    return np.where(found, values[place], 0.0), found


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.9, 1.8, 2.7])


def _discounted(keys: np.ndarray, counts: np.ndarray, lower: np.ndarray, bits: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of ``keys`` given all but their last ``bits``, and each context with the weight left for ``lower``."""
    contexts, place = np.unique(keys >> bits, return_inverse=True)
    taken = _discounts(counts)[np.minimum(counts, 3)]
    total = np.bincount(place, counts, len(contexts))
    left = np.bincount(place, taken, len(contexts)) / total
    return (counts - taken) / total[place] + left[place] * lower, contexts, left


def fitted(triples: np.ndarray, counts: np.ndarray) -> TripleModel:
    """The model of triples with their counts; lower orders count in how many surroundings they occur."""
    order = np.argsort(triples)
    triples, counts = triples[order], counts[order]
    pairs, kinds = np.unique(triples & 0xFFFF, return_counts=True)
    single = np.bincount(pairs & 0xFF, minlength=256) + 1.0
    bytes_ = single / single.sum()
    pair_p, firsts, left = _discounted(pairs, kinds, bytes_[pairs & 0xFF])
    byte_backoff = np.ones(256)
    byte_backoff[firsts] = np.maximum(left, 1e-6)
    lower = pair_p[np.searchsorted(pairs, triples & 0xFFFF)]
    triple_p, contexts, left = _discounted(triples, counts, lower)
    return TripleModel(triples, np.log2(triple_p), pairs, np.log2(pair_p), np.log2(bytes_),
                       contexts, np.log2(np.maximum(left, 1e-6)), np.log2(byte_backoff))


@dataclass
class OrderModel:
    """How much likelier a word is behind the one before it than anywhere, in bits, by pairs of units in a sorted array."""

    own: dict[bytes, int]
    pairs: np.ndarray
    pair_gains: np.ndarray
    left: np.ndarray
    unit_gains: np.ndarray

    def gains(self, pairs: np.ndarray) -> np.ndarray:
        out, seen = _looked_up(self.pairs, self.pair_gains, pairs)
        rest = pairs[~seen]
        out[~seen] = self.left[rest >> 16] + self.unit_gains[rest & 0xFFFF]
        return out


def fitted_order(own: dict[bytes, int], pairs: np.ndarray, counts: np.ndarray) -> OrderModel:
    """The model of pairs with their counts; an unseen pair counts by how many units its second one follows."""
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    size = ENDINGS + len(own)
    kinds = np.bincount(pairs & 0xFFFF, minlength=size) + 1.0
    anywhere = np.bincount(pairs & 0xFFFF, counts, size) + 1.0
    kinds, anywhere = kinds / kinds.sum(), anywhere / anywhere.sum()
    likely, firsts, rest = _discounted(pairs, counts, kinds[pairs & 0xFFFF], 16) if len(pairs) else (kinds[:0], pairs, kinds[:0])
    left = np.ones(size)
    left[firsts] = np.maximum(rest, 1e-6)
    return OrderModel(own, pairs, np.log2(likely) - np.log2(anywhere[pairs & 0xFFFF]), np.log2(left), np.log2(kinds / anywhere))


def _repeated(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words lie in a window of three that its text holds twice or more."""
    marked = np.zeros(len(words), bool)
    if len(words) < 3:
        return marked
    w = words.astype(np.uint64)
    with np.errstate(over="ignore"):
        keys = mixed(mixed(mixed(w[:-2] + np.uint64(1)) + w[1:-1]) + w[2:])
        keys = mixed(keys + owner[2:].astype(np.uint64))
    inside = np.flatnonzero(owner[:-2] == owner[2:])
    order = inside[np.argsort(keys[inside])]
    twice = keys[order][1:] == keys[order][:-1]
    again = np.concatenate((order[1:][twice], order[:-1][twice]))
    for k in range(3):
        marked[again + k] = True
    return marked


def measured(docs: DataFrame, models: dict[str | None, tuple[TripleModel, OrderModel]], most: int = 200_000) -> DataFrame:
    """``row`` and ``lang`` of ``docs``, with counts and the perplexity of ``text`` (null without words).

    ``order`` is how many bits a word tells about the next one on average, and
    ``order_error`` the standard error of that (null with fewer than three words).

    A task remembers what it found out about ``most`` words, of all languages together.
    """
    model = sent(docs.sparkSession, models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = received(model)
        tables: dict[str | None, tuple[dict[bytes, int], np.ndarray]] = {}
        for batch in batches:
            langs, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for low, high in chunks(texts):
                if sum(len(places) for places, _ in tables.values()) > most:
                    tables.clear()
                for lang in dict.fromkeys(langs[low:high]):
                    rows = [k for k in range(low, high) if langs[k] == lang]
                    places, facts = tables.get(lang, ({}, np.zeros((0, 5))))
                    split = [(texts[k] or b"").split() for k in rows]
                    new = list({w for words in split for w in words if w not in places})
                    if new:
                        letters, starts = _letters(new)
                        spelling, order = models[lang]
                        logs = spelling.logs(_triples(letters, starts))
                        columns = (logs, np.ones(len(letters)), (letters & 0xC0) != 0x80, _IS_SYMBOL[letters])
                        sums = [np.add.reduceat(c.astype(np.float64), starts[:-1]) for c in columns]
                        facts = np.concatenate((facts, np.stack((*sums, [unit_of(w, order.own) for w in new]), 1)))
                        facts[len(places):, 2] -= 1  # the space behind a word is none of its characters
                        places.update(zip(new, range(len(places), len(places) + len(new))))
                    tables[lang] = places, facts
                    counts = np.fromiter(map(len, split), np.int64)
                    flat = np.fromiter((places[w] for words in split for w in words), np.int64, counts.sum())
                    owner = np.repeat(np.arange(len(rows)), counts)
                    sums = [np.bincount(owner, facts[flat, k], len(rows)) for k in range(4)]
                    repeated = np.bincount(owner, _repeated(flat, owner), len(rows))
                    lines = [[x for x in texts[k].split(b"\n") if x.strip()] if texts[k] else [] for k in rows]
                    perplexity = np.exp2(-sums[0] / np.maximum(sums[1], 1))
                    unit, inner = facts[flat, 4].astype(np.int64), owner[1:] == owner[:-1]
                    gains = models[lang][1].gains((unit[:-1] << 16 | unit[1:])[inner])
                    moves = np.maximum(counts - 1, 1)
                    order, squares = (np.bincount(owner[1:][inner], x, len(rows)) / moves for x in (gains, gains**2))
                    error = np.sqrt(np.maximum(squares - order**2, 0) / moves)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(rows)), pa.array([lang] * len(rows), pa.string()), pa.array(counts),
                        pa.array(sums[2].astype(np.int64)), pa.array(sums[3].astype(np.int64)),
                        pa.array([len(x) - len(set(x)) for x in lines], pa.int64()), pa.array(repeated.astype(np.int64)),
                        pa.array(perplexity, mask=counts == 0), *(pa.array(x, mask=counts < 3) for x in (order, error))],
                        schema.names)

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = T.StructType([
        *docs.select("row", "lang").schema.fields, *(T.StructField(c, T.LongType()) for c in counts),
        *(T.StructField(c, T.DoubleType()) for c in ("perplexity", "order", "order_error"))])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select("row", "lang", F.col("text").cast("binary")).mapInArrow(measure, schema).withColumn("base_failed", failed)


def bands(rows: DataFrame, bits: Column, width: float, least: float = 0.05) -> dict[str | None, tuple[float, float]]:
    """Lower and upper bound of ``bits`` for each language, around the narrowest interval that holds half of its texts.

    ``rows`` has ``lang`` and ``body``, which is equal for equal texts: copies
    count once.  The band reaches ``width / 2`` times the interval's length to each side of its middle.  The
    interval stays among ordinary texts as long as they are the majority,
    however far off the others lie.  ``least`` is the length that it has at
    least: ordinary documents of one language differ by that much.

    Bits are counted in steps of 0.001, so the interval comes from a small
    table and doesn't depend on the order of rows.
    """
    texts = rows.groupBy("lang", "body").agg(F.min(F.round(bits * 1000).cast("int")).alias("step"))
    table = texts.filter(F.col("step").isNotNull()).groupBy("lang", "step").agg(F.count(F.lit(1)).alias("n")).collect()
    found = {}
    for lang in {r.lang for r in table}:
        steps, n = np.array(sorted((r.step, r.n) for r in table if r.lang == lang)).T
        upto = np.cumsum(n)
        last = np.searchsorted(upto, upto - n + (upto[-1] + 1) // 2)
        first = np.flatnonzero(last < len(steps))
        lengths = steps[last[first]] - steps[first]
        best = first[np.argmin(lengths)]
        middle, reach = (steps[best] + steps[last[best]]) / 2000, width * max(lengths.min() / 1000, least) / 2
        found[lang] = middle - reach, middle + reach
    return found


def _learnt(table: pd.DataFrame, least_plain: float = 0.1) -> Iterator[tuple[str | None, pd.DataFrame]]:
    """Counts by language, of its plain texts if they hold ``least_plain`` of all counts, else of all its texts."""
    named = dict(iter(table[table["lang"].notna()].groupby("lang")))
    for name, rows in {**named, None: table[table["lang"].isna()]}.items():
        plain = rows[rows["plain"]]
        if len(rows):
            yield name, plain if plain["n"].sum() >= least_plain * rows["n"].sum() else rows


def _frequent(maybe: dict[bytes, int], rows: pd.DataFrame) -> tuple[dict[bytes, int], pd.Series]:
    """The words of ``maybe`` that are frequent by exact counts, with new units, and the counts of pairs in these units.

    ``rows`` counts pairs in the units of ``maybe``.  Words that are too rare share the units of their endings again.
    """
    second = rows["pair"].to_numpy(np.int64) & 0xFFFF
    times = np.bincount(second, rows["n"], ENDINGS + len(maybe))
    own = {w: ENDINGS + k for k, w in enumerate(sorted(w for w, u in maybe.items() if times[u] * FREQUENT >= times.sum()))}
    units = np.concatenate((np.arange(ENDINGS), [unit_of(w, own) for w in sorted(maybe, key=maybe.__getitem__)])).astype(np.int64)
    first = rows["pair"].to_numpy(np.int64) >> 16
    inside = first != START
    pairs = units[first[inside]] << 16 | units[second[inside]]
    return own, pd.Series(rows["n"].to_numpy(np.int64)[inside]).groupby(pairs).sum()


def _models(docs: DataFrame) -> dict[str | None, tuple[TripleModel, OrderModel]]:
    """The models of each language."""
    spelling, maybe = {}, {}
    for name, rows in _learnt(count_triples(docs).toArrow().to_pandas()):
        triples = rows[rows["triple"].notna()].groupby("triple", as_index=False)["n"].sum()
        spelling[name] = fitted(triples["triple"].to_numpy(np.int64), triples["n"].to_numpy(np.int64))
        words = rows.groupby("word")["n"].sum()
        total = triples["n"][triples["triple"] % 256 == 32].sum()  # one space stands behind each word
        maybe[name] = {w: ENDINGS + k for k, w in enumerate(sorted(words.index[words * 2 * FREQUENT >= total]))}
    models = {}
    for name, rows in _learnt(count_pairs(docs, maybe).toArrow().to_pandas()):
        own, pairs = _frequent(maybe[name], rows)
        models[name] = spelling[name], fitted_order(own, pairs.index.to_numpy(np.int64), pairs.to_numpy(np.int64))
    return models


def _verdict(passing: DataFrame, width: float, order_width: float) -> Column:
    """Whether a measured text is kept, by the bands that ``passing`` set."""
    inside = F.lit(False)
    spelling, order = bands(passing, F.log2("perplexity"), width), bands(passing, F.col("order"), order_width)
    for name, (low, high) in spelling.items():
        ordered = F.col("order") + 6 * F.col("order_error") >= order[name][0]
        fits = F.log2("perplexity").between(low, high) & F.coalesce(ordered, F.lit(True))
        inside = F.when(F.col("lang").eqNullSafe(F.lit(name)), fits).otherwise(inside)
    return ~F.col("base_failed") & inside


def judge_quality(docs: DataFrame, width: float = 24.0, order_width: float = 4.0, id: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """One row per document with its counts, perplexity and whether it is ``kept``.

    ``n_words`` and ``word_chars`` count words and their characters,
    ``n_symbols`` the characters ``SYMBOLS``, ``n_dup_lines`` lines that equal
    an earlier one, and ``n_repeat_words`` words in a window of three that
    occurs again in the text.  ``base_failed``: under 50 words, or over half of
    them repeated.  Documents that pass are kept if their perplexity lies in
    the band of their language, which the passing documents set, and if their
    ``order`` doesn't lie below the language's by more than six standard errors.  A null
    language is a language of its own.  A null or empty text fails; repeated
    rows are judged alike.
    """
    row = F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("body"))
    texts = docs.select(row.alias("row"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = stored(measured(texts, _models(texts)), "quality")
    passing = rows.filter(~F.col("base_failed")).withColumn("body", F.col("row.body"))
    return rows.select(
        F.col("row.id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", _verdict(passing, width, order_width).alias("kept"), "lang", "perplexity", "order")


def keep_good(docs: DataFrame, width: float = 24.0, order_width: float = 4.0, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps.

    Those that pass the base rules are stored with their measures, and read again once the bands are known.
    """
    texts = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = stored(measured(texts, _models(texts)).filter(~F.col("base_failed")), "quality")
    return rows.filter(_verdict(rows.withColumn("body", F.xxhash64(F.col("row")[text])), width, order_width)).select("row.*")
