"""Score texts with a class-based bigram model (Brown et al.).

Words belong to classes.  A text's probability is the product, over its words,
of moving from the class before to the word's class and of that class emitting
the word:

    P(word | before) = P(class(word) | class(before)) * P(word | class(word))

Exchange clustering finds the classes in two steps.  First, the most frequent
words, and all others by their last letters, are exchanged one at a time: each
moves to the class where it raises the likelihood of all adjacent pairs most.
Their pair counts are a small square table.  Then Spark counts how often each
word of the corpus follows each class, and every word seen ``least`` times or
more moves to the class that makes its own occurrences likeliest, in parallel,
sweep after sweep.  So the number of clustered words grows with the corpus.
Rarer and unseen words go by their last letters.

The vocabulary, its counts and its classes stay distributed tables.  Tasks
carry those of the most frequent words, up to ``frequent`` of them; the others'
are joined to the documents that use them.  As the word before, such an other
word counts by its last letters.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import chunks, offsets, received, sent, stored

#: Stands for the end of a text; no word contains a line end.
END = b"\n"
#: Letters at the end of a word that decide its unit, and what is added to each word's count.
_TAIL, _ADDED = 3, 0.1
#: Marks in ``word_marks``.
_MARKS = 1 << 25


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and ``END``."""
    words = text.lower().split() if text else []
    words.append(END)
    return words


def vocabulary(docs: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``word, n`` over all texts in the column ``text``; a task sends its counts on at ``most`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text))
                if len(counts) > most:
                    yield table()
                    counts.clear()
        yield table()

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


class _Numbers(dict):
    """Words with numbers; a new word is numbered in ``fresh``, behind those known."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.fresh: dict[bytes, int] = {}

    def __missing__(self, word: bytes) -> int:
        return self.fresh.setdefault(word, len(self) + len(self.fresh))


def _numbered_words(texts: list[bytes | None], numbers: _Numbers) -> tuple[np.ndarray, np.ndarray]:
    split = [words_of(t) for t in texts]
    starts = offsets(map(len, split))
    return np.fromiter((numbers[w] for words in split for w in words), np.int64, starts[-1]), starts


def word_marks(words: DataFrame) -> np.ndarray:
    """Bits that are set for each ``word``, and by chance for a few others; their number is fixed."""
    mark = F.crc32("word") % _MARKS
    rows = words.groupBy(F.shiftright(mark, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (mark % 64).cast("int"))).alias("bits")).toArrow()
    marks = np.zeros(_MARKS >> 6, np.int64)
    marks[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
    return marks


def _marked(words: Iterable[bytes], marks: np.ndarray) -> np.ndarray:
    mark = np.fromiter((zlib.crc32(w) for w in words), np.int64) % _MARKS
    return (marks[mark >> 6] >> (mark & 63) & 1).astype(bool)


def numbered_texts(docs: DataFrame, words: list[bytes], endings: int, marks: np.ndarray | None) -> DataFrame:
    """Each text's words as 32-bit numbers, so that later passes need not split texts again.

    Words beyond ``words`` have the number of their ending, behind the words'
    numbers.  Those with a mark in ``marks`` have it behind these once more, and
    the column ``others`` lists them in their order.
    """
    model = sent(docs.sparkSession, (words, marks))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, marks = received(model)
        numbers, known = _Numbers(words), np.arange(len(words))
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in chunks(texts):
                numbers.fresh.clear()
                flat, starts = _numbered_words(texts[low:high], numbers)
                fresh = len(words) + _endings(numbers.fresh, endings)
                if marks is not None:
                    fresh += endings * _marked(numbers.fresh, marks)
                found = np.concatenate((known, fresh))[flat].astype(np.int32)
                columns = [pa.Array.from_buffers(pa.binary(), high - low, [
                    None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(found)])]
                if marks is not None:
                    far = found >= len(words) + endings
                    ends = np.concatenate(([0], np.cumsum(far)))[starts].astype(np.int32)
                    names = pa.array(list(numbers.fresh), pa.binary()).take(pa.array(flat[far] - len(words)))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), names))
                yield pa.RecordBatch.from_arrays(columns, ["numbers", "others"][:len(columns)])

    schema = "numbers binary" + ", others array<binary>" * (marks is not None)
    return stored(docs.select(F.col("text").cast("binary")).mapInArrow(number, schema), "numbered_texts")


def _numbers_in(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The numbers of some texts after another, and the rows that hold them."""
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for low, high in chunks(texts):
            yield np.frombuffer(b"".join(texts[low:high]), np.int32), batch.slice(low, high - low)


def unit_pairs(texts: DataFrame, unit: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one in numbered texts; ``unit`` has that of each number.

    A text begins behind an end.
    """
    size = int(unit.max()) + 1
    model = sent(texts.sparkSession, unit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = received(model)
        pairs = np.zeros(size * size, np.int64)
        for flat, _ in _numbers_in(batches):
            here = unit[flat]
            pairs += np.bincount(np.concatenate((unit[:1], here[:-1])) * size + here, minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    rows = texts.select("numbers").mapInArrow(count, "pair long, n long")
    table = rows.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size, np.int64)
    pairs[table["pair"].to_numpy()] = table["n"].to_numpy()
    return pairs.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """A class for each unit that makes adjacent pairs likely.

    Starts with the most frequent units dealt out in turn.  Each sweep takes
    the units by frequency and moves each to its best class; it ends early when
    none moves.
    """
    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = len(pairs)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    member = np.zeros(size, np.int64)
    member[order] = np.arange(size) % classes
    dealt = np.eye(classes)[member]
    after, before = pairs @ dealt, pairs.T @ dealt
    table = dealt.T @ after
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, twice = member[u], float(pairs[u, u])
            out, into = after[u].copy(), before[u].copy()
            out[old] -= twice
            into[old] -= twice
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= twice
            rows, columns = table.sum(1) + into, table.sum(0) + out
            diagonal = np.diag(table)
            gain = (
                (weight(table + out) - weight(table)).sum(1) + (weight(table + into[:, None]) - weight(table)).sum(0)
                - weight(diagonal + out) - weight(diagonal + into) + weight(diagonal)
                + weight(diagonal + out + into + twice)
                - weight(rows + out.sum() + twice) + weight(rows)
                - weight(columns + into.sum() + twice) + weight(columns)
            )
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += out
            table[:, new] += into
            table[new, new] += twice
            if new != old:
                moved += 1
                member[u] = new
                for near, far in ((after, pairs[:, u]), (before, pairs[u])):
                    near[:, old] -= far
                    near[:, new] += far
        if not moved:
            break
    return member


@dataclass
class Classes:
    """Classes of the words that tasks carry, by number, and of all other words by their last letters."""

    words: np.ndarray
    endings: np.ndarray

    def along(self, flat: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """The class at each place of ``flat``, where words behind those carried have the endings ``fresh``."""
        return np.concatenate((self.words, self.endings[fresh]))[flat]


def _ending(word: bytes, endings: int) -> int:
    return zlib.crc32(word[-_TAIL:]) % endings


def _endings(words: Iterable[bytes], endings: int) -> np.ndarray:
    return np.fromiter((_ending(w, endings) for w in words), np.int64)


def frequent_words(counts: DataFrame, most: int) -> tuple[list[bytes], np.ndarray, int]:
    """All words seen at least so often that no more than ``most`` are, their counts, and that bound.

    ``END`` comes first, whatever its count.
    """
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(most + 1).toArrow()
    fitting = np.cumsum(by_count["words"].to_numpy()) <= most
    bound = int(by_count["n"].to_numpy()[fitting].min()) if fitting.any() else sys.maxsize
    rows = counts.filter((F.col("n") >= bound) | (F.col("word") == F.lit(END))).toArrow().to_pydict()
    found = dict(zip(rows["word"], rows["n"]))
    ends = found.pop(END, 0)
    words = sorted(found, key=lambda w: (-found[w], w))
    return [END, *words], np.array([ends, *map(found.get, words)], np.int64), bound


def words_after_classes(texts: DataFrame, unit: np.ndarray, carried: int, least: int, before: Classes) -> DataFrame:
    """``unit, word, near``: how often each unit follows each class in numbered texts, as pairs ``before, n``.

    ``unit`` has that of each number: a carried word's own number, or behind
    these numbers an ending, for all its rare words together.  Words that the
    texts list by name have their ending's number and are told apart by
    ``word``, which is null for the rest.  Those that turn out to be seen less
    than ``least`` times count for their ending.
    """
    endings = len(before.endings)
    kinds = np.concatenate((before.words, before.endings, before.endings))
    classes = int(kinds.max()) + 1
    named = "others" in texts.columns
    model = sent(texts.sparkSession, (unit, kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, kinds = received(model)
        table = np.zeros((carried + endings) * classes, np.int32)

        def rows(cells: np.ndarray, n: np.ndarray, names: pa.Array | None = None) -> pa.RecordBatch:
            what, near = np.divmod(cells, classes)
            return pa.RecordBatch.from_arrays(
                [pa.array(what), pa.nulls(len(n), pa.binary()) if names is None else names, pa.array(near),
                 pa.array(n.astype(np.int64))], ["unit", "word", "before", "n"])

        for flat, held in _numbers_in(batches):
            near = np.concatenate((kinds[:1], kinds[flat[:-1]]))
            here = flat < carried + endings if named else slice(None)
            np.add.at(table, unit[flat[here]] * classes + near[here], np.int32(1))
            if named:
                names = held.column(1).flatten().dictionary_encode()
                number = names.indices.to_numpy()
                ending = np.zeros(len(names.dictionary), np.int64)
                ending[number] = unit[flat[~here]]
                cells, n = np.unique(number.astype(np.int64) * classes + near[~here], return_counts=True)
                what = cells // classes
                yield rows(ending[what] * classes + cells % classes, n, names.dictionary.take(pa.array(what)))
        seen = np.flatnonzero(table)
        for at in range(0, len(seen), 1 << 18):
            part = seen[at:at + (1 << 18)]
            yield rows(part, table[part])

    # all rows of a unit meet once, so that its total needs no other table
    found = stored(
        texts.mapInArrow(count, "unit long, word binary, before long, n long").repartition("unit", "word")
        .groupBy("unit", "word", "before").agg(F.sum("n").alias("n"))
        .groupBy("unit", "word").agg(F.collect_list(F.struct("before", "n")).alias("near"), F.sum("n").alias("total")),
        "words_after_classes")
    own = F.when(F.col("word").isNull(), F.col("unit") < carried).otherwise(F.col("total") >= least)
    shared = found.filter(~own).select("unit", F.inline("near")).groupBy("unit", "before").agg(F.sum("n").alias("n"))
    shared = shared.groupBy("unit").agg(F.collect_list(F.struct("before", "n")).alias("near"))
    return found.filter(own).select("unit", "word", "near").union(
        stored(shared.select("unit", F.lit(None).cast("binary").alias("word"), "near"), "endings_after_classes"))


def class_worth(table: np.ndarray) -> np.ndarray:
    """For a word that follows class i, how likely (as a log) class j makes it, up to a term of the word's own."""
    size = table.sum(0)
    return np.log((table + (size + 1) / (size.sum() + len(size))) / (size + 1))


def exchange_words(units: DataFrame, table: np.ndarray, fixed: np.ndarray, sweeps: int) -> tuple[DataFrame, np.ndarray]:
    """``unit, word, class`` and how often each class follows each one.

    Each sweep moves all units to their best classes under the counts in
    ``table``, then counts anew.  The first units keep the classes ``fixed``.
    """
    size = len(table)

    def best(batch: pa.RecordBatch, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each unit of ``batch`` follows each class, and its best class."""
        unit, near = batch.column("unit").to_numpy(), batch.column("near")
        cells = near.flatten()
        row = np.repeat(np.arange(len(unit)), near.value_lengths().to_numpy())
        n = np.bincount(row * size + cells.field("before").to_numpy(), cells.field("n").to_numpy(), len(unit) * size)
        n = n.reshape(len(unit), size)
        kind = np.argmax(n @ worth, axis=1)
        kept = unit < len(fixed)
        kind[kept] = fixed[unit[kept]]
        return n, kind

    def counted(worth: np.ndarray) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            after = np.zeros((size, size))
            for batch in batches:
                n, kind = best(batch, worth)
                after += n.T @ np.eye(size)[kind]
            seen = np.flatnonzero(after)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(after.ravel()[seen].astype(np.int64))], ["cell", "n"])

        cells = units.select("unit", "near").mapInArrow(count, "cell long, n long")
        cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        after = np.zeros(size * size, table.dtype)
        after[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        return after.reshape(size, size)

    for _ in range(sweeps):
        worth = class_worth(table)
        after = counted(worth)
        if np.array_equal(after, table):
            break
        table = after

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(best(batch, worth)[1])], ["unit", "word", "class"])

    return units.mapInArrow(place, "unit long, word binary, class long"), table


@dataclass
class ClassModel:
    """What training finds.  ``counts`` (word, n) and ``others`` (word, class) are distributed tables."""

    counts: DataFrame
    others: DataFrame
    words: list[bytes]
    seen: np.ndarray
    before: Classes
    classes: Classes
    moves: np.ndarray
    spread: np.ndarray


def learn_classes(training: DataFrame, classes: int = 64, own_units: int = 512, tail_units: int = 256,
                  frequent: int = 250_000, least: int = 10, rounds: int = 2, sweeps: int = 4) -> ClassModel:
    """Cluster the words of the column ``text`` and count how classes follow each other.

    In each round, the classes found in the one before stand for the word
    before.  ``moves[i, j]`` is the log10 probability that class j follows i,
    ``spread`` the log10 of a class's tokens, with what is added for its words.
    """
    counts = stored(vocabulary(training), "vocabulary")
    words, seen, bound = frequent_words(counts, frequent)
    own = seen >= least
    own[0] = True
    first = int(own[:own_units].sum())
    # words beyond the carried ones are all rare if the bound says so; else those that aren't are told apart by name
    marks = word_marks(counts.filter(F.col("n").between(least, bound - 1))) if bound > least else None
    texts = numbered_texts(training, words, tail_units, marks)
    ends = _endings(words, tail_units)
    tails = np.arange(tail_units)
    pairs = unit_pairs(texts, np.concatenate((np.arange(first), first + ends[first:], first + tails, first + tails)))
    member = exchange_classes(pairs, classes)
    dealt = np.eye(classes, dtype=np.int64)[member]
    table = dealt.T @ pairs @ dealt
    found = Classes(np.concatenate((member[:first], member[first:][ends[first:]])), member[first:])
    unit = np.concatenate((np.where(own, np.arange(len(words)), len(words) + ends), len(words) + tails, len(words) + tails))
    for _ in range(rounds):
        before = found
        after = words_after_classes(texts, unit, len(words), least, before)
        placed, table = exchange_words(after, table, member[:first], sweeps)
        carried = placed.filter(F.col("word").isNull()).select("unit", "class").toArrow()
        place = np.concatenate((before.words, before.endings))
        place[carried["unit"].to_numpy()] = carried["class"].to_numpy()
        endings = place[len(words):]
        found = Classes(np.where(own, place[:len(words)], endings[ends]), endings)
    others = stored(placed.filter(F.col("word").isNotNull()).select("word", "class"), "word_classes")

    size = np.bincount(found.words[own & (seen > 0)], minlength=classes)
    for r in others.groupBy("class").count().collect():
        size[r["class"]] += r["count"]
    tail = F.expr(f"crc32(substring(word, -least({_TAIL}, length(word)))) % {tail_units}")
    rare = counts.filter((F.col("n") < least) & (F.col("word") != F.lit(END)))
    for r in rare.groupBy(tail.alias("tail")).count().collect():
        size[found.endings[r["tail"]]] += r["count"]
    share = (table.sum(0) + 1) / (table.sum() + classes)
    moves = np.log10((table + share) / (table.sum(1, keepdims=True) + 1))
    return ClassModel(counts, others, words, seen, before, found, moves, np.log10(table.sum(0) + _ADDED * (size + 1)))


def score_texts(docs: DataFrame, training: DataFrame, id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """Learn from the texts of ``training`` and score those of ``docs``; ``options`` go to ``learn_classes``.

    One row per row of ``docs``: its id, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` and ``score``, both log10
    probabilities of the whole text.  The base is a model of single words with
    0.1 added to each count.  Each class keeps the same share for one unseen
    word, so its words' probabilities sum to one.  A null or empty text is an
    end alone; an empty ``training`` knows no token.  Repeated rows are scored
    each for itself.
    """
    learned = learn_classes(training.select(F.col(text).alias("text")), **options)
    return scored_by(learned, docs.select(F.col(id).alias("id"), F.col(text).alias("text"))).withColumnRenamed("id", id)


def scored_by(learned: ClassModel, docs: DataFrame) -> DataFrame:
    """The rows that ``score_texts`` returns for ``docs`` (``id, text``)."""
    spark = docs.sparkSession
    total = learned.counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    worth_of = learned.moves - learned.spread
    model = sent(spark, (learned.words, learned.seen, learned.before, learned.classes, worth_of))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words whose count isn't at hand and the class before it."""
        words, seen, history, classes, worth_of = received(model)
        numbers, endings, groups = _Numbers(words), len(classes.endings), len(worth_of)
        worth = np.log10(seen + _ADDED)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for low, high in chunks(texts):
                numbers.fresh.clear()
                flat, starts = _numbered_words(texts[low:high], numbers)
                fresh = _endings(numbers.fresh, endings)
                kind = classes.along(flat, fresh)
                before = np.concatenate((history.words[:1], history.along(flat, fresh)[:-1]))
                common = flat < len(words)
                emitted = np.concatenate((worth, np.zeros(len(fresh))))[flat]
                known = np.concatenate((seen > 0, np.zeros(len(fresh), bool)))[flat]
                sums = [np.add.reduceat(x, starts[:-1])
                        for x in (known.astype(np.int64), emitted, np.where(common, worth_of[before, kind], 0.0))]
                rows = np.arange(first, first + high - low)
                first += high - low
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), ids.slice(low, high - low), pa.nulls(len(rows), pa.binary()),
                     pa.nulls(len(rows), pa.int64()), pa.array(np.diff(starts)), *map(pa.array, sums)], names)
                owner = np.repeat(np.arange(high - low), np.diff(starts))[~common]
                cells, n = np.unique((owner * max(1, len(fresh)) + flat[~common] - len(words)) * groups + before[~common],
                                     return_counts=True)
                (who, what), near = np.divmod(cells // groups, max(1, len(fresh))), cells % groups
                yield pa.RecordBatch.from_arrays(
                    [pa.array(who + rows[0]), pa.nulls(len(n), ids.type),
                     pa.array(list(numbers.fresh), pa.binary()).take(pa.array(what)), pa.array(near), pa.array(n),
                     pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.float64()),
                     pa.array(worth_of[near, classes.endings[fresh[what]]])], names)

    names = ["row", "id", "word", "before", "n", "known", "worth", "moved"]
    schema = (f"row long, id {dict(docs.dtypes)['id']}, word binary, before long, n long, known long, worth double, "
              "moved double")
    scored = stored(docs.select("id", F.col("text").cast("binary")).mapInArrow(score, schema), "scored")
    before, kind = (x.ravel() for x in np.indices(worth_of.shape))
    by_class = F.broadcast(spark.createDataFrame(pa.table({"before": before, "class": kind, "own_moved": worth_of.ravel()})))
    # one table of both, so that the texts' words are joined once
    known_words = (
        learned.counts.select("word", F.col("n").alias("count"), F.lit(None).cast("long").alias("class"))
        .union(learned.others.select("word", F.lit(None).cast("long"), "class"))
        .groupBy("word").agg(F.max("count").alias("count"), F.max("class").alias("class"))
    )
    looked_up = (
        scored.filter(F.col("word").isNotNull()).select("row", "word", "before", "n", "moved")
        .join(known_words, "word", "left")
        .join(by_class, ["before", "class"], "left").groupBy("row")
        .agg(F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("rare_known"),
             F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + F.lit(_ADDED))).alias("rare_worth"),
             F.sum(F.col("n") * F.coalesce("own_moved", "moved")).alias("rare_moved"))
    )
    worth = F.col("worth") + F.coalesce("rare_worth", F.lit(0.0))
    spread_of_all = float(np.log10(total.n + _ADDED * (total.words + 1)))
    return scored.filter(F.col("word").isNull()).join(looked_up, "row", "left").select(
        "id", F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (worth - F.col("n") * F.lit(spread_of_all)).alias("base_score"),
        (worth + F.col("moved") + F.coalesce("rare_moved", F.lit(0.0))).alias("score"))
