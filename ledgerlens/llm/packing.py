"""Pack tokenised documents into training sequences of a fixed window.

Documents longer than the window fill whole sequences with their first part;
what remains is packed with the remains of others, short ones in bundles.  Lengths are rounded up to
a grid, and all combinations of up to three grid lengths that fill a window
are enumerated.  Non-negative least squares finds how often each combination
should be used so that together they match the histogram of lengths.  Those
counts are rounded down, and what is left over is packed greedily.

Only the histogram, a few hundred numbers whatever the corpus, is worked on by
the Spark driver.  Documents find their sequence by their number within their
length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import chunks, numbered, stored
from ledgerlens.llm.tokens import shared_tokenizer

Pattern = tuple[int, ...]


def token_pieces(docs: DataFrame, tokenizer: str, end: int, window: int, id: str, text: str) -> DataFrame:
    """Each document's ids, ``end`` behind them, cut into pieces of ``window`` and a shorter last one."""
    id_type = dict(docs.dtypes)[id]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for low, high in chunks(texts):
                ids, starts = encoder.encode(texts[low:high], end)
                lengths = np.diff(starts)
                pieces = -(-lengths // window)
                owner = np.repeat(np.arange(high - low), pieces)
                within = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                begin = starts[owner] + within
                size = np.minimum(lengths[owner] - within, window)
                data = ids.astype("<u4")
                sums = [zlib.crc32(data[a:b]) for a, b in zip(begin, begin + size)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owner + low)), pa.array(within), pa.array(size), pa.array(sums, pa.int64()),
                    pa.array(lengths[owner]),
                    pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))),
                ], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
    return docs.select(F.col(id), F.col(text).cast("binary")).mapInArrow(cut, schema)


def bundled(sizes: DataFrame, short: int) -> DataFrame:
    """``piece, length, head, inner``: the first piece of each one's bundle, and where it starts there.

    Pieces below ``short`` ids that were cut near each other are joined to bundles of three to four times that,
    so that rounding up costs little however short texts are.  Others are bundles of their own.
    """
    small, near = F.col("length") < short, Window.partitionBy("near").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    dealt = sizes.withColumn("near", F.shiftright("piece", 12)).withColumn(
        "before", F.coalesce(F.sum(F.when(small, F.col("length"))).over(near), F.lit(0)))
    bundle = F.when(small, F.floor(F.col("before") / (3 * short))).otherwise(-1 - F.col("piece"))
    whole = Window.partitionBy("near", "bundle")
    return dealt.withColumn("bundle", bundle).select(
        "piece", "length", F.min("piece").over(whole).alias("head"), (F.col("before") - F.min("before").over(whole)).alias("inner"))


def fitting_counts(patterns: np.ndarray, wanted: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative ``x`` that brings ``x @ patterns`` close to ``wanted`` in least squares.

    Each round divides every count by how far its lengths are overdrawn
    (multiplicative updates), which keeps counts from turning negative.
    """
    x = np.full(len(patterns), wanted.sum() / max(1, patterns.sum()))
    target = patterns @ wanted
    for _ in range(rounds):
        x *= target / np.maximum(patterns @ (x @ patterns), 1e-12)
    return x


def packing_plan(histogram: dict[int, int], units: int) -> list[tuple[Pattern, int]]:
    """Combinations of grid lengths from 1 to ``units``, and how many sequences each one makes.

    Together they use every length as often as ``histogram`` has it.
    """
    left = np.zeros(units + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan: list[tuple[Pattern, int]] = [((units,), int(left[units]))]
    left[units] = 0
    present = np.flatnonzero(left)
    combos = [(units - b, b) for b in range(1, units // 2 + 1) if left[units - b] and left[b]]
    combos += [(units - b - c, b, c) for b in present for c in present if c <= b <= units - b - c and left[units - b - c]]
    if combos:
        patterns = np.zeros((len(combos), units + 1), np.float32)
        for row, combo in zip(patterns, combos):
            for length in combo:
                row[length] += 1
        for combo, n in zip(combos, np.floor(fitting_counts(patterns, left.astype(np.float32))).astype(np.int64)):
            used, times = np.unique(combo, return_counts=True)
            if (n := int(min(n, *(left[used] // times)))) > 0:
                left[used] -= n * times
                plan.append((tuple(map(int, combo)), n))
    while left.any():
        room, combo, rest = units, [], left.copy()
        while room and len(fits := np.flatnonzero(rest[: room + 1])):
            combo.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            room -= int(fits[-1])
        used, times = np.unique(combo, return_counts=True)
        n = int(min(left[used] // times))
        left[used] -= n * times
        plan.append((tuple(combo), n))
    return [(combo, n) for combo, n in plan if n]


def seats(plan: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, from, to, sequence, seat)``: documents ``from`` to ``to`` of a length go to sequences from ``sequence`` on."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for combo, n in plan:
        for seat, length in enumerate(combo):
            low = used.get(length, 0)
            rows.append((length, low, low + n, sequence, seat))
            used[length] = low + n
        sequence += n
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, end: int, window: int = 4096, grid: int = 16,
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: the document's id, ``start`` and ``length`` in its ids, ``ids``, and its place.

    ``sequence_id`` and ``offset`` say where the piece goes; the pieces of a
    sequence follow each other without a gap and are ``window`` ids long at
    most.  ``ids_crc32`` is the checksum of the piece's ids as unsigned 32-bit
    little-endian numbers, ``doc_tokens`` the document's length with its end
    id.  A null or empty text is one piece with the end id alone.  Repeated
    rows are packed each for itself.  ``tokenizer`` is the path of a tokenizer
    file as ``WordTokenizer`` describes it; ``window`` is a multiple of ``grid``.
    """
    spark = docs.sparkSession
    pieces = stored(
        token_pieces(docs, tokenizer, end, window, id, text).withColumn("piece", F.monotonically_increasing_id()), "pieces")
    members = bundled(pieces.select("piece", "length"), min(256, window // 8))
    bundles = members.groupBy("head").agg(F.sum("length").alias("length")).withColumnRenamed("head", "piece")
    sizes = stored(bundles.withColumn("units", F.ceil(F.col("length") / grid).cast("int")), "bundles")
    histogram = {r.units: r.n for r in sizes.groupBy("units").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = seats(packing_plan(histogram, window // grid))
    table.sort()
    by_length = {length: np.array([r[1:] for r in table if r[0] == length]) for length in histogram}

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, number = (batch.column(k).to_numpy() for k in ("units", "number"))
            sequence, place = np.zeros(len(units), np.int64), np.zeros(len(units), np.int32)
            for length in np.unique(units):
                own, rows = units == length, by_length[length]
                row = rows[np.searchsorted(rows[:, 0], number[own], "right") - 1]
                sequence[own], place[own] = row[:, 2] + number[own] - row[:, 0], row[:, 3]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece"), batch.column("length"), pa.array(sequence), pa.array(place)],
                ["piece", "length", "sequence_id", "seat"])

    seated = numbered(sizes, ["units"], ["piece"], "number").mapInArrow(
        seat, "piece long, length long, sequence_id long, seat int")
    before = Window.partitionBy("sequence_id").orderBy("seat").rowsBetween(Window.unboundedPreceding, -1)
    starts = seated.select(F.col("piece").alias("head"), "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start_at"))
    places = members.join(starts, "head").select("piece", "sequence_id", (F.col("start_at") + F.col("inner")).alias("offset"))
    return pieces.join(places, "piece").select(
        F.col("doc_id").alias(id), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")
