"""Group documents whose texts are nearly the same.

Texts are compared by their sets of five-word shingles; two are near copies if
their Jaccard similarity reaches a threshold.  Signatures come from
DartMinHash: hashed darts land on the weighted elements of a set at random
times and in random slots, and each slot keeps its earliest dart.  Throwing
stops once all slots are filled, so the work is in proportion to the elements
plus the slots, not to their product.  Sets agree in a slot with a probability
equal to their similarity.

Equal texts are first reduced to one.  Signatures are cut into bands, and texts
that agree in a band share a bucket.  Their shingles are then compared exactly,
without making a row for each pair: see ``linked_groups``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import chunks, mixed, offsets, stored
from ledgerlens.operators.graph import connected_components

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit hashes."""
    return ((hashes >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def dart_signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``sets`` weighted sets, one row of ``slots`` times each.

    ``elements`` are 64-bit hashes, ``owner`` the set of each, ``weights``
    positive numbers (1 if left out).  The weight axis of an element is cut
    into regions 0-1, 1-2, 2-4, 4-8 and so on.  Darts hit a region at a rate
    equal to its width, at times and heights that depend on element and region
    alone; those above the element's weight miss.  A time stands for its dart:
    two sets agree in a slot if the same dart came first in both.  A set
    without elements has infinite times.
    """
    weights = np.ones(len(elements)) if weights is None else weights
    regions = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    index = np.repeat(np.arange(len(elements)), regions)
    region = np.arange(len(index)) - np.repeat(np.cumsum(regions) - regions, regions)
    floor = np.where(region > 0, 2.0 ** (region - 1), 0.0)
    width = np.maximum(floor, 1.0)
    totals = np.bincount(owner, weights, sets)
    best = np.full(sets * slots, np.inf)
    until = slots * (np.log(slots) + 3) / np.maximum(totals, 1e-300)
    open_ = totals > 0
    with np.errstate(over="ignore"):
        seeds = mixed(elements[index] + region.astype(np.uint64) * _GOLDEN)
        while open_.any():
            live = np.flatnonzero(open_[owner[index]])
            state, time = seeds[live], np.zeros(len(live))
            while len(live):
                state = mixed(state + _GOLDEN)
                time = time - np.log(_uniform(state)) / width[live]
                soon = time <= until[owner[index[live]]]
                live, state, time = live[soon], state[soon], time[soon]
                where = mixed(state ^ _GOLDEN)
                slot = owner[index[live]] * slots + (where % np.uint64(slots)).astype(np.int64)
                hit = floor[live] + width[live] * _uniform(mixed(where)) <= weights[index[live]]
                np.minimum.at(best, slot[hit], time[hit])
            open_ &= np.isinf(best.reshape(sets, slots)).any(1)
            until = np.where(open_, until * 2, until)
    return best.reshape(sets, slots)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list[bytes | None], words: int, hashes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 32-bit hashes in order, and where each text's begin.

    Words stand between ASCII white space; A-Z counts as a-z.  A text with
    fewer words than a shingle is one shingle.
    """
    split = [(t or b"").lower().split() for t in texts]
    split = [w + [b""] * (words - len(w)) if w else w for w in split]
    starts = offsets(map(len, split))
    flat = np.fromiter((hashes[w] for t in split for w in t), np.uint64, starts[-1])
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    size = max(0, len(flat) - words + 1)
    rolled = np.zeros(size, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(words):
            rolled = mixed(rolled + flat[k:k + size] + _GOLDEN)
    whole = owner[:size] == owner[words - 1:]
    sets = np.unique(owner[:size][whole] << np.uint64(32) | rolled[whole] >> np.uint64(32))
    return sets.astype(np.uint32), np.searchsorted(sets >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))


def signatures(docs: DataFrame, id: str, text: str, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """``node, id, same, shingles, bands`` for each row of ``docs``.

    ``node`` tells rows apart, ``same`` is equal for texts with equal words and
    null for texts without a word.
    """
    kind = dict(docs.dtypes)[id]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashes = TaskContext.get().partitionId() << 33, _WordHashes()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            # signing takes some thirty times the size of the texts that are signed together
            for low, high in chunks(texts, 1 << 20):
                if len(hashes) > 200_000:
                    hashes.clear()
                own = texts[low:high]
                shingles, starts = shingle_sets(own, shingle_words, hashes)
                owner = np.repeat(np.arange(len(own)), np.diff(starts))
                times = dart_signatures(mixed(shingles.astype(np.uint64) + _GOLDEN), owner, len(own), bands * rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(own), bands))
                with np.errstate(over="ignore"):
                    for k in range(rows):
                        keys = mixed(keys * _GOLDEN + times.view(np.uint64).reshape(len(own), bands, rows)[:, :, k])
                same = [xxhash.xxh3_128_digest(b" ".join(t.lower().split())) if n else None
                        for t, n in zip(own, np.diff(starts))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(node, node + len(own))), ids.slice(low, high - low), pa.array(same, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(shingles.view(np.int32))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * bands, pa.int32()),
                                             pa.array(keys.reshape(-1).view(np.int64)))],
                    ["node", "id", "same", "shingles", "bands"])
                node += len(own)

    schema = f"node long, id {kind}, same binary, shingles array<int>, bands array<long>"
    return docs.select(F.col(id), F.col(text).cast("binary")).mapInArrow(sign, schema)


def links_within(starts: np.ndarray, shingles: np.ndarray, threshold: float, first: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets among the given ones, at most one less than there are sets.

    Each of the first ``first`` sets is compared with all at once by counting
    in which sets its shingles occur.  It ends when all sets are connected.
    """
    sizes = np.diff(starts)
    count = len(sizes)
    _, kind = np.unique(shingles, return_inverse=True)
    holder = np.repeat(np.arange(count), sizes)[np.argsort(kind, kind="stable")]
    behind = np.cumsum(np.bincount(kind))
    group, links = np.arange(count), []
    for one in range(first):
        own = kind[starts[one]:starts[one + 1]]
        low = np.where(own > 0, behind[own - 1], 0)
        spread = behind[own] - low
        places = np.arange(spread.sum()) + np.repeat(low - np.cumsum(spread) + spread, spread)
        common = np.bincount(holder[places], minlength=count)
        near = common >= threshold * (sizes[one] + sizes - common) - 1e-9
        for other in np.unique(group[near & (group != group[one])]):
            links.append((one, int(np.flatnonzero(near & (group == other))[0])))
            group[group == other] = group[one]
        if len(links) == count - 1:
            break
    return links


def linked_groups(members: DataFrame, sets: DataFrame, threshold: float, block_shingles: int = 4_000_000) -> DataFrame:
    """``node, group``: connected groups under all links between texts that share a bucket.

    ``members`` has ``bucket, node`` and ``sets`` has ``node, shingles``.
    Buckets with a text in common make a cluster, so all links lie within
    clusters.  A cluster is compared in one task, which returns no more links
    than it has texts, instead of a row for each pair.  A cluster of more than
    ``block_shingles`` shingles is cut into blocks, and each two blocks are a
    task, so every pair is compared however large the cluster is.
    """
    spark = members.sparkSession
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"))
    spokes = members.join(hubs, "bucket").select("node", "hub").distinct()
    clusters = connected_components(spark, spokes, "node", "hub", "cluster")
    sized = stored(sets.join(clusters, "node"), "clusters")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / block_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (
        sized.join(blocks, "cluster").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                (F.col("block") > F.col("other")).alias("second"), "node", "shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("second", "ascending"), ("node", "ascending")]).combine_chunks()
        nodes, lists = table["node"].to_numpy(), table["shingles"].combine_chunks()
        starts = offsets(lists.value_lengths().to_pylist())
        first = len(nodes) - int(np.sum(table["second"].to_numpy()))
        links = links_within(starts, lists.flatten().to_numpy(), threshold, first)
        one, other = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"node": nodes[one], "hub": nodes[other]})

    links = stored(paired.groupBy("cluster", "low", "high").applyInArrow(compare, "node long, hub long"), "links")
    edges = links.unionByName(links.select(F.col("hub").alias("node"), "hub"))
    return connected_components(spark, edges, "node", "hub", "group")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, bands: int = 25, rows: int = 5,
                    id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``group_id`` and ``kept``.

    Documents are in one group if links between near copies connect them.
    ``group_id`` is the smallest id of the group, and the document with that id
    is the one ``kept``; of rows that repeat it, one is.  Texts without a word
    aren't compared: each is kept in a group of its own.  A null id is larger
    than all others.  With 25 bands of 5 slots, two texts that are just similar
    enough share a band with a probability of 0.99995.
    """
    signed = stored(signatures(docs, id, text, shingle_words, bands, rows), "signatures")
    texts = signed.filter(F.col("same").isNotNull())
    known_first = F.struct(F.col("id").isNull().alias("unknown"), "id", "node")
    leaders = stored(
        texts.groupBy("same").agg(F.min(known_first).alias("first")).select("same", F.col("first.node").alias("leader")), "leaders")
    leading = leaders.select(F.col("leader").alias("node"))
    banded = texts.select("node", "bands").join(leading, "node", "left_semi").select("node", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = stored(banded.join(crowded, "bucket", "left_semi"), "candidates")
    sets = texts.select("node", "shingles").join(members.select("node").distinct(), "node", "left_semi")
    groups = linked_groups(members, sets, threshold)
    placed = (
        signed.select("node", "id", "same").join(leaders, "same", "left")
        .join(groups.withColumnRenamed("node", "leader"), "leader", "left")
        .select("node", "id", F.coalesce("group", "leader", "node").alias("group"))
    )
    firsts = placed.groupBy("group").agg(F.min(known_first).alias("first"))
    return placed.join(firsts, "group").select(
        F.col("id").alias(id), F.col("first.id").alias("group_id"), (F.col("node") == F.col("first.node")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one of each group; ``options`` are passed on.

    Rows that agree in id and text are one document, and one of them stays.
    """
    key = F.struct(F.col(id).isNull().alias("unknown"), F.col(id).alias("id"), F.xxhash64(text).alias("body"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    kept = near_duplicates(keyed.select("key", F.col("row")[text].alias("text")), id="key", text="text", **options).filter("kept")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.join(kept.select("key"), "key", "left_semi").withColumn("copy", copy).filter("copy = 1").select("row.*")
