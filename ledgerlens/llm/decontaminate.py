"""Find and remove benchmark passages in training documents.

The words of all benchmark items go into one generalised suffix automaton.  A
document's words are streamed through it, which gives at every word the length
of the longest stretch of words that ends there and occurs in some item.  Where
this reaches the window, the document holds a benchmark passage.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import chunks, offsets, stored

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of words as they are, A-Z in lower case, all others as spaces.
_FOLDED = bytes(b if _WORD.fullmatch(bytes([b])) else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLDED).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    Finds every stretch of ``window`` words that occurs in an item; an item
    with fewer words is found where it occurs whole.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = [(name, [self.words.setdefault(w, len(self.words)) for w in words]) for name, words in items if words]
        for _, words in numbered:
            self._add(words)
        #: The state that holds a state's ending of ``window`` words, and the nearest state that is a whole short item.
        self.ending = list(range(len(self.link)))
        self.short = [-1] * len(self.link)
        self.names: dict[int, set[str | None]] = {}
        self.whole: dict[int, dict[int, set[str | None]]] = {}
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in by_length:
            if self.length[self.link[state]] >= window:
                self.ending[state] = self.ending[self.link[state]]
        for name, words in numbered:
            state = 0
            for k, word in enumerate(words, 1):
                state = self.next[state][word]
                if k >= window:
                    self.names.setdefault(self.ending[state], set()).add(name)
            if len(words) < window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(name)
        for state in by_length:
            self.short[state] = state if state in self.whole else self.short[self.link[state]]
        self.shortest = min([window, *(n for lengths in self.whole.values() for n in lengths)])

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _exact(self, state: int, word: int) -> int:
        """The state behind ``state`` and ``word``, split off from longer stretches that end alike."""
        reached = self.next[state][word]
        if self.length[reached] == self.length[state] + 1:
            return reached
        part = self._state(self.length[state] + 1, self.link[reached], dict(self.next[reached]))
        self.link[reached] = part
        while state >= 0 and self.next[state].get(word) == reached:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._exact(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._exact(state, word)
            last = new

    def packed(self) -> dict[str, object]:
        """The automaton for tasks: all moves in two flat arrays, in order of state and word, instead of a table for each state."""
        moves = np.fromiter((k for state, table in enumerate(self.next) for word, to in table.items() for k in (state << 32 | word, to)), np.int64)
        keys, targets = moves.reshape(-1, 2).T
        order = np.argsort(keys)
        flat = {"keys": keys[order], "targets": targets[order], "link": self.link, "length": self.length, "ending": self.ending, "short": self.short}
        return {name: array("q", np.asarray(values, np.int64).tobytes()) for name, values in flat.items()} | {
            "words": self.words, "names": self.names, "whole": self.whole, "window": self.window, "shortest": self.shortest}


def passages(items: dict[str, object], words: list[int]) -> tuple[list[tuple[int, int]], set[str | None]]:
    """Places ``(first, behind last)`` of all passages of a packed automaton among ``words``, and the items that hold them."""
    keys, targets, link, length = items["keys"], items["targets"], items["link"], items["length"]
    state = matched = 0
    places, found = [], set()
    for end, word in enumerate(words, 1):
        while True:
            at = bisect_left(keys, state << 32 | word)
            moves = at < len(keys) and keys[at] == state << 32 | word
            if moves or not state:
                break
            state = link[state]
            matched = length[state]
        if not moves:
            continue
        state = targets[at]
        matched += 1
        if matched >= items["window"]:
            places.append((end - items["window"], end))
            found |= items["names"][items["ending"][state]]
        short = items["short"][state]
        while short > 0:
            for size, names in items["whole"][short].items():
                if size <= matched:
                    places.append((end - size, end))
                    found |= names
            short = items["short"][link[short]]
    return places, found


def _merged(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for low, high in sorted(places):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def _without(text: bytes, places: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``places``."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for low, high in places:
        kept.append(text[at:words[low][0]])
        at = words[high - 1][1]
    return b"".join((*kept, text[at:]))


def _scan(rows: DataFrame, items: list[tuple[str | None, list[bytes]]], window: int) -> DataFrame:
    """Adds the passages of ``items`` to ``places`` and ``items`` of ``rows``."""
    automaton = rows.sparkSession.sparkContext.broadcast(ItemAutomaton(items, window).packed())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = automaton.value
        known_words = items["words"]
        for batch in batches:
            texts = batch.column("text").to_pylist()
            places, names = (batch.column(k).to_pylist() for k in ("places", "items"))
            counts = []
            for low, high in chunks(texts):
                split = [words_of(t) for t in texts[low:high]]
                starts = offsets(map(len, split))
                counts.append(np.diff(starts))
                flat = np.fromiter((known_words.get(w, -1) for words in split for w in words), np.int64, starts[-1])
                # only runs of benchmark words that are long enough are walked; they end with their document
                known = np.zeros(len(flat) + len(split) + 1, np.int8)
                place = np.arange(len(flat)) + np.repeat(np.arange(len(split)), np.diff(starts)) + 1
                known[place] = flat >= 0
                steps = np.diff(known)
                begins, ends = np.flatnonzero(steps == 1) + 1, np.flatnonzero(np.append(steps, -known[-1]) == -1) + 1
                long = ends - begins >= items["shortest"]
                for begin, size in zip(np.searchsorted(place, begins[long]), (ends - begins)[long]):
                    owner = int(np.searchsorted(starts, begin, "right")) - 1
                    found, held = passages(items, flat[begin:begin + size].tolist())
                    if found:
                        shift = int(begin - starts[owner])
                        places[low + owner] = [
                            {"low": a, "high": b} for a, b in _merged(
                                [(a + shift, b + shift) for a, b in found]
                                + [(p["low"], p["high"]) for p in places[low + owner]])]
                        names[low + owner] = sorted({*names[low + owner], *(n for n in held if n is not None)})
            cleaned = [_without(t, [(p["low"], p["high"]) for p in ps]) if ps else t for t, ps in zip(texts, places)]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("text"), pa.array(places, batch.column("places").type),
                pa.array(names, pa.list_(pa.string())), pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                pa.array(cleaned, pa.binary())], ["row", "text", "places", "items", "n_words", "cleaned"])

    schema = T.StructType([*rows.select("row", "text", "places", "items").schema.fields,
                           T.StructField("n_words", T.LongType()), T.StructField("cleaned", T.BinaryType())])
    return rows.select("row", "text", "places", "items").mapInArrow(scan, schema)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, most_percent: int = 5,
                       block_chars: int = 2_000_000, id: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` as ``row``, with the benchmark passages each text holds.

    ``n_words`` counts the text's words, ``n_hit`` those inside a passage,
    ``items`` names the items found, ``cleaned`` is the text without its
    passages.  ``contaminated``: passages make up ``most_percent`` of the words
    or more.  A passage is ``window`` words in a row from one item, or a whole
    shorter item.  Items without words are never found; items without an id
    are found but not named.  A null text has no words and stays null.

    The automaton is sent to all tasks, so a benchmark of more than
    ``block_chars`` characters is cut into blocks, and the documents are read
    once for each.  Two million characters take 400 MB while Spark's driver
    builds the automaton, and a tenth of that in a task.
    """
    items = benchmark.select(F.col(id).cast("string").alias("id"), F.col(text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    rows = docs.select(
        F.struct("*").alias("row"), F.col(text).cast("binary").alias("text"),
        F.array().cast("array<struct<low:bigint,high:bigint>>").alias("places"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = stored(rows, "scanned") if block else rows
        chosen = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        rows = _scan(rows, [(r.id, words_of(r.text)) for r in chosen], window)
    hit = F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["high"] - p["low"])
    return rows.select("row", "n_words", hit.alias("n_hit"), "items", F.col("cleaned").cast("string").alias("cleaned")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= most_percent * F.col("n_words")))
