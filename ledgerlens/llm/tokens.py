"""Token ids of many texts with a word-level cache in front of the tokenizer."""

from __future__ import annotations

import os
import re
import sys
import types
from array import array
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.frames import offsets

#: Small letters of western European languages beside a-z.
_ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: A word of small letters, and the marks behind it; such a tokenizer splits the two apart.
_LETTERS = re.compile(rb"((?:[a-z]|%s)+)([!-/:-@\[-`{-~]*)" % "|".join(_ACCENTED).encode())


class _Places(dict):
    """The place of each word; a new word gets the next one and is noted in ``fresh``."""

    def __init__(self):
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.fresh.append(word)
        place = self[word] = len(self)
        return place


class WordTokenizer:
    """Encodes with a tokenizer that drops white space, lower-cases and never joins text across it.

    ``word_bpe_49k.json`` is one.  The ids of a text are then those of its
    words in turn, so each distinct word is encoded once and looked up from
    then on.  Words of small letters go straight to the tokenizer's model, since
    nothing in them is left to normalise or split.  The cache is emptied when
    it holds ``most`` words.  With ``plain``, text that spells a special token
    is encoded as ordinary text.
    """

    def __init__(self, path: str, plain: bool = False, most: int = 300_000):
        self.encoder = Tokenizer.from_file(path)
        self.encoder.encode_special_tokens = plain
        self.model = self.encoder.model
        self.spelling = {ord(c): self.encoder.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _ACCENTED}
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.places = _Places()
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        parts = [m.groups() if (m := _LETTERS.fullmatch(w)) else (b"", w) for w in words]
        # ids are kept as bytes: hundreds of thousands of lists would keep the garbage collector busy
        learnt, ids = len(self.starts) - 1, {b"": b""}
        for word, _ in parts:
            if word not in ids:
                place = self.places.get(word, learnt)
                if place < learnt:
                    ids[word] = self.ids[self.starts[place]:self.starts[place + 1]].tobytes()
                else:
                    spelt = word.decode() if word.isascii() else word.decode().translate(self.spelling)
                    ids[word] = array("I", [t.id for t in self.model.tokenize(spelt)]).tobytes()
        others = list({rest for _, rest in parts} - ids.keys())
        encoded = self.encoder.encode_batch_fast([o.decode(errors="replace") for o in others], add_special_tokens=False)
        ids.update((o, array("I", e.ids).tobytes()) for o, e in zip(others, encoded))
        found = [ids[word] + ids[rest] for word, rest in parts]
        self.starts = np.concatenate((self.starts, self.starts[-1] + offsets(map(len, found))[1:] // 4))
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(found), np.uint32)))

    def encode(self, texts: list[bytes | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, ``end`` behind each text, and where each text starts in it."""
        if len(self.places) > self.most:
            self.clear()
        # capitals would only fill the cache; texts that may spell a special token keep theirs
        split = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        counts = offsets(map(len, split))
        words = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, counts[-1])
        if self.places.fresh:
            self._learn(self.places.fresh)
            self.places.fresh = []
        lengths = self.starts[words + 1] - self.starts[words]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        starts = ends[counts] + np.arange(len(texts) + 1)
        ids = np.full(starts[-1], end, np.uint32)
        places = np.arange(ends[-1]) + np.repeat(self.starts[words] - ends[:-1], lengths)
        free = np.ones(len(ids), bool)
        free[starts[1:] - 1] = False
        ids[free] = self.ids[places]
        return ids, starts


def shared_tokenizer(path: str, plain: bool = False) -> WordTokenizer:
    """The tokenizer of this Python worker; its cache serves all tasks that the worker runs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    kept = sys.modules.setdefault("_word_tokenizers", types.ModuleType("_word_tokenizers"))
    name = f"{path} {plain}"
    if name not in vars(kept):
        setattr(kept, name, WordTokenizer(path, plain))
    return getattr(kept, name)
