"""Plain re-computations on lists of texts that the operators are compared with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return SPACED.findall(text or "")


def quality_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    w = words(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i, t in enumerate(zip(w, w[1:], w[2:])) if windows[t] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in "".join(w)), len(lines) - len(set(lines)),
            len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def contamination(text, items, window=13):
    """n_words, n_hit, item names found."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    w = split.findall((text or "").translate(FOLD))
    hit, names = set(), set()
    for name, item in items:
        v = split.findall((item or "").translate(FOLD))
        n = min(window, len(v))
        windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1 if n else 0):
            if tuple(w[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add(str(name))
    return len(w), len(hit), names


def names_digest(names):
    return hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def base_scores(texts, training):
    """n_tokens, n_known, train_tokens, base_score of each text."""
    tokens = lambda t: words((t or "").translate(FOLD)) + [None]
    counts = Counter(w for t in training for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    return [(len(w), sum(x in counts for x in w), n, sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w))
            for w in map(tokens, texts)]


def class_scores(texts, training, history, classes, fallback, n_classes):
    """Scores under given classes: of each word as the one before, as the one that follows, and of an unseen word."""
    tokens = lambda t: (t or "").translate(FOLD).encode().split() + [b"\n"]
    counts, moves, before = Counter(), Counter(), Counter()
    for w in map(tokens, training):
        counts.update(w)
        for a, b in zip([b"\n", *w], w):
            moves[history(a), classes[b]] += 1
            before[history(a)] += 1
    total, n, size = sum(counts.values()), Counter(), Counter(classes[w] for w in counts)
    for w, k in counts.items():
        n[classes[w]] += k
    out = []
    for w in map(tokens, texts):
        score = 0.0
        for a, b in zip([b"\n", *w], w):
            i, j = history(a), classes[b] if b in classes else fallback(b)
            share = (n[j] + 1) / (total + n_classes)
            score += math.log10((moves[i, j] + share) / (before[i] + 1) * (counts[b] + 0.1) / (n[j] + 0.1 * (size[j] + 1)))
        out.append(score)
    return out


def shingles(text, n=5):
    w = words((text or "").translate(FOLD))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def near_groups(rows, threshold=0.8):
    """The smallest id of each row's group under all links; ``rows`` are (id, text)."""
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                common = len(a & b)
                if common >= threshold * (len(a) + len(b) - common):
                    parent[root(i)] = root(j)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        smallest[root(i)] = min(key, smallest.get(root(i), key))
    return [smallest[root(i)] for i in range(len(rows))]


def deduplicated(rows, min_words):
    """Texts without lines of repeated runs; ``rows`` are (id, text) in order of their ids."""
    lines = [[(k, x.strip(" \t\x0b\x0c\r")) for k, x in enumerate((t or "").split("\n"))] for _, t in rows]
    lines = [[(k, x) for k, x in ls if x] for ls in lines]
    first, cut = {}, [set() for _ in rows]
    stretches = []
    for d, ls in enumerate(lines):
        for i in range(len(ls)):
            total = 0
            for j in range(i, len(ls)):
                total += len(ls[j][1].split())
                if total >= min_words:
                    key = tuple(x for _, x in ls[i:j + 1])
                    stretches.append((key, d, ls[i][0], ls[j][0]))
                    first.setdefault(key, (d, ls[i][0], ls[j][0]))
                    if total - len(ls[i][1].split()) >= min_words and total - len(ls[j][1].split()) >= min_words:
                        break
    for key, d, low, high in stretches:
        e, a, b = first[key]
        if (d, low) != (e, a) and (d != e or low > b):
            cut[d] |= set(range(low, high + 1))
    return [t if not c else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in c) for (_, t), c in zip(rows, cut)]


def crc(text):
    return zlib.crc32(text.encode())
