"""Operators on document texts against plain re-computations."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import DOCUMENTS, PASSAGE, SCHEMA, clashing, edited, frame, prose

from ledgerlens.llm.class_lm import exchange_classes, score_texts
from ledgerlens.llm.decontaminate import benchmark_passages
from ledgerlens.llm.frames import mixed
from ledgerlens.llm.license_scan import SENTENCES, find_licenses
from ledgerlens.llm.line_dedup import dedup_lines
from ledgerlens.llm.near_dedup import dart_signatures, drop_near_duplicates, near_duplicates
from ledgerlens.llm.packing import pack_documents, packing_plan
from ledgerlens.llm.perplexity_rules import judge_quality, keep_good
from ledgerlens.llm.separator_scan import count_tokens, scan_token_files
from ledgerlens.llm.sharding import shard_documents

TEXTS = {k: t for k, t, _ in DOCUMENTS}
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rows_by_id(df, id="doc_id"):
    rows = df.collect()
    out = {r[id]: r for r in rows}
    assert len(out) == len(rows)
    return out


def token_ids():
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(TOKENIZER)
    return {k: np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for k, t in TEXTS.items()}


@pytest.mark.parametrize("min_words", [3, 50])
def test_line_dedup_equals_brute_force(spark, min_words):
    rows = sorted((k, t) for k, t in TEXTS.items() if k != 50)
    got = rows_by_id(dedup_lines(frame(spark).filter("doc_id != 50"), min_words))
    assert {k: r.text for k, r in got.items()} == dict(zip((k for k, _ in rows), brute.deduplicated(rows, min_words)))
    if min_words == 50:
        assert [PASSAGE in got[k].text for k in range(30, 34)] == [True, False, False, False]


def test_line_dedup_keeps_columns_rows_and_null_ids(spark):
    extra = [(None, PASSAGE, "en"), (None, PASSAGE, "en"), (None, None, None)]
    docs = clashing(frame(spark, DOCUMENTS + extra))
    out = dedup_lines(docs)
    assert out.columns == [*docs.columns, "lines_cut"] and out.count() == docs.count()
    # a null id comes first, so its copies of the passage stay and all others go
    assert out.filter(F.col("text").contains(PASSAGE)).count() == 2


def test_packing_places_every_token_once(spark):
    ids = token_ids()
    rows = pack_documents(clashing(frame(spark)), TOKENIZER, end=2).collect()
    covered, sequences = Counter(), defaultdict(list)
    for r in rows:
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids == own[r.start:r.start + r.length].tolist()
        assert r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length])
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {k: len(x) for k, x in ids.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096


def test_packing_plan_uses_each_length_as_often_as_given():
    rng = np.random.default_rng(1)
    histogram = dict(Counter(np.minimum(rng.geometric(0.02, 50_000), 256).tolist()))
    plan = packing_plan(histogram, 256)
    used = Counter()
    for lengths, n in plan:
        assert sum(lengths) <= 256
        for length in lengths:
            used[length] += n
    assert used == histogram
    full = sum(k * n for k, n in histogram.items()) / 256
    assert sum(n for _, n in plan) < 1.02 * full + 1


def test_token_counts_and_blocks(spark):
    ids = token_ids()
    counted = count_tokens(frame(spark), TOKENIZER, end=49407)
    got = {r.doc_id: r.n_tokens for r in counted.collect()}
    # a text that spells the end id is longer here, where it is ordinary text
    assert got.pop(42) > len(ids.pop(42)) and got == {k: len(x) for k, x in ids.items()}


def test_separator_scan_stitches_documents_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(2)
    want = []
    for name, ids in {"a": rng.integers(0, 5, 997), "b": np.full(40, 3), "c": np.array([0, 0, 1]), "empty": np.array([])}.items():
        (tmp_path / name).write_bytes(ids.astype("<u2").tobytes())
        start = 0
        for k, end in enumerate([*np.flatnonzero(ids == 0), len(ids) - 1]):
            if end >= start:
                want.append((f"{tmp_path}/{name}", k, start, end + 1 - start, ids[end] == 0))
            start = end + 1
    files = spark.createDataFrame([(f"{tmp_path}/{n}",) for n in ("a", "b", "c", "empty")], "path string")
    for block in (1, 7, 5000):
        assert sorted(map(tuple, scan_token_files(files, end=0, block_tokens=block).collect())) == sorted(want)


def test_licenses_by_line_across_lines_and_by_precedence(spark):
    # made-up documents around public licence sentences
    bsd = [SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    rows = [
        (1, f"Some text.\n{SENTENCES['mit-released']}.\nMore of it."),
        (2, f"{bsd[0]}:\n1. {bsd[1]}.\n2. {bsd[2]}.\n3. {bsd[3]}."),
        (3, f"{bsd[0]}:\n1. {bsd[1]}.\n2. {bsd[2]}."),
        (4, SENTENCES["mpl-2-notice"].replace("subject to", "subject\nto") + "."),
        (5, "Copyright someone\nALL  RIGHTS RESERVED"), (6, "Released under the MIT"), (7, None), (8, ""),
        (9, f"{bsd[2]}. {bsd[1]}. {bsd[0]}."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in find_licenses(docs.unionByName(docs.limit(1))).collect())
    assert got == [(1, "MIT"), (2, "BSD-3-Clause"), (3, "BSD-2-Clause"), (4, "MPL-2.0"), (5, "Proprietary")]


def test_a_licence_stated_by_line_and_again_over_lines_counts_twice(spark):
    # a made-up document around a public licence sentence
    plain = SENTENCES["mit-released"]
    text = f"{plain}.\nSome text.\n\nMore of it.\n{plain.replace('the MIT', 'the\nMIT')}.\nThe end"
    rows = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted((r.license, r.wrapped) for r in rows) == [("MIT", False), ("MIT", True)]


def test_class_model_scores(spark):
    docs = clashing(frame(spark))
    held = [k for k in TEXTS if k % 3 == 0]
    got = rows_by_id(score_texts(docs, docs.filter("doc_id % 3 != 0"), own_units=40, tail_units=20, classes=8, frequent=100))
    want = brute.base_scores(TEXTS.values(), [t for k, t in TEXTS.items() if k % 3])
    for key, (tokens, known, trained, score) in zip(TEXTS, want):
        r = got[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, trained)
        assert r.base_score == pytest.approx(score) and r.score < 0
    assert len(held) > 5


def test_class_model_learns_order():
    """Two kinds of units that take turns end up in two classes."""
    rng = np.random.default_rng(3)
    pairs = np.zeros((40, 40), np.int64)
    even, odd = np.arange(0, 40, 2), np.arange(1, 40, 2)
    for _ in range(20_000):
        a, b = rng.choice(even), rng.choice(odd)
        pairs[a, b] += 1
        pairs[b, rng.choice(even)] += 1
    member = exchange_classes(pairs, 2)
    assert len(set(member[even])) == len(set(member[odd])) == 1 and member[0] != member[1]


def test_quality_counts_and_bands(spark):
    # made-up junk: every word with symbols behind it
    junk = [(100 + k, " ".join(f"{w}$$$" for w in prose(k, 200).split()), "en") for k in range(3)]
    clean = [(200 + k, prose(300 + k, 150), "en") for k in range(40)]
    docs = clashing(frame(spark, DOCUMENTS + junk + clean))
    got = rows_by_id(judge_quality(docs))
    for key, text, _ in DOCUMENTS + junk + clean:
        assert tuple(got[key])[1:7] == brute.quality_counts(text), key
    assert not any(got[k].kept for k, *_ in junk) and all(got[k].kept for k, *_ in clean)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, r in got.items() if r.kept)


@pytest.mark.parametrize("case", ["junk", "copies"])
def test_quality_bands_bear_a_hot_source(spark, case):
    clean = [(k, prose(300 + k, 60 + 10 * k), "en") for k in range(40)]
    # made-up junk in a third of the rows: every word with symbols behind it
    junk = [(100 + k, " ".join(f"{w}$$$" for w in prose(k, 200).split()), "en") for k in range(22)]
    copies = [(200 + k, clean[20][1], "en") for k in range(60)]
    got = rows_by_id(judge_quality(frame(spark, clean + (junk if case == "junk" else copies + junk[:1]))))
    assert {k for k, r in got.items() if not r.kept and not r.base_failed} == {k for k in got if 100 <= k < 200}
    assert all(got[k].kept for k, *_ in clean if not got[k].base_failed)


@pytest.mark.parametrize("others", [True, False])
def test_quality_judges_a_language_whose_texts_all_hold_symbols(spark, others):
    # made-up code, and made-up junk of random marks
    code = [(k, " ".join(f"*{w};" for w in prose(k, 150).split()), "code") for k in range(30)]
    rng = np.random.default_rng(5)
    junk = [(100 + k, " ".join("".join(map(chr, rng.integers(33, 127, 8))) for _ in range(100)), "code") for k in range(5)]
    clean = [(200 + k, prose(300 + k, 150), "en") for k in range(10 * others)]
    got = rows_by_id(judge_quality(frame(spark, code + junk + clean)))
    assert {k for k, r in got.items() if not r.kept} == {k for k, *_ in junk}


def test_benchmark_passages_equal_brute_force(spark):
    items = [(1, " ".join(prose(3, 100).split()[20:60])), (2, PASSAGE[:200].upper()), (3, "Ein-Wort"), (4, None), (5, "?!"),
             (6, "again and again same"), (7, "x x x x x x x x x x x x x x"), (8, "same"), (10, PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**9, 300):
        found = benchmark_passages(clashing(frame(spark)), benchmark, block_chars=block)
        got = {r.row.doc_id: r for r in found.collect()}
        for key, text in TEXTS.items():
            n, hit, names = brute.contamination(text, items)
            r = got[key]
            assert (r.n_words, r.n_hit, set(r["items"])) == (n, hit, names)
            assert r.contaminated == (hit > 0 and 20 * hit >= n)
            if hit and block > 300:
                assert len(brute.words(r.cleaned)) <= len(brute.words(text))
            if not hit:
                assert r.cleaned == text


def test_near_duplicates_equal_brute_force(spark):
    base = prose(400, 120)
    rows = [(k, t) for k, t in TEXTS.items() if k != 50]
    rows += [(500 + k, edited(base, k, k % 5)) for k in range(60)] + [(600 + k, base.upper()) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = rows_by_id(near_duplicates(docs))
    assert {k: r.group_id for k, r in got.items()} == dict(zip((k for k, _ in rows), brute.near_groups(rows)))
    assert all(r.kept == (k == r.group_id) for k, r in got.items())


def test_dropping_near_duplicates_keeps_one_row_of_repeats(spark):
    docs = clashing(frame(spark, DOCUMENTS[3:9] + DOCUMENTS[3:9] + [(None, prose(1, 90), "en")] * 2))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 5, 6, 7, 8, None]


def test_dart_signatures_agree_as_often_as_weighted_sets_are_similar():
    elements = mixed(np.arange(1, 301, dtype=np.uint64))
    rng = np.random.default_rng(4)
    a, b = rng.uniform(0.1, 9, 300), rng.uniform(0.1, 9, 300)
    a[:50] = b[50:100] = 1e-12
    both = dart_signatures(np.tile(elements, 2), np.repeat([0, 1], 300), 2, 4000, np.concatenate((a, b)))
    assert np.mean(both[0] == both[1]) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_shards(spark):
    rows = [(k, "é" * (k % 5)) for k in range(3000)] + [(None, None)] * 500
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    got = shard_documents(docs, 10).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 10)
        assert r.size == 16 + len((dict(rows)[r.key] or "").encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(10))
    spread = Counter(r.shard for r in got if r.key is not None)
    assert min(spread.values()) > 220 and 150 < sum(r.grown_shard == 10 for r in got if r.key is not None) < 400
    grown = {r.key: r.shard for r in shard_documents(docs, 11).collect()}
    assert all(grown[r.key] == r.grown_shard for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for out in (
        dedup_lines(docs), pack_documents(docs, TOKENIZER, 2), find_licenses(docs), score_texts(docs, docs), judge_quality(docs),
        keep_good(docs), count_tokens(docs, TOKENIZER, 2), shard_documents(docs, 4), benchmark_passages(docs, benchmark),
        near_duplicates(docs), drop_near_duplicates(docs),
    ):
        assert out.count() == 0
    assert benchmark_passages(frame(spark), benchmark).filter("n_hit > 0").count() == 0
