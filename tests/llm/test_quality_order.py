"""Texts whose words come in no order are told from prose of the same words.  All texts are made up for the tests."""

from __future__ import annotations

import random

from texts import clashing

from ledgerlens.llm.perplexity_rules import _models, judge_quality, keep_good


def ordered(seed, n):
    """``n`` words of which each allows only a few to follow, as in a language."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(n):
        word = random.Random(17 * word + rng.choice((1, 1, 1, 2, 2, 3))).randrange(300)
        words.append("".join(random.Random(word).choices("aeioulnrstm", k=3 + word % 5)))
    return words


def test_shuffled_prose_is_rejected_and_prose_kept(spark):
    prose = {k: ordered(k, 60 + 2 * k) for k in range(300)}
    shuffled = {1000 + k: random.Random(k).sample(prose[k], len(prose[k])) for k in range(200, 230)}
    docs = clashing(spark.createDataFrame(
        [(k, " ".join(w), "en") for k, w in {**prose, **shuffled}.items()], "doc_id long, text string, lang string").repartition(4))
    judged = {r.doc_id: r for r in judge_quality(docs).collect()}
    fit = {k for k, r in judged.items() if not r.base_failed}
    assert {k for k in fit if judged[k].kept} == fit & prose.keys() and len(fit & prose.keys()) > 150 and len(fit & shuffled.keys()) > 20
    assert {r.doc_id for r in keep_good(docs).select("doc_id").collect()} == fit & prose.keys()


def test_frequent_words_do_not_depend_on_how_texts_are_dealt_out(spark):
    filler = [f"w{k}" for k in range(11979)]
    rows = [("en", " ".join(filler[:9991] + ["often"] * 9)), ("en", " ".join(filler[9991:] + ["often"] * 5 + ["seldom"] * 7))]
    for parts in (1, 2):  # of 12,000 words, 14 are more than 1 in 1,000, and 7 are fewer
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "lang string, text string")
        assert set(_models(docs)["en"][1].own) == {b"often"}
