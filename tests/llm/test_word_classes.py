"""Word classes: every frequent enough word has its own, and scores equal a plain computation."""

import random
import zlib
from collections import Counter

import pytest

from ledgerlens.llm.class_lm import END, learn_classes, numbered_texts, scored_by, vocabulary, word_marks
from tests.llm import brute
from tests.llm.texts import DOCUMENTS, frame

TEXTS = {k: t for k, t, _ in DOCUMENTS}


@pytest.mark.parametrize("frequent", [30, 10_000])
def test_scores_equal_a_plain_model_with_the_same_classes(spark, frequent):
    """With 30 carried words most classes come from the distributed table, with 10,000 none."""
    docs = frame(spark).selectExpr("doc_id AS id", "text")
    trained = [t for k, t in TEXTS.items() if k % 3]
    model = learn_classes(docs.filter("id % 3 != 0"), classes=6, own_units=12, tail_units=20, frequent=frequent, least=3)
    counts = Counter(w for t in trained for w in (t or "").translate(brute.FOLD).encode().split())
    others = {bytes(r["word"]): r["class"] for r in model.others.collect()}
    carried = dict(zip(model.words, range(len(model.words))))
    assert set(others) == {w for w, n in counts.items() if n >= 3 and w not in carried}
    assert bool(others) == (frequent == 30)

    def ending(word):
        return zlib.crc32(word[-3:]) % 20

    def history(word):
        return model.before.words[carried[word]] if word in carried else model.before.endings[ending(word)]

    classes = {w: others[w] if w in others else model.classes.words[carried[w]] if w in carried
               else model.classes.endings[ending(w)] for w in [*counts, b"\n"]}
    want = brute.class_scores(TEXTS.values(), trained, history, classes, lambda w: model.classes.endings[ending(w)], 6)
    got = {r.id: r.score for r in scored_by(model, docs).collect()}
    assert [got[k] for k in TEXTS] == pytest.approx(want)


def test_words_beyond_the_first_exchange_find_their_kind(spark):
    """Made-up sentences in which two kinds of words take turns; all but a few are placed by the parallel sweeps."""
    rng = random.Random(4)
    kinds = [[f"{kind}{k}x{rng.randrange(10**6)}" for k in range(150)] for kind in "ab"]
    rows = [(k, " ".join(rng.choice(kinds[i % 2]) for i in range(100))) for k in range(300)]
    model = learn_classes(spark.createDataFrame(rows, "id long, text string"), classes=3, own_units=40, tail_units=8)
    kinds_in = Counter((int(c), w[:1]) for w, c in zip(model.words[1:], model.classes.words[1:]))
    assert sum(kinds_in.values()) == 300
    assert sum(min(kinds_in[c, b"a"], kinds_in[c, b"b"]) for c in range(3)) <= 3


def test_rare_words_are_not_listed_by_name(spark):
    """Only words that may get a class of their own are told apart in later passes; the rest go by their ending."""
    rows = [(k, f"often Often other{k % 2} once{k}") for k in range(6)]
    docs = spark.createDataFrame(rows, "id long, text string")
    marks = word_marks(vocabulary(docs).filter("n >= 3"))
    texts = numbered_texts(docs, [END], 20, marks)
    listed = Counter(bytes(w) for r in texts.collect() for w in r["others"])
    assert listed == {b"often": 12, b"other0": 3, b"other1": 3}
