"""Segmentation sums against enumeration, and prediction of unseen texts."""

import itertools
import random

import numpy as np

from motorlens.llm.language_id import (
    PER_CHARACTER, Lattice, LanguageModel, predict_language, train, vocabulary,
)


def _enumerated(word, pieces, probabilities, other):
    total = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        product = 1.0
        for a, b in itertools.pairwise(edges):
            part = word[a:b]
            known = probabilities[pieces.index(part)] if part in pieces else 0.0
            product *= known if known or b - a > 1 else other
        total += product
    return total


def test_forward_sums_all_segmentations():
    pieces = ["a", "ab", "b", "ba", "▁", "▁a", "abab"]
    table = np.array([[0.2], [0.1], [0.1], [0.2], [0.1], [0.15], [0.05], [0.1], [0.0]])
    lattice = Lattice(pieces)
    for word in ["▁abab", "▁abxba", "bbaba"]:
        total = lattice.forward(lattice.edges([word]), table)[0, -1, 0] / PER_CHARACTER ** len(word)
        assert np.isclose(total, _enumerated(word, pieces, table[:, 0], 0.1))
    # Every piece of a word is expected as often as it takes to cover its letters.
    uses = lattice.expected(lattice.edges(["▁abab"]), table, np.array([[3.0]]))[:7, 0]
    assert np.isclose(sum(n * len(p) for n, p in zip(uses, pieces)), 3 * 5)


def test_unseen_texts_and_odd_rows(spark):
    pick = random.Random(3)
    words = {"en": "the of and with that this from have which their would there".split(),
             "de": "der die und nicht auch eine werden durch zwischen über wird sich".split()}
    rows = [(i, " ".join(pick.choices(words[lang], k=12)), lang, 0.5)
            for i, lang in enumerate(["en", "de"] * 30)]
    schema = "doc_id long, text string, lang string, score double"
    model = train(spark.createDataFrame(rows[:40], schema), vocabulary())
    odd = [(None, None, None, None), (90, "", "en", 0.1), (91, "12 !?", None, 0.1), (92, "日本語" * 9000, None, 0.1)]
    got = predict_language(spark.createDataFrame(rows[40:] + odd, schema), model)
    assert got.columns == ["doc_id", "lang_pred", "score"]
    found = {r.doc_id: r for r in got.collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.9 for i, _, lang, _ in rows[40:])
    assert [found[i].lang_pred for i in (None, 90, 91)] == ["und"] * 3
    assert found[92].lang_pred in words and 0 <= found[92].score <= 1


def test_without_labelled_texts_everything_is_undetermined(spark):
    none = spark.createDataFrame([(1, "words here", None)], "doc_id long, text string, lang string")
    assert predict_language(none, train(none, vocabulary())).first().lang_pred == "und"
    assert predict_language(none.limit(0), LanguageModel([], [], np.zeros((2, 0)))).count() == 0
