"""Gradients against finite differences, and odd rows."""

import numpy as np

from motorlens.llm.passage_quality import encode_passages, fit, score_quality, train

GOOD = "The old house stood by the river, and its windows looked over quiet fields. "
BAD = "WIN!! CASH!! NOW!! "


def test_gradients_match_differences():
    passages = np.random.default_rng(1).normal(size=(7, 5))
    bags, labels, weight = np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0]), np.array([1.0, 2.0, 1.0])
    model = fit(passages, bags, labels, width=3, steps=2)

    def loss():
        score = model.score(passages, bags)
        return -(weight * np.log(np.where(labels == 1, score, 1 - score))).sum() / weight.sum()

    for name, slope in model.gradients(passages, bags, labels, weight).items():
        flat = model.weights[name].reshape(-1)
        for i in range(0, flat.size, 2):
            kept, ends = flat[i], []
            for step in (1e-6, -1e-6):
                flat[i] = kept + step
                ends.append(loss())
            flat[i] = kept
            assert np.isclose((ends[0] - ends[1]) / 2e-6, slope.reshape(-1)[i], atol=1e-6), name


def test_every_passage_is_encoded():
    assert len(encode_passages("word " * 1050)) == 11
    assert encode_passages(None).shape == encode_passages("  ").shape == (1, encode_passages("a").shape[1])


def test_word_vectors_tell_texts_with_equal_statistics_apart():
    pick = np.random.default_rng(3)
    words = {1: ["river", "house", "field"], 0: ["prize", "bonus", "lucky"]}
    labels = np.arange(80) % 2
    bags = [encode_passages(" ".join(pick.choice(words[label], 150))) for label in labels]
    starts = np.cumsum([0, *map(len, bags[:-1])])
    model = fit(np.concatenate(bags[:60]), starts[:60], labels[:60].astype(float))
    scores = model.score(np.concatenate(bags[60:]), starts[60:] - starts[60])
    assert ((scores > 0.5) == labels[60:]).all()


def test_scores_of_unseen_and_odd_rows(spark):
    rows = [(i, (BAD if i % 3 == 0 else GOOD) * (2 + i % 7), 0.5) for i in range(90)]
    rows += [(200, None, 1.0), (201, "", 1.0), (None, GOOD * 4000, 1.0), (1, rows[1][1], 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    # Document 2 has labels that disagree, 500 has no text.
    labels = spark.createDataFrame(
        [(i, int(i % 3 != 0)) for i in range(60)] + [(2, 0), (None, 1), (3, None), (500, 1)],
        "doc_id long, quality int")
    scored = score_quality(documents, train(documents, labels))
    assert scored.columns == ["doc_id", "score"] and scored.count() == len(rows)
    found = {r.doc_id: r.score for r in scored.collect()}
    assert all((found[i] >= 0.5) == (i % 3 != 0) for i in range(60, 90)) and found[None] > 0.5
    assert all(0 <= score <= 1 for score in found.values())
    none = train(documents, labels.limit(0))
    assert none is None and score_quality(documents, none).agg({"score": "min"}).first()[0] == 1
