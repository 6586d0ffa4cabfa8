"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  A passage is encoded by the mean of its
words' learned vectors, words being told apart by a hash, together with
some text statistics.  Gated attention weighs the passages, and the
weighted mean is scored.  All of it is learned from document labels alone.
One bad passage in a long clean text therefore counts for what it is worth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.llm.batches import with_computed

PASSAGE_WORDS = 100


def _character_classes() -> np.ndarray:
    """Byte -> class: 0 letter, 1 capital, 2 digit, 3 ordinary punctuation, 4 other symbol, 5 space."""
    table = np.full(256, 4, np.uint8)
    table[128:] = 0
    for first, last, kind in ((97, 122, 0), (65, 90, 1), (48, 57, 2), (9, 13, 5), (32, 32, 5)):
        table[first:last + 1] = kind
    table[list(b".,;:'\"()-")] = 3
    return table


CLASSES = _character_classes()
STATISTICS = 12
# Words whose hashes agree modulo this number share a learned vector.
WORD_VECTORS = 256
FEATURES = STATISTICS + WORD_VECTORS


def encode_passages(text: str | None) -> np.ndarray:
    """[passage, feature] of every passage of PASSAGE_WORDS words.

    First its statistics, then the share of its words that use each word vector.
    A missing or blank text is one passage of zeros.
    """
    words = (text or "").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    rows = []
    vectors = np.array([crc32(word.lower().encode("utf-8", "replace")) for word in words]) % WORD_VECTORS
    for at in range(0, len(words), PASSAGE_WORDS):
        part = words[at:at + PASSAGE_WORDS]
        joined = " ".join(part)
        raw = np.frombuffer(joined.encode("utf-8", "replace"), np.uint8)
        letter, capital, digit, mark, symbol, _ = np.bincount(CLASSES[raw], minlength=6) / len(raw)
        n = len(part)
        different = len(set(part))
        pairs = len(set(zip(part, part[1:])))
        repeated = sum(map(str.__eq__, part, part[1:]))
        rows.append((
            letter, 4 * capital, 4 * digit, 4 * mark, 4 * symbol,
            different / n, 1 - pairs / max(n - 1, 1) if n > 1 else 0.0, repeated / n,
            len(joined) / n / 10, joined.count("!") / n, joined.count("|") / n,
            np.log1p(n) / 5,
            *(np.bincount(vectors[at:at + n], minlength=WORD_VECTORS) / n),
        ))
    return np.array(rows, np.float32)


@dataclass
class GatedAttention:
    """Gated attention pooling with a logistic output."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def _pool(self, passages: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        """``bags`` holds the first passage of every document."""
        w = self.weights
        # Weights are scaled instead of the passages, which would have to be copied.
        scaled = w["encode"] / self.spread[:, None]
        hidden = np.maximum(passages @ scaled.astype(passages.dtype) - self.mean @ scaled + w["encode_bias"], 0)
        turn, gate = np.tanh(hidden @ w["turn"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        energy = 5 * np.tanh((turn * gate) @ w["attend"] / 5)
        sizes = np.diff(np.append(bags, len(passages)))
        raised = np.exp(energy)
        share = raised / np.repeat(np.add.reduceat(raised, bags), sizes)
        pooled = np.add.reduceat(hidden * share[:, None], bags)
        score = 1 / (1 + np.exp(-(pooled @ w["out"] + w["out_bias"])))
        return locals()

    def score(self, passages: np.ndarray, bags: np.ndarray) -> np.ndarray:
        return self._pool(passages, bags)["score"]

    def gradients(self, passages: np.ndarray, bags: np.ndarray, labels: np.ndarray,
                  importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss, for every weight."""
        s, w = self._pool(passages, bags), self.weights
        wrong = (s["score"] - labels) * importance / importance.sum()
        each = np.repeat(wrong, s["sizes"])
        to_pooled = each[:, None] * w["out"]
        centred = s["hidden"] - np.repeat(s["pooled"], s["sizes"], axis=0)
        to_energy = s["share"] * (to_pooled * centred).sum(1) * (1 - (s["energy"] / 5) ** 2)
        to_mixed = to_energy[:, None] * w["attend"]
        to_turn = to_mixed * s["gate"] * (1 - s["turn"] ** 2)
        to_gate = to_mixed * s["turn"] * s["gate"] * (1 - s["gate"])
        to_hidden = (s["share"][:, None] * to_pooled + to_turn @ w["turn"].T + to_gate @ w["gate"].T)
        to_hidden *= s["hidden"] > 0
        to_encode = passages.T @ to_hidden.astype(passages.dtype) - np.outer(self.mean, to_hidden.sum(0))
        return {
            "encode": to_encode / self.spread[:, None], "encode_bias": to_hidden.sum(0),
            "turn": s["hidden"].T @ to_turn, "gate": s["hidden"].T @ to_gate,
            "attend": (s["turn"] * s["gate"]).T @ to_energy,
            "out": s["pooled"].T @ wrong, "out_bias": wrong.sum(keepdims=True),
        }


def fit(passages: np.ndarray, bags: np.ndarray, labels: np.ndarray, width: int = 16,
        steps: int = 300, rate: float = 0.03, seed: int = 7) -> GatedAttention:
    """Fit by Adam on all documents at once, both labels weighing the same."""
    random = np.random.default_rng(seed)
    shapes = {"encode": (passages.shape[1], width), "encode_bias": (width,), "turn": (width, width),
              "gate": (width, width), "attend": (width,), "out": (width,), "out_bias": (1,)}
    weights = {name: random.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
    spread = passages.std(0, dtype=float) + 1e-3
    spread[STATISTICS:] *= 30  # Words weigh little until the labels say otherwise.
    model = GatedAttention(passages.mean(0, dtype=float), spread, weights)
    share = labels.mean()
    importance = np.where(labels == 1, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6))
    first = {name: np.zeros(shape) for name, shape in shapes.items()}
    second = {name: np.zeros(shape) for name, shape in shapes.items()}
    for step in range(1, steps + 1):
        for name, slope in model.gradients(passages, bags, labels, importance).items():
            slope = slope + 1e-4 * weights[name]
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope ** 2 - second[name])
            weights[name] -= (rate * (first[name] / (1 - 0.9 ** step))
                              / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8))
    return model


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> GatedAttention | None:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their id.

    Passages are encoded where the texts are; only their statistics come to
    the driver.  Labels that disagree about one document are left out.
    None if there is no labelled document.
    """
    agreed = (
        labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
        .agg(F.min("quality").alias("_label"), F.max("quality").alias("_most"))
        .where("_label = _most").select("doc_id", "_label")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    chosen = documents.select("doc_id", "text").join(F.broadcast(agreed), "doc_id")

    def start():
        return lambda texts: ([encode_passages(text).ravel().tolist() for text in texts],)

    rows = with_computed(chosen, ["doc_id", "_label"], ["text"], "passages array<float>", start)
    found = rows.orderBy("doc_id").toArrow().combine_chunks()
    if not len(found):
        return None
    lists = found["passages"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) // FEATURES
    passages = lists.flatten().to_numpy().reshape(-1, FEATURES)
    return fit(passages, np.cumsum(sizes) - sizes, found["_label"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: GatedAttention | None,
                  keep: Sequence[str] = ("doc_id",), name: str = "score") -> DataFrame:
    """The columns ``keep`` and the probability that a text is of good quality.

    Every passage of the whole text takes part.  A missing text is scored as
    an empty one, and repeated rows each get the same score.  Without a model
    every score is 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        def score(texts: list[str | None]) -> tuple[Sequence[float]]:
            if shared.value is None or not texts:
                return ([1.0] * len(texts),)
            bags = [encode_passages(text) for text in texts]
            starts = np.cumsum([0, *map(len, bags[:-1])])
            return (shared.value.score(np.concatenate(bags), starts),)
        return score

    return with_computed(documents, keep, ["text"], f"`{name}` double", start)
