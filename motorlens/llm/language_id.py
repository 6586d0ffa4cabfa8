"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of one fixed vocabulary.
The likelihood of a word is the sum over all ways to cut it into pieces,
computed by the forward algorithm, so no single segmentation has to be
chosen.  Piece probabilities are fitted by expectation maximisation over
those same segmentations.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.batches import Numbered, with_computed

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
# Letter runs are scored in slices of this length, which keeps products of
# probabilities inside the range of a double.
SLICE = 48
# Probabilities are scaled by this factor per character for the same reason.
PER_CHARACTER = 16.0
CACHED_TOKENS = 600_000


def vocabulary(model_path: str | None = None) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({
        piece for piece in pieces
        if piece == piece.lower() and (piece == WORD_START or piece.removeprefix(WORD_START).isalpha())
    })


class Lattice:
    """All segmentations of words into pieces of a fixed vocabulary.

    Characters outside the vocabulary share one extra piece, so every
    word has a segmentation.
    """

    def __init__(self, pieces: Sequence[str]):
        self.other, self.none = len(pieces), len(pieces) + 1
        self.longest = max(map(len, pieces), default=1)
        self.known = {}  # piece length -> (sorted hashes, their piece ids)
        for length in {*map(len, pieces)}:
            own = [i for i, piece in enumerate(pieces) if len(piece) == length]
            hashes = self._hashes([pieces[i] for i in own], length)[length - 1][:, 0]
            order = hashes.argsort()
            self.known[length] = hashes[order], np.array(own, np.int32)[order]

    def _hashes(self, words: list[str], width: int) -> list[np.ndarray]:
        """For lengths 1 to ``width``, [word, start] -> hash of the substring."""
        letters = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        out = [letters + np.uint64(1)]
        for length in range(2, width + 1):
            out.append(out[-1][:, :-1] * np.uint64(0x9E3779B97F4A7C15) + letters[:, length - 1:])
        return out

    def edges(self, words: list[str]) -> np.ndarray:
        """[word, end, length] -> piece id, for words of one length."""
        size = len(words[0])
        width = min(size, self.longest)
        ids = np.full((len(words), size + 1, width + 1), self.none, np.int32)
        for length, hashes in enumerate(self._hashes(words, width), 1):
            if length in self.known:
                table, pieces = self.known[length]
                at = np.searchsorted(table, hashes).clip(max=len(table) - 1)
                ids[:, length:, length] = np.where(table[at] == hashes, pieces[at], self.none)
        alone = ids[:, 1:, 1]
        alone[alone == self.none] = self.other
        return ids

    def forward(self, ids: np.ndarray, table: np.ndarray) -> np.ndarray:
        """[word, end, language] -> probability of the word up to ``end``, scaled."""
        alpha = np.zeros((ids.shape[0], ids.shape[1], table.shape[1]))
        alpha[:, 0] = 1.0
        for end in range(1, ids.shape[1]):
            for length in range(1, min(end, ids.shape[2] - 1) + 1):
                pieces = ids[:, end, length]
                hit = (pieces != self.none).nonzero()[0]
                alpha[hit, end] += alpha[hit, end - length] * table[pieces[hit]] \
                    * PER_CHARACTER ** length
        return alpha

    def expected(self, ids: np.ndarray, table: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """[piece, language] -> expected uses of the pieces in ``counts`` copies of the words."""
        alpha = self.forward(ids, table)
        beta = np.zeros_like(alpha)
        beta[:, -1] = 1.0
        size = ids.shape[1] - 1
        total = np.zeros_like(table)
        weight = counts / alpha[:, -1]
        for start in range(size - 1, -1, -1):
            for length in range(1, min(size - start, ids.shape[2] - 1) + 1):
                pieces = ids[:, start + length, length]
                hit = (pieces != self.none).nonzero()[0]
                step = table[pieces[hit]] * PER_CHARACTER ** length * beta[hit, start + length]
                beta[hit, start] += step
                np.add.at(total, pieces[hit], step * alpha[hit, start] * weight[hit])
        return total


def count_tokens(text: str | None) -> Counter[str]:
    """How often each lower-case token between white space occurs."""
    return Counter(text.lower().split()) if text else Counter()


def words_of(token: str) -> list[str]:
    """The token's letter runs with a word-start marker, very long runs in slices."""
    return [
        (WORD_START + run)[i:i + SLICE]
        for run in LETTERS.findall(token) for i in range(0, len(run) + 1, SLICE)
    ]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    table: np.ndarray  # [piece, language], one row more for other characters and one of zeros

    def scorer(self):
        """A function from a text to (language, probability), for use in one task."""
        lattice = Lattice(self.pieces)
        rows = Numbered()  # token -> its row in scores
        # A log-likelihood for each language, then the number of words.
        scores = np.zeros((0, len(self.languages) + 1))

        def learn(tokens: list[str]) -> np.ndarray:
            out = np.zeros((len(tokens), len(self.languages) + 1))
            by_length: dict[int, list[tuple[int, str]]] = {}
            for i, token in enumerate(tokens):
                for word in words_of(token):
                    by_length.setdefault(len(word), []).append((i, word))
            for length, group in by_length.items():
                for at in range(0, len(group), 4096):
                    owners, words = zip(*group[at:at + 4096])
                    total = lattice.forward(lattice.edges(list(words)), self.table)[:, -1]
                    logs = np.log(np.maximum(total, 1e-300)) - length * np.log(PER_CHARACTER)
                    np.add.at(out, np.array(owners), np.pad(logs, ((0, 0), (0, 1)), constant_values=1))
            return out

        def score(texts: list[str | None]) -> tuple[list[str], list[float]]:
            nonlocal scores
            if len(rows) > CACHED_TOKENS:
                rows.clear()
                scores = scores[:0]
            counted = []
            for text in texts:
                counts = count_tokens(text)
                counted.append((
                    np.fromiter(map(rows.__getitem__, counts), np.int64, len(counts)),
                    np.fromiter(counts.values(), float, len(counts)),
                ))
            if len(rows) > len(scores):
                scores = np.concatenate([scores, learn([*islice(rows, len(scores), None)])])
            labels, sure = [], []
            for at, counts in counted:
                *total, words = counts @ scores[at]
                if not words or not total:
                    labels.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                share = np.exp(np.array(total) - max(total))
                best = int(share.argmax())
                labels.append(self.languages[best])
                sure.append(float(share[best] / share.sum()))
            return labels, sure

        return score


def train(documents: DataFrame, pieces: Sequence[str], sample_per_language: int = 1000,
          rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities on texts whose ``lang`` is given.

    About ``sample_per_language`` documents of each language are used, those
    with the smallest hashes of their id and text.  The expected piece counts
    are computed and added up in Spark; only one number per piece and
    language comes back in each round.
    """
    labelled = documents.where("lang is not null and text is not null").select("lang", "doc_id", "text")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_n")).collect()
    languages = sorted(row["lang"] for row in counts)
    share = F.create_map(*(
        F.lit(value) for row in counts for value in (row["lang"], sample_per_language / row["_n"])))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(2.0 ** 53)
    sample = labelled.where(place < share[F.col("lang")]) if counts else labelled

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = Counter()
                for text in texts:
                    for token, n in count_tokens(text).items():
                        for word in words_of(token):
                            counts[word] += n
                yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})

    words = (
        sample.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).cache()
    )
    table = np.zeros((len(pieces) + 2, len(languages)))
    table[:-1] = 1.0 / (len(pieces) + 1)
    for _ in range(rounds if languages else 0):
        counts = _expected_counts(words, list(pieces), languages, table)
        table[:-1] = counts[:-1] + 0.01
        table[:-1] /= table[:-1].sum(axis=0)
    words.unpersist()
    return LanguageModel(languages, list(pieces), table)


def _expected_counts(words: DataFrame, pieces: list[str], languages: list[str],
                     table: np.ndarray) -> np.ndarray:
    position = {language: i for i, language in enumerate(languages)}

    def expect(batches):
        lattice, totals = Lattice(pieces), np.zeros_like(table)
        for batch in batches:
            for (lang, size), group in batch.groupby(["lang", batch["word"].str.len()]):
                own = slice(position[lang], position[lang] + 1)
                for at in range(0, len(group), 4096):
                    part = group.iloc[at:at + 4096]
                    ids = lattice.edges(part["word"].tolist())
                    counts = part["n"].to_numpy(float)[:, None]
                    totals[:, own] += lattice.expected(ids, table[:, own], counts)
        piece, language = totals.nonzero()
        yield pd.DataFrame({"piece": piece, "language": language, "n": totals[piece, language]})

    sums = (
        words.mapInPandas(expect, "piece int, language int, n double")
        .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
    )
    counts = np.zeros_like(table)
    counts[sums["piece"], sums["language"]] = sums["n"]
    return counts


def predict_language(documents: DataFrame, model: LanguageModel, *keep: str | Column) -> DataFrame:
    """doc_id, the columns in ``keep``, lang_pred and score for every row.

    The language is the likeliest one for the whole text, the score its
    posterior probability under equal priors.  Texts that are missing or
    have no letter get ``und`` and 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = documents.select("doc_id", *keep, "text")
    return with_computed(columns, columns.columns[:-1], ["text"],
                         "lang_pred string, score double", lambda: shared.value.scorer())
