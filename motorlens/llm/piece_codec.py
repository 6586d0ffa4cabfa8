"""Encode and decode text with a SentencePiece model on the tokenizers library.

The model file is read directly: its normaliser settings, white-space
marker, piece scores and byte fallback are rebuilt as a tokenizers
pipeline, which encodes batches on several threads.  Where no piece spans
two words, a task encodes every distinct word once, checks it against the
original library, and puts the texts together from these words.  Texts that
contain the white-space marker itself are encoded and checked whole, as pieces
can span their words.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from motorlens.llm.batches import Numbered, with_computed

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
WORD = re.compile(" +[^ ]*")
STOP = "\0"
CACHED_WORDS = 150_000


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, message[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    algorithm: int = UNIGRAM
    byte_fallback: bool = False
    characters_map: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, raw: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(raw):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece.get(1, b"").decode("utf-8"), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.algorithm = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.characters_map = rules.get(2, b"")
                model.dummy_prefix = bool(rules.get(3, 1))
                model.squeeze_spaces = bool(rules.get(4, 1))
        return model

    @property
    def words_stand_alone(self) -> bool:
        """Whether a text is the sum of its words, each with the spaces before it."""
        return (
            self.byte_fallback and self.dummy_prefix and not self.squeeze_spaces and not self.characters_map
            and not any(SPACE in text.lstrip(SPACE) for text, _, _ in self.pieces)
        )

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join into a piece, best score first."""
        own = {text for text, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        found = [
            (-score, number, cut, (text[:cut], text[cut:]))
            for number, (text, score, kind) in enumerate(self.pieces) if kind == NORMAL
            for cut in range(1, len(text)) if text[:cut] in own and text[cut:] in own
        ]
        return [pair for *_, pair in sorted(found)]


def build_tokenizer(model: PieceModel):
    """A tokenizers pipeline that segments as the model does."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = next(i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN)
    if model.algorithm == BPE:
        core = models.BPE(
            vocab={text: i for i, (text, _, _) in enumerate(model.pieces)}, merges=model.merges(),
            unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    elif model.algorithm == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown,
                              model.byte_fallback)
    else:
        raise ValueError(f"model type {model.algorithm} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = []
    if model.characters_map:
        steps.append(normalizers.Precompiled(model.characters_map))
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix and not model.words_stand_alone:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    # The original library writes an unknown piece as this mark.
    steps = [decoders.Replace(SPACE, " "), decoders.Replace(model.pieces[unknown][0], " \u2047 "),
             decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(
        steps + [decoders.Strip(" ", 1, 0)] * (model.dummy_prefix or model.squeeze_spaces))
    return tokenizer


class PieceCodec:
    """Encodes and decodes batches and compares with the original library."""

    def __init__(self, raw: bytes, threads: int = 2):
        # The library's thread pool reads these when it is first used.
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        import sentencepiece

        model = PieceModel.parse(raw)
        self.tokenizer = build_tokenizer(model)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=raw)
        self.by_word = model.words_stand_alone
        self._forget()

    def _forget(self) -> None:
        self.words = Numbered()  # word -> its place in sizes, starts and exact
        self.ids = np.zeros(0, np.int32)  # the ids of all words, end to end
        self.sizes = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.exact = np.zeros((2, 0), bool)  # same ids as the original; decodes to the word

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [found.ids for found in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: Sequence[Sequence[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def _learn(self, words: list[str]) -> None:
        """Encode and check new words, many in one text with a zero byte after each."""
        stop = self.tokenizer.token_to_id("<0x00>")
        plain = [word.replace(STOP, " ") for word in words]
        texts = [STOP.join(plain[at:at + 1000]) + STOP for at in range(0, len(plain), 1000)]
        joined = self._encode(texts)
        back = [*map(str.__eq__, plain, chain.from_iterable(
            f" {text}".split(STOP)[:-1] for text in self.decode(joined)))]
        flat = np.fromiter(chain.from_iterable(joined), np.int32)
        ends = (flat == stop).nonzero()[0]
        values = np.delete(flat, ends).tolist()
        ends = (ends - np.arange(len(ends))).tolist()
        ids = [values[first:last] for first, last in zip([0, *ends], ends)]
        for i, word in enumerate(words):
            if STOP in word:
                ids[i] = self._encode([word])[0]
                back[i] = self.decode([ids[i]])[0] == word[1:]
        # The original library puts a space before every text itself, save an empty one.
        own = self.original.encode([word[1:] for word in words], num_threads=1)
        same = [a == b or word == " " for a, b, word in zip(ids, own, words)]
        self.exact = np.concatenate([self.exact, [same, back]], axis=1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])

    def _encode_whole(self, texts: Sequence[str]) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        # Where words stand alone, the tokenizer leaves the first space to the caller.
        ids = self._encode([f" {text}" for text in texts] if self.by_word else texts)
        own = self.original.encode(texts, num_threads=1)
        return (pa.array(ids, pa.list_(pa.int32())), np.array(list(map(list.__eq__, ids, own)), bool),
                np.array(list(map(str.__eq__, texts, self.decode(ids))), bool))

    def encode(self, texts: Sequence[str]) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """For every text its ids, whether the original library gives the same, and
        whether they decode to the text."""
        marked = [i for i, text in enumerate(texts) if SPACE in text] if self.by_word else []
        if marked:
            parts = [self._encode_whole([texts[i] for i in marked]),
                     self.encode([text for text in texts if SPACE not in text])]
            order = np.argsort(marked + [i for i, text in enumerate(texts) if SPACE not in text])
            ids, same, back = zip(*parts)
            return (pa.concat_arrays(ids).take(pa.array(order)), np.concatenate(same)[order],
                    np.concatenate(back)[order])
        if not self.by_word:
            return self._encode_whole(texts)
        if len(self.words) > CACHED_WORDS:
            self._forget()
        number = self.words.__getitem__
        split = [[*map(number, WORD.findall(f" {text}"))] if text else [] for text in texts]
        if len(self.words) > len(self.sizes):
            self._learn([*islice(self.words, len(self.sizes), None)])
        words = np.fromiter(chain.from_iterable(split), np.int64)
        first = np.cumsum([0, *map(len, split)])  # of each text among the words
        sizes = self.sizes[words]
        ends = np.append(0, np.cumsum(sizes))
        at = np.arange(ends[-1]) + np.repeat(self.starts[words] - ends[:-1], sizes)
        wrong = np.concatenate([np.zeros((2, 1), int), np.cumsum(~self.exact[:, words], axis=1)], axis=1)
        same, back = wrong[:, first[1:]] == wrong[:, first[:-1]]
        return pa.ListArray.from_arrays(ends[first].astype(np.int32), self.ids[at]), same, back


def encode_texts(documents: DataFrame, model_path: str | None = None, keep: Sequence[str] = ("doc_id",),
                 threads: int = 2) -> DataFrame:
    """The columns ``keep``, then n_tokens, same_ids, round_trip and ids of every whole text.

    ``same_ids`` says whether the original library gives the same ids,
    ``round_trip`` whether they decode to the text again.  A missing text
    has no ids (NULL) and NULL in the other columns; an empty one has an
    empty list.  The model is read once, where the job is started.
    """
    with open(model_path or default_model(), "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def start():
        codec = PieceCodec(shared.value, threads)

        def encode(texts: list[str | None]):
            missing = np.array([text is None for text in texts], bool)
            ids, same, back = codec.encode([text or "" for text in texts])
            sizes = np.diff(ids.offsets.to_numpy())
            return [pa.array(column, mask=missing) for column in (sizes, same, back)] + [
                pc.if_else(pa.array(missing), None, ids)]
        return encode

    return with_computed(documents, keep, ["text"],
                         "n_tokens int, same_ids boolean, round_trip boolean, ids array<int>", start)


def decode_ids(encoded: DataFrame, model_path: str | None = None, keep: Sequence[str] = ("doc_id",),
               threads: int = 2) -> DataFrame:
    """The columns ``keep`` and the text of each list ``ids``; NULL for a missing list."""
    with open(model_path or default_model(), "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def start():
        codec = PieceCodec(shared.value, threads)

        def decode(lists: list[list[int] | None]):
            texts = codec.decode([ids or [] for ids in lists])
            return ([None if ids is None else text for ids, text in zip(lists, texts)],)
        return decode

    return with_computed(encoded, keep, ["ids"], "text string", start)
