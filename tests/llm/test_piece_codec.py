"""The rebuilt tokenizer against the original library."""

import struct

import pytest
import sentencepiece

from motorlens.llm.piece_codec import PieceCodec, decode_ids, default_model, encode_texts

TEXTS = [
    "", " ", "a", "  two  spaces ", "Ünïcödé wörds", "tab\tand\nline", "▁marker▁", "日本語のテキスト", "🙂🙂",
    "<s> </s> <unk> <0x41>", "1234567890", "a" * 300, "é  x", "x   ", "nul\0in word \0 x", "the word " * 3000,
]


def _message(*fields):
    """A protobuf message of (number, value) pairs."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += bytes([number << 3 & 127 | (128 if number > 15 else 0)]) + (
                bytes([number >> 4]) if number > 15 else b"") + bytes([value])
        elif isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        else:
            size = len(value)
            out += bytes([number << 3 | 2]) + (
                bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])) + value
    return out


def _unigram_model():
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("▁", -2.0, 1), ("a", -3.0, 1), ("b", -3.1, 1),
              ("ab", -3.3, 1), ("▁a", -4.0, 1), ("ba", -4.6, 1), ("▁ab", -6.0, 1)]
    rules = _message((1, b"identity"), (3, 1), (4, 1), (5, 1))
    return b"".join(_message((1, _message((1, text.encode()), (2, score), (3, kind))))
                    for text, score, kind in pieces) + _message((2, _message((3, 1))), (3, rules))


@pytest.mark.parametrize("raw, texts", [
    (open(default_model(), "rb").read(), TEXTS),
    (_unigram_model(), ["abab", " a  b ab ", "", "baab ba", "xaxb"]),
])
def test_ids_equal_the_original(raw, texts):
    codec, original = PieceCodec(raw), sentencepiece.SentencePieceProcessor(model_proto=raw)
    for _ in range(2):  # from the library, then from the known words
        ids, same, _ = codec.encode(texts)
        assert ids.to_pylist() == original.encode(texts)
        assert all(same)
    assert codec.decode(ids.to_pylist()) == original.decode(ids.to_pylist())


def test_marker_before_a_space():
    raw = open(default_model(), "rb").read()
    codec, original = PieceCodec(raw), sentencepiece.SentencePieceProcessor(model_proto=raw)
    for texts in (["x ▁▁ b"], ["a b", "x ▁▁ b", "", "▁ ▁", "c", " ▁"]):
        ids, same, _ = codec.encode(texts)
        assert ids.to_pylist() == original.encode(texts) and all(same)


def test_rows_round_trip(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, None, None), (0, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_texts(documents)
    back = {r.doc_id: r.text for r in decode_ids(encoded).collect()}
    for row in encoded.collect():
        text = dict((i, t) for i, t, _ in rows)[row.doc_id]
        if text is None:
            assert row[1:] == (None,) * 4 and back[None] is None
        else:
            assert row.n_tokens == len(row.ids) and row.same_ids
            # The marker itself stands for a space and can't come back.
            assert row.round_trip == ("▁" not in text) == (back[row.doc_id] == text)
    assert encode_texts(documents.limit(0)).count() == 0
