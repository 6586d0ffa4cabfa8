"""Repeated byte strings against a count of every window."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from motorlens.llm.repeats import find_repeats, intervals, maximal_repeats


def _left_over(texts, length):
    raw = [text.encode() for text in texts]
    windows = Counter(text[i:i + length] for text in raw for i in range(len(text) - length + 1))
    out = []
    for text in raw:
        keep = bytearray(b"\1" * len(text))
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                keep[i:i + length] = bytes(length)
        out.append(bytes(byte for byte, kept in zip(text, keep) if kept))
    return out


def _texts():
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdé", k=pick.randint(1, 5))) for _ in range(50)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    shared = [prose(40) for _ in range(4)]
    texts = []
    for _ in range(40):
        text, at = prose(pick.randint(5, 120)), pick.randint(0, 20)
        texts.append(text[:at] + pick.choice(shared)[pick.randint(0, 40):] + text[at:])
    return texts + ["a" * 900, "ab" * 300, "a" * 205, "x" + "a" * 230 + "y", texts[3], texts[3], "short",
                    texts[5][:150] + "Q" + texts[5][150:]]


@pytest.mark.parametrize("length, crowd", [(200, 20_000), (60, 20_000), (60, 3)])
def test_same_as_counting_windows(spark, length, crowd):
    texts = _texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (9, "", "x")],
                                  "doc_id long, text string, spans string")
    found = {r.text_id: r for r in find_repeats(table, length, crowd).collect()}
    ids = [r[0] for r in table.select(F.xxhash64("text")).collect()]
    for text, text_id, kept in zip(texts, ids, _left_over(texts, length)):
        if len(text.encode()) >= length:
            row = found[text_id]  # copies share a row
            assert bytes(row.kept) == kept
            assert sum(span.stop - span.start for span in row.spans) == len(text.encode()) - len(kept)
    assert len(found) == len({text for text in texts if len(text.encode()) >= length})


def test_maximal_repeats_have_all_their_occurrences():
    assert sorted(intervals([0, 2, 5, 2, 0, 1])) == [(1, 4, 5), (2, 0, 3), (5, 1, 2)]
    # Three places of one anchor: all share "KEYab", two of them more on either side.
    left, right = [b"zy", b"zy", b"zq"], [b"KEYabc", b"KEYabd", b"KEYabc"]
    found = {(before, ahead, tuple(sorted(at))) for before, ahead, at in maximal_repeats(left, right, 6)}
    assert found == {(1, 5, (0, 1, 2)), (2, 5, (0, 1)), (1, 6, (0, 2))}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_repeats(none).count() == 0
