"""Shared passages against a plain scan of all words, exact and close together."""

import hashlib
import random
import re
from collections import defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq

from motorlens.llm import phrase_index
from motorlens.llm.queries import contaminated_documents

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall((text or "").encode().lower())


def _expected(documents, items, words, within=None):
    """doc_id -> (number of words, hit word places, item ids)."""
    windows = defaultdict(set)
    for item, text in items:
        found = _words(text)
        size = min(words, len(found))
        for start in range(len(found) - size + 1 if size else 0):
            windows[tuple(found[start:start + size])].add(item)
    out = {}
    for doc_id, text in documents:
        found, hit, names = _words(text), set(), set()
        for start in range(len(found)):
            for window, owners in windows.items():
                span = found[start:start + (within or len(window))]
                if set(window) <= set(span) if within else tuple(span) == window:
                    hit |= set(range(start, start + len(span)))
                    names |= owners
        out[doc_id] = (len(found), len(hit), sorted(names))
    return out


def _tables(spark):
    draw = random.Random(3)
    vocabulary = [*"abcdefgh", "Été", "42", "x" * 50]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([2, 6, 9])))) for i in range(12)]
    items += [(12, items[3][1]), (12, items[3][1]), (20, None), (21, ""), (22, " . ")]
    documents = [(i, " ".join(draw.choices(vocabulary, k=40))) for i in range(30)]
    documents += [(100 + i, f"{draw.choice('abc')}, {text.upper()}!") for i, text in items[:12]]
    documents += [(200, None), (201, ""), (202, "..."), (203, "a"), (204, "a b " * 3000), (205, "y" * 5000)]
    return documents, items, (
        spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id long, text string, block string, start int"),
        spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, part int"))


def _found(documents, items, **options):
    index = phrase_index.build_index(documents)
    rows = phrase_index.contamination(index, phrase_index.find_items(index, items, **options)).collect()
    return {row["doc_id"]: (row["n_words"], row["n_hit"], row["items"]) for row in rows}


def test_phrases_as_in_a_plain_scan(spark, monkeypatch):
    documents, items, tables = _tables(spark)
    expected = {i: (n, hit, sorted(map(str, names))) for i, (n, hit, names) in _expected(documents, items, 5).items()}
    assert _found(*tables, words=5) == expected
    # Items in several parts; the documents of a block don't matter either.
    monkeypatch.setattr(phrase_index, "ITEM_WORDS", 40)
    assert _found(tables[0].repartition(5), tables[1], words=5) == expected


def test_words_close_together_as_in_a_plain_scan(spark):
    documents, items, tables = _tables(spark)
    documents = documents[:45]
    expected = {i: (n, hit, sorted(map(str, names)))
                for i, (n, hit, names) in _expected(documents, items, 5, within=8).items()}
    assert _found(tables[0].where("doc_id < 103"), tables[1], words=5, within=8) == {
        i: row for i, row in expected.items() if i < 103}


def test_words_longer_than_a_piece(monkeypatch):
    text = b"one " + b"z" * 90 + b" two three " + b"w" * 31 + b" " + b"v" * 64
    whole = phrase_index.word_hashes(text)
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 32)
    pieces = phrase_index.word_hashes(text)
    assert [a.tolist() for a in whole] == [b.tolist() for b in pieces]
    assert whole[0].tolist() == [m.start() for m in WORD.finditer(text)]


def test_empty_tables(spark):
    _, _, (documents, items) = _tables(spark)
    assert _found(documents.limit(0), items) == {}
    assert all(row[1:] == (0, []) for row in _found(documents, items.limit(0)).values())


def test_contaminated_documents_of_a_table(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, f"Zero {passage.upper()} twelve"), (2, "one two three"), (3, None)],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, passage), (10, passage)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    rows = {row["doc_id"]: row for row in contaminated_documents(spark, str(tmp_path)).collect()}
    assert tuple(rows[1])[1:] == (13, 11, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert tuple(rows[2])[1:4] == (3, 0, 0) and not rows[2]["contaminated"]
    assert rows[3]["items_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_few_blocks_are_stored_and_read_at_once(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 20)
    documents = spark.createDataFrame([(i, f"one two three word{i}") for i in range(50)], "doc_id long, text string")
    index = phrase_index.build_index(documents.coalesce(1))
    files = [pq.ParquetFile(urlparse(name).path).metadata for name in index.inputFiles()]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(groups) == 50
    assert max(groups) <= phrase_index.ROWS_AT_ONCE
