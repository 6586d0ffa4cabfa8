"""Whole-table jobs: folds, and what is left of texts without their repeats."""

import hashlib
import random
import zlib
from collections import Counter

from motorlens.llm.queries import document_languages, document_quality, documents_without_repeats


def test_text_without_repeats_as_in_a_plain_scan(spark, tmp_path):
    draw = random.Random(8)

    def text(size):
        return "".join(draw.choices("abcdé ", k=size))

    shared, other = text(260), text(230)
    texts = [text(300) + shared + text(90), shared + text(400), text(50) + other + text(20) + shared + other,
             text(500), text(199), text(199), "x" * 450, None, "", "same " * 60, "same " * 60]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    whole = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + 200] for text in whole for i in range(len(text) - 199))
    found = {row["doc_id"]: tuple(row)[1:] for row in documents_without_repeats(spark, str(tmp_path)).collect()}
    for number, text in enumerate(whole):
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        kept = bytes(byte for byte, out in zip(text, gone) if not out)
        spans = sum(out and not before for before, out in zip([False, *gone], gone))
        assert found[number] == (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()), number


def test_folds_are_held_out_and_well_predicted(spark, sf_tiny):
    documents = {row["doc_id"]: row for row in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    languages = document_languages(spark, sf_tiny).collect()
    assert len(languages) == len(documents)
    for row in languages:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2) and 0 <= row["score"] <= 1
    judged = [row["lang_pred"] == documents[row["doc_id"]]["lang"] for row in languages
              if row["held_out"] and documents[row["doc_id"]]["lang"] and row["lang_pred"] != "und"]
    assert judged and sum(judged) / len(judged) > 0.9

    labels = {row["doc_id"]: row["quality"] for row in spark.read.parquet(f"{sf_tiny}/labels.parquet").collect()}
    quality = document_quality(spark, sf_tiny).collect()
    assert len(quality) == len(documents)
    for row in quality:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    judged = [row["predicted"] == labels[row["doc_id"]] for row in quality if row["held_out"] and row["doc_id"] in labels]
    assert judged and sum(judged) / len(judged) > 0.8
