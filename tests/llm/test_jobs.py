"""Columns that the corpus jobs return, against plain computations over a small made-up corpus."""

import hashlib
import zlib

import pytest

from gridcast.llm import jobs
from tests.llm.texts import ODD_TEXTS, prose

TEXTS = [*ODD_TEXTS, prose(1, 3000), prose(2, 80), prose(2, 80), f"{prose(3, 40)} {prose(2, 80)}"]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(found) == len(TEXTS)
    return [(found[i], (text or "").encode()) for i, text in enumerate(TEXTS)]


def test_token_counts_mark_texts_over_the_context(spark, folder):
    rows = by_id(jobs.document_token_counts(spark, folder))
    assert all(r["n_bytes"] == len(data) and r["over_limit"] == (r["n_tokens"] > 4096) for r, data in rows)
    assert {r["over_limit"] for r, _ in rows} == {True, False}


def test_shards_carry_sizes_and_checksums_and_differ_by_one_row(spark, folder):
    rows = by_id(jobs.document_shards(spark, folder))
    assert all((r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "rows", None) for r, data in rows)
    slots = [sorted(r["slot"] for r, _ in rows if r["shard"] == shard) for shard in range(16)]
    assert all(found == list(range(len(found))) for found in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_token_ids_decode_to_the_text(spark, folder):
    rows = by_id(jobs.document_token_ids(spark, folder))
    assert all(r["decoded_sha256"] == sha256(data) and (r["n_tokens"] == 0) == (not data) for r, data in rows)
    assert all(r["ids_sha256"] == sha256(b"") for r, data in rows if not data)


def test_digests_of_what_is_left_without_repeats(spark, folder):
    exact, passages = by_id(jobs.document_repeats(spark, folder)), by_id(jobs.document_repeated_passages(spark, folder))
    for rows in (exact, passages):
        assert all(r["kept_sha256"] == sha256(data) for r, data in rows if not r["n_removed"])
        assert rows[-2][0]["kept_sha256"] == sha256(b"") and rows[-2][0]["n_removed"] == len(rows[-2][1])
    last, data = exact[-1]
    assert last["n_spans"] == 1 and last["kept_sha256"] == sha256(data[: len(data) - last["n_removed"]])


def test_fingerprints_are_sixteen_digits_and_zero_without_words(spark, folder):
    rows = by_id(jobs.document_near_duplicates(spark, folder))
    assert all(len(r["fingerprint"]) == 16 and int(r["fingerprint"], 16) >= 0 and r["fingerprint"] == r["fingerprint"].lower() for r, _ in rows)
    assert all((r["fingerprint"], r["component_id"]) == ("0" * 16, 0) for r, data in rows if not data.split())
    assert rows[-2][0]["component_id"] == len(TEXTS) - 3


def test_toxicity_marks_held_out_documents(spark, folder):
    for r, _ in by_id(jobs.document_toxicity(spark, folder)):
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)


def test_gaps_restore_every_text(spark, folder):
    rows = by_id(jobs.document_gaps(spark, folder))
    assert all(r["restored_sha256"] == sha256(data) for r, data in rows)
    assert all((r["form"] == "plain") == (r["prefix_chars"] is None) for r, _ in rows)
