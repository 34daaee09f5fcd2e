import random

import numpy as np
import pyarrow as pa

from gridcast.llm import content_chunks, repeated_bytes
from gridcast.llm.tables import FREE_SHUFFLES
from tests.llm.texts import ODD_TEXTS, documents, prose

PASSAGE = prose(77, 60)


def corpus():
    rng = random.Random(4)
    texts = [prose(i, rng.randint(1, 300)) for i in range(30)]
    texts += [prose(100 + i, 40) + " " + PASSAGE + " " + prose(200 + i, 40) for i in range(12)]
    texts += [texts[3], texts[3][7:-9], "é" * 60, "è" * 60, "ab" * 90, "ba" * 90, *ODD_TEXTS, *ODD_TEXTS]
    return texts


def plain_removal(texts):
    first, out = {}, []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        marks = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                marks[at : at + 50] = b"x" * 50
        kept = bytes(b for b, m in zip(data, marks) if not m)
        out.append((len(data), sum(map(bool, marks)), len([s for s in bytes(marks).split(b"\0") if s]), kept))
    return out


def test_removed_strings_equal_brute_force(spark):
    texts = corpus()
    rows = repeated_bytes.remove_repeats(documents(spark, texts).repartition(5)).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}
    assert [found[i] for i in range(len(texts))] == plain_removal(texts)


def test_runs_are_compared_and_freed_before_texts_are_shuffled(spark):
    before = spark.conf.get(FREE_SHUFFLES)
    cut = repeated_bytes.remove_repeats(documents(spark, [PASSAGE, PASSAGE + " end"]))
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "FlatMapGroupsInPandas" not in plan
    assert spark.conf.get(FREE_SHUFFLES) == before


def test_many_buckets_and_cut_texts_change_nothing(spark, monkeypatch):
    texts = corpus()
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 10_000)
    rows = repeated_bytes.remove_repeats(documents(spark, texts).coalesce(2)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {i: r[1] for i, r in enumerate(plain_removal(texts))}
    cut = [t.encode() for t in texts[:3]]
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", 100)
    batch = pa.RecordBatch.from_pydict({"doc": [0, 1, 2], "text": texts[:3]})
    parts = [part for group in repeated_bytes._segments([batch]) for part in group]
    windows = {(doc, at + i) for doc, at, data in parts for i in range(len(data) - 49)}
    assert windows == {(doc, i) for doc, data in enumerate(cut) for i in range(len(data) - 49)}


def test_lines_in_many_surroundings_spread_over_buckets(spark, monkeypatch):
    line = "all rights reserved by the owners"
    texts = [prose(i, 30) + line + prose(500 + i, 30) for i in range(300)] + corpus() + ["- " * 300 + line, line + " -" * 400]
    monkeypatch.setattr(repeated_bytes, "CROWDED_RUNS", 100)
    docs = documents(spark, texts).repartition(3)
    crowded = repeated_bytes._crowded_anchors(docs.selectExpr("doc_id doc", "coalesce(text, '') text"))
    assert len(crowded)
    rows = repeated_bytes.remove_repeats(docs).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}
    assert [found[i] for i in range(len(texts))] == plain_removal(texts)
    batch = pa.RecordBatch.from_pydict({"doc": range(300), "text": texts[:300]})
    sent = [row["runs"] for part in repeated_bytes._deal_runs(50, crowded, [batch]) for row in part.to_pylist() if row["payload"]]
    assert max(sent) < 3 * sum(sent) / 50


def test_runs_with_equal_hashes_but_other_bytes_stay(spark, monkeypatch):
    texts = corpus()
    monkeypatch.setattr(repeated_bytes, "run_codes", lambda text, start, count, anchor: (count % 2).astype(np.uint64))
    parts = [(i, t.encode()) for i, t in enumerate(texts) if t and len(t.encode()) >= repeated_bytes.WINDOW]
    sizes = np.array([len(data) for _, data in parts])
    text = np.frombuffer(b"".join(data for _, data in parts) + bytes(repeated_bytes.PAD), dtype=np.uint8)
    start, count, anchor = repeated_bytes.runs_of(text, np.repeat(np.cumsum(sizes) - repeated_bytes.WINDOW, sizes))
    part = np.searchsorted(np.cumsum(sizes), start, side="right")
    doc, first_byte = np.array([i for i, _ in parts])[part], (np.cumsum(sizes) - sizes)[part]
    again, owner, offset = repeated_bytes.repeated_runs(text, start, count, anchor, doc)
    windows = {(int(doc[r]), int(start[r] - first_byte[r]) + i) for r in again for i in range(count[r])}
    windows |= {(int(doc[r]), int(start[r] - first_byte[r] + o)) for r, o in zip(owner, offset)}
    first, expected = {}, set()
    for i, data in parts:
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                expected.add((i, at))
    assert windows == expected


def test_the_search_for_crowded_anchors_sends_few_rows():
    batch = pa.RecordBatch.from_pydict({"doc": range(300), "text": [prose(i, 300) for i in range(300)]})
    sent = [sum(part.num_rows for part in repeated_bytes._sample_runs(share, iter([batch]))) for share in (1, 1024)]
    assert 0 < sent[1] < sent[0] / 300


def test_a_row_of_equal_characters_is_sent_once():
    batch = pa.RecordBatch.from_pydict({"doc": [1, 2], "text": ["-" * 100_000, "=-" * 50_000]})
    none = np.zeros(0, dtype=np.uint64)
    assert sum(row["runs"] or 0 for part in repeated_bytes._deal_runs(1, none, [batch]) for row in part.to_pylist()) < 10


def test_carried_columns_rows_without_id_and_empty_table(spark):
    docs = documents(spark, [PASSAGE, PASSAGE, PASSAGE, None], [1, None, 2, 3])
    rows = repeated_bytes.remove_repeats(docs, carry=["shard"]).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"] > 0, r["shard"]) for r in rows) == [("1", False, "x"), ("2", True, "x"), ("3", False, "x"), ("None", False, "x")]
    assert repeated_bytes.remove_repeats(documents(spark, [])).collect() == []


def test_chunks_catch_shared_passages_and_leave_other_texts(spark):
    texts = corpus()
    rows = {r["doc_id"]: r for r in content_chunks.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert all(rows[i]["n_removed"] == 0 and bytes(rows[i]["kept"]) == texts[i].encode() for i in range(31))
    assert all(rows[i]["n_removed"] > len(PASSAGE.encode()) // 2 for i in range(31, 42))
    assert rows[42]["n_removed"] == len(texts[3].encode()) and bytes(rows[42]["kept"]) == b""
    assert all(bytes(r["kept"]).decode() is not None and len(r["kept"]) + r["n_removed"] == r["n_bytes"] for r in rows.values())


def test_every_shared_passage_of_over_fifty_words_is_found(spark):
    passages = [prose(1000 + i, 51) for i in range(400)]
    texts = [prose(2000 + i, 20) + " " + passage + " " + prose(3000 + i, 20) for i, passage in enumerate(passages)]
    texts += [prose(4000 + i, 20) + " " + passage + " " + prose(5000 + i, 20) for i, passage in enumerate(passages)]
    rows = {r["doc_id"]: r["n_removed"] for r in content_chunks.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert all(rows[i] == 0 for i in range(400))
    assert all(len(passage.encode()) // 2 < rows[400 + i] <= len(passage.encode()) + 2 for i, passage in enumerate(passages))


def test_chunk_cuts_resist_insertions_and_keep_characters_whole():
    text = prose(5, 900).encode()
    cuts = {text[a:b] for a, b in zip([0, *content_chunks.cut_points(text)], content_chunks.cut_points(text))}
    moved = b"inserted " + text[:500] + b" more " + text[500:]
    ends = content_chunks.cut_points(moved)
    again = {moved[a:b] for a, b in zip([0, *ends], ends)}
    assert len(cuts - again) <= 5
    for data in ("é" * 5000, "a" * 5000, "😀" * 999, ""):
        ends = content_chunks.cut_points(data.encode()).tolist()
        pieces = [data.encode()[a:b] for a, b in zip([0, *ends], ends)]
        assert b"".join(pieces).decode() == data and all(p.decode() and len(p) <= content_chunks.LONGEST for p in pieces)


def test_chunks_without_rows_or_ids(spark):
    assert content_chunks.remove_repeated_chunks(documents(spark, [])).collect() == []
    rows = content_chunks.remove_repeated_chunks(documents(spark, [PASSAGE, PASSAGE], [None, 2])).collect()
    assert [r["n_removed"] for r in rows] == [0, 0]


def test_gear_hashes_equal_the_rolled_form():
    data = bytes(range(256)) * 2 + b"some words"
    rolled, h = [], 0
    for byte in data:
        h = ((h << 8) + int(content_chunks.GEAR[byte])) % (1 << 64)
        rolled.append(h)
    assert content_chunks.gear_hashes(np.frombuffer(data, dtype=np.uint8)).tolist() == rolled[7:]
