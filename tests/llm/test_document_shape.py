"""Fill-in-the-middle outputs and repetition measures against plain computations."""

import hashlib
import re

import numpy as np

from gridcast.llm import fill_in_middle as fim
from gridcast.llm import jobs
from gridcast.llm import text_repetition as rep
from tests.llm.texts import ODD_TEXTS, documents, prose

REPEATING = [
    "one two three four five six " * 3,
    "x y " * 40,
    "same line here\nsame line here\n\n  \nother *line* here #1",
    prose(1, 60) + "\n" + prose(2, 200) + "\n" + prose(1, 60),  # one long passage twice
    prose(3, 400) + " " + " ".join(prose(3, 400).split()[100:125]),
]


def plain_gap(doc_id, text):
    """``(output, n, form, prefix_chars, middle_chars)`` by a regular expression over the whole text."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, len(units), "plain", None, None
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    output = f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < 20 else f"<P>{p}<S>{s}<M>{m}"
    return output, len(units), "spm" if h[3] % 100 < 20 else "psm", len(p), len(m)


def test_rearranged_texts_equal_a_plain_cut_and_are_restored(spark):
    texts = [*ODD_TEXTS, *REPEATING, "holds <S> a mark", "<", "a<", "<M", *[prose(i, 3 + i) for i in range(80)], "word " * 30000 + "é" * 9000]
    rows = fim.fill_in_middle(documents(spark, texts)).withColumn("restored", fim.restored_text()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == plain_gap(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "")
    assert {r["form"] for r in rows} == {"psm", "spm", "plain"}


def test_rank_index_is_exact_on_bent_and_jumping_sequences():
    rng = np.random.default_rng(4)
    steps = np.concatenate([np.ones(20000), rng.integers(1, 40, 20000), [10**6], np.full(9000, 30), [1, 5000] * 50]).astype(np.int64)
    for offsets in (np.concatenate([[0], np.cumsum(steps)]), np.array([0]), np.array([0, 900])):
        index = fim.RankIndex(offsets)
        assert [index[i] for i in range(len(offsets))] == offsets.tolist()
    assert len(index.first) <= 2 and len(fim.RankIndex(np.arange(100_000) * 3).first) == 1


def test_rearranging_rows_without_id_and_an_empty_table(spark):
    rows = fim.fill_in_middle(documents(spark, ["some words here"] * 3, [None, 5, 5])).collect()
    assert len(rows) == 3 and rows[1] == rows[2] and rows[0]["doc_id"] is None
    assert fim.fill_in_middle(documents(spark, [])).collect() == []


def plain_repetition(text):
    words = (text or "").encode().split()
    spots = {}
    for n in (5, 20):
        windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        spots[n] = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(n)}
    longest = next((n for n in range(len(words) - 1, 0, -1) if len({tuple(words[i : i + n]) for i in range(len(words) - n + 1)}) <= len(words) - n), 0)
    return len(spots[5]), len(spots[20]), longest


def test_repetition_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rep, "BATCH_BYTES", 3000)
    rng = np.random.default_rng(7)
    drawn = [" ".join(rng.choice(["a", "b", "c", "dd"], size).tolist()) for size in rng.integers(0, 70, 60)]
    texts = [t for t in [*ODD_TEXTS, *REPEATING, *drawn] if len(t or "") < 5000]
    rows = rep.measure_repetition(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["n_repeat_words"], r["n_long_repeat_words"], r["longest_repeat"]) == plain_repetition(text)
        lines = [line for line in text.split("\n") if line.encode().split()]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_quality_verdicts(spark):
    texts = [prose(9, 300), "too short", REPEATING[0], REPEATING[3], REPEATING[4], None, prose(1, 60) + " " + prose(5, 2000) + " " + prose(1, 60)]
    rows = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in rep.judge_repetition(rep.measure_repetition(documents(spark, texts))).collect()}
    assert rows == {0: (False, True), 1: (True, False), 2: (True, False), 3: (True, False), 4: (False, False), 5: (True, False), 6: (False, False)}
    assert rep.measure_repetition(documents(spark, [])).collect() == []


def test_jobs_return_digests_of_whole_texts(spark, scratch_dir):
    texts = [*ODD_TEXTS, *REPEATING]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    for r in jobs.document_gaps(spark, scratch_dir).collect():
        output, n, form, prefix, middle = plain_gap(r["doc_id"], texts[r["doc_id"]])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[r["doc_id"]] or "")]
        assert tuple(r) == (r["doc_id"], n, form, prefix, middle, *digests)
    judged = jobs.document_quality(spark, scratch_dir)
    assert judged.count() == len(texts) and dict(judged.dtypes)["kept"] == "boolean"
