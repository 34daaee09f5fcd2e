import random

import numpy as np

from gridcast.llm import contamination, toxicity
from tests.llm.texts import ODD_TEXTS, documents, prose

# Made-up insults, with endings that differ from text to text.
INSULTS = ["grobnak", "snorvel", "pluttik", "wazzok"]


def labelled(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = prose(seed * 10_000 + i, 80).split(), int(i % 5 == 0)
        for _ in range(rng.randint(1, 3) * toxic):
            words.insert(rng.randrange(80), rng.choice(INSULTS) + rng.choice(["", "en", "os", "ish"]))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(spark):
    train, held_out = labelled(spark, 800, 1), labelled(spark, 300, 2)
    model = toxicity.fit_toxicity(train.drop("toxic"), train.select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(held_out, model).collect()}
    right = sum((score >= 0.5) == (i % 5 == 0) for i, score in scores.items())
    assert right >= 0.97 * 300
    kept = toxicity.drop_toxic(held_out, model)
    assert kept.columns == held_out.columns and {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_odd_texts_get_a_score_and_missing_labels_a_prior(spark):
    docs = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([(1, None), (None, 1), (2, 5)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, none)
    assert {r["score"] for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_copies_of_one_signal_share_their_weight():
    rng = np.random.default_rng(1)
    labels = (rng.random(2000) < 0.3).astype(int)
    signal = ((rng.random(2000) < 0.5) & (labels == 1)) | (rng.random(2000) < 0.05)
    other = ((rng.random(2000) < 0.5) & (labels == 1)) | (rng.random(2000) < 0.05)
    alone = toxicity.posterior_labels(np.column_stack([signal, other]).astype(float), labels)
    copied = toxicity.posterior_labels(np.column_stack([signal, signal, signal, other]).astype(float), labels)
    assert np.abs(alone - copied).mean() < 0.05


def test_edited_benchmark_copies_are_found(spark):
    items = [prose(900 + i, 40) for i in range(6)]
    few = items[2].split()
    few[5], few[15], few[25], few[35] = "one", "two", "three", "four"
    half = " ".join(items[3].split()[:20])
    dropped = " ".join(w for k, w in enumerate(items[4].split()) if k not in (8, 21))
    texts = [
        prose(1, 90), f"{prose(2, 50)} {items[0]} {prose(3, 50)}", items[1].upper().replace(" ", ",\n"), f"{prose(4, 30)} {' '.join(few)} {prose(5, 30)}",
        f"{prose(6, 30)} {half} {prose(7, 30)}", f"{dropped} {prose(8, 9)} {items[0]}", *ODD_TEXTS,
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (None, "x"), (52, "?!")], "item_id long, text string")
    rows = contamination.find_benchmark_copies(documents(spark, texts), benchmark).collect()
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in rows}
    assert set(found) == {(1, 0), (2, 1), (3, 2), (5, 4), (5, 0)}
    assert found[1, 0] == found[2, 1] == 1 and found[3, 2] == 0.9 and 0.9 <= found[5, 4] < 1


def test_benchmark_in_blocks_and_empty_sides(spark, monkeypatch):
    items = [prose(950 + i, 30) for i in range(4)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [prose(1, 10) + " " + item for item in items])
    monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", 200)
    assert {(r["doc_id"], r["item_id"]) for r in contamination.find_benchmark_copies(docs, benchmark).collect()} == {(i, i) for i in range(4)}
    assert contamination.find_benchmark_copies(docs, benchmark.where("false")).collect() == []
    assert contamination.find_benchmark_copies(documents(spark, []), benchmark).collect() == []


def plain_alignment(item, text):
    score = [[0.0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            score[i][j] = max(0, score[i - 1][j - 1] + (a == b), score[i - 1][j] - contamination.SKIP, score[i][j - 1] - contamination.SKIP)
    return max(map(max, score))


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(8)
    for _ in range(30):
        item, text = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(0, 20))
        assert contamination.alignment(item, text)[0] == plain_alignment(item.tolist(), text.tolist())
