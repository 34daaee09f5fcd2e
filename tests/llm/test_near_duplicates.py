import math

import numpy as np
from xxhash import xxh64_intdigest

from gridcast.llm import simhash, vectors
from gridcast.llm.components import connected_components
from tests.llm.texts import ODD_TEXTS, components, documents, prose


def test_components_of_paths_stars_and_noise(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = [prose(i, 400) for i in range(6)]
    edited = [t.replace(" ka ", " KA ", 1) + f" tail{k}" for t in base for k in range(6)]
    texts = [*ODD_TEXTS, *base, *edited, base[0], base[0].upper()]
    prints = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == components(len(texts), near)
    assert any(prints[i] != prints[j] for i, j in near)


def test_linked_fingerprints_equal_brute_force_with_and_without_crowded_segments(spark, monkeypatch):
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(-(1 << 63), 1 << 63, 60)} | {0, -1, 1 << 62, -(1 << 63)}
    for base in list(prints)[:40]:
        for flips in (1, 2, 2, 3, 4):
            changed = base % (1 << 64)
            for bit in rng.choice(64, flips, replace=False).tolist():
                changed ^= 1 << bit
            prints.add(changed - (1 << 64) if changed >> 63 else changed)
    prints = sorted(prints)
    near = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 2]
    df = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    for crowded in (64, 3, 0):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        links = simhash.linked_fingerprints(df).where("a != b").collect()
        assert components(len(prints), links) == components(len(prints), near)
        assert {(max(a, b), min(a, b)) for a, b in links} <= set(near)


def test_tables_that_grow_with_the_texts_are_not_broadcast(spark):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    prints = spark.range(100).selectExpr("id AS node", "id * 1000003 AS fingerprint").localCheckpoint()
    index_join = plan(simhash.linked_fingerprints(prints))
    assert "SortMergeJoin [segment" in index_join
    groups = plan(simhash.near_duplicates(documents(spark, ["a b c d", "a b c d", "other words here"])))
    assert "SortMergeJoin" in groups and "BroadcastHashJoin" not in groups
    linked = plan(connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")))
    assert "SortMergeJoin" in linked and "BroadcastHashJoin" not in linked


def test_simhash_rows_without_id_and_empty_table(spark):
    rows = simhash.near_duplicates(documents(spark, ["a b c d", "a b c d", "other words here"], [None, 4, None])).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in rows) == [("4", "4"), ("None", "4"), ("None", "None")]
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


def plain_links(rows, cosine):
    links = []
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if la is None or la != lb or not a or not b or len(a) != len(b) or not all(x is not None and math.isfinite(x) for x in a + b):
                continue
            x, y = np.float32(a).astype(float), np.float32(b).astype(float)
            if x.any() and y.any() and x @ y / math.sqrt((x @ x) * (y @ y)) >= cosine:
                links.append((i, j))
    return links


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 60)
    monkeypatch.setattr(vectors, "LEAF_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.4])).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    points += [points[0]] * 30 + [[2 * x for x in points[0]]] + odd + [[1.0, 2.0]]
    rows = [(i, p, None if i % 50 == 49 else i % 2) for i, p in enumerate(points)]
    links = plain_links(rows, 0.93)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(df).collect()}
    lowest = components(len(rows), links)
    assert found == {i: (sum(i in link for link in links), lowest[i]) for i in range(len(rows))}
    assert len(links) > 500


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
