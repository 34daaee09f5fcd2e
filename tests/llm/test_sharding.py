from collections import Counter, defaultdict

import numpy as np

from gridcast.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from tests.llm.texts import documents


def dealt(df):
    shards = defaultdict(list)
    for row in df.collect():
        shards[row["shard"]].append((row["slot"], row["doc_id"]))
    return {shard: sorted(rows) for shard, rows in shards.items()}


def test_shards_are_exact_gapless_and_repeatable(spark):
    docs = documents(spark, ["same text"] * 1003)
    shards = dealt(shuffle_into_shards(docs, ["doc_id"], n_shards=16))
    assert sorted(map(len, shards.values())) == [62] * 5 + [63] * 11
    assert all([slot for slot, _ in rows] == list(range(len(rows))) for rows in shards.values())
    assert sorted(doc for rows in shards.values() for _, doc in rows) == list(range(1003))
    assert dealt(shuffle_into_shards(docs.repartition(7), ["doc_id"], n_shards=16)) == shards


def test_repeated_and_missing_keys_stay_separate_rows(spark):
    docs = documents(spark, ["a"] * 40, [None] * 10 + [5] * 20 + list(range(10)))
    shards = dealt(shuffle_into_shards(docs, ["doc_id"], n_shards=4))
    assert [len(rows) for rows in shards.values()] == [10] * 4
    assert all([slot for slot, _ in rows] == list(range(10)) for rows in shards.values())
    assert Counter(doc for rows in shards.values() for _, doc in rows)[5] == 21


def test_few_and_no_rows(spark):
    assert len(dealt(shuffle_into_shards(documents(spark, ["a", "b"]), ["doc_id"]))) == 2
    assert shuffle_into_shards(documents(spark, []), ["doc_id"]).collect() == []


def test_matrix_has_the_given_margins():
    blocks, shards = [0, 17, 300, 5], [81, 81, 80, 80]
    matrix = np.array(communication_matrix(blocks, shards, seed=1))
    assert matrix.sum(axis=1).tolist() == blocks and matrix.sum(axis=0).tolist() == shards and (matrix >= 0).all()


def test_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(5)
    draws = [draw_hypergeometric(rng, 6, 4, 5) for _ in range(20_000)]
    expected = {1: 6 / 252, 2: 60 / 252, 3: 120 / 252, 4: 60 / 252, 5: 6 / 252}
    assert all(abs(draws.count(k) / 20_000 - p) < 0.015 for k, p in expected.items()) and set(draws) <= set(expected)
    large = draw_hypergeometric(rng, 10**11, 15 * 10**11, 10**6)
    assert abs(large - 62_500) < 2_000
