"""Drift statistics, row numbers, exact sums and batch tracing against plain computations."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridcast.operators import drift, provenance
from gridcast.operators.ranking import number_rows
from gridcast.operators.series import order_free_sum
from gridcast.plans import market

T = dt.datetime(2024, 1, 1)


def plain_psi(reference, latest):
    reference, latest = (sorted(round(v, 6) for v in side if v is not None) for side in (reference, latest))
    if not reference or not latest:
        return None
    n = len(reference)
    edges = sorted({reference[math.ceil(j * n / 10) - 1] for j in range(1, 10)})
    total = 0.0
    for low, high in zip([-math.inf, *edges], [*edges, math.inf]):
        r, c = (max(0.0001, sum(low < v <= high for v in side) / len(side)) for side in (reference, latest))
        total += (c - r) * math.log(c / r)
    return total


def test_stability_index_with_ties_constants_and_empty_sides(spark):
    rng = random.Random(1)
    cases = {
        "normal": ([rng.gauss(0, 1) for _ in range(137)], [rng.gauss(0.5, 1) for _ in range(61)]),
        "ties": ([rng.randint(0, 3) for _ in range(50)], [rng.randint(1, 5) for _ in range(40)]),
        "constant": ([2.0] * 9, [2.0, 3.0, 1.0]),
        "few": ([1.0, 2.0, 3.0], [2.5]),
        "no_reference": ([None], [1.0, 2.0]),
        "no_latest": ([1.0, 2.0], [None]),
    }
    rows = [("A", name, side == 1, None if v is None else float(v)) for name, sides in cases.items() for side in (0, 1) for v in sides[side]]
    rows.append(("B", "ties", False, 1.0))  # an area without latest rows is not reported
    values = spark.createDataFrame(rows, "area_code string, feature string, latest boolean, value double")
    found = {r["feature"]: r for r in drift.feature_drift(values, ["area_code", "feature"]).collect()}
    assert set(found) == set(cases) and all(r["area_code"] == "A" for r in found.values())
    for name, (reference, latest) in cases.items():
        want = plain_psi(reference, latest)
        assert found[name]["psi"] is None if want is None else abs(found[name]["psi"] - want) < 1e-9
    assert found["few"]["latest_std"] is None and found["few"]["reference_mean"] == 2.0 and found["no_reference"]["reference_rows"] == 0


def test_row_numbers_of_large_groups_and_ties(spark):
    rng = random.Random(2)
    rows = [("hot" if i % 3 else str(i % 7), float(rng.randint(0, 200)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double, i int")
    found = {r["i"]: r["rank"] for r in number_rows(df, ["k"], "v", ["i"]).collect()}
    for key in {r[0] for r in rows}:
        group = sorted((v, i) for k, v, i in rows if k == key)
        assert [found[i] for _, i in group] == list(range(1, len(group) + 1))


def test_sums_are_the_same_in_any_order(spark):
    rng = random.Random(3)
    values = [rng.choice([rng.random() * 1000, round(rng.random() * 50, 1), -rng.random() / 7]) for _ in range(4000)]
    sums = set()
    for parts in (1, 3, 16):
        rng.shuffle(values)
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").repartition(parts)
        sums.add(df.agg(order_free_sum(F.col("v"))).first()[0])
    assert len(sums) == 1 and abs(sums.pop() - math.fsum(values)) < 1e-9
    assert spark.createDataFrame([(None,)], "v double").agg(order_free_sum(F.col("v"))).first()[0] is None
    assert spark.createDataFrame([(1e300,), (0.5,)], "v double").agg(order_free_sum(F.col("v"))).first()[0] == 1e300


def test_rows_are_traced_to_the_next_manifest_of_their_area(spark):
    rng = random.Random(4)

    def moment():
        return T + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 9))

    entries = [(i, rng.randint(1, 9), rng.choice(["price", "load"]), rng.choice(["a", " A ", "B"]), rng.choice(["real", "Synthetic ", None]), moment()) for i in range(40)]
    entries.append((99, 7, "price", "b", "real", entries[0][-1]))
    entries.append((98, 8, "price", "b", "real", entries[0][-1]))
    rows = [(rng.choice("ABC"), moment()) for _ in range(400)] + [("B", entries[0][-1])]
    manifests = spark.createDataFrame(entries, "entry_id bigint, batch_id bigint, feed string, subject string, source string, written_at timestamp_ntz")
    feed = spark.createDataFrame(rows, "area_code string, published_at timestamp_ntz")
    deliveries = provenance.delivering_batches(manifests, "price", "2024-01-01")
    found = sorted((r["area_code"], r["published_at"], r["batch_id"] or 0) for r in provenance.trace_batches(feed, deliveries).collect())
    want = []
    for area, published in rows:
        later = [(w, e, b) for e, b, f, s, _, w in entries if f == "price" and s.strip().lower() == area.lower() and w >= published]
        want.append((area, published, min(later)[2] if later else 0))
    assert found == sorted(want)


def test_ingest_refuses_a_batch_of_mixed_sources(spark, sf001, scratch_dir):
    landed = spark.read.parquet(f"{sf001}/feed_manifests.parquet").limit(3).withColumn("entry_id", F.monotonically_increasing_id())
    sources = F.when(F.col("entry_id") % 2 == 0, "real").otherwise("Synthetic ")
    landed.withColumns({"batch_id": F.lit(5).cast("bigint"), "source": sources}).write.parquet(f"{scratch_dir}/feed_manifests.parquet")
    with pytest.raises(provenance.MixedSourcesError):
        market.ingest_market_feeds(spark, scratch_dir)


def test_gated_feeds_keep_every_row(spark, sf001, scratch_dir):
    table = market.gate_feed_batches(spark, sf001, scratch_dir).collect()
    for feed, name in market.FEED_TABLES.items():
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert sum(r["rows"] for r in table if r["feed"] == feed) == rows == spark.read.parquet(f"{scratch_dir}/{feed}").count()
    assert all(r["released"] == (r["verdict"] not in (None, "mixed")) for r in table)
