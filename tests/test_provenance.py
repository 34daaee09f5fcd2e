import datetime as dt
import random

from gridcast.operators import provenance

T = dt.datetime(2024, 1, 1)
SCHEMA = "area_code string, ts timestamp_ntz, v double"


def digest(spark, rows, parts=1):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return {r["area_code"]: (r["row_count"], r["digest"]) for r in provenance.content_fingerprint(df, ["area_code"]).collect()}


def test_fingerprint_ignores_order_and_partitioning_but_not_content(spark):
    rows = [("A", T + dt.timedelta(hours=i), float(i)) for i in range(50)] + [("B", T, None)]
    base = digest(spark, rows)
    assert digest(spark, list(reversed(rows)), 5) == base
    changed = rows[:-2] + [("A", rows[-2][1], 48.5), rows[-1]]
    assert digest(spark, changed)["A"] != base["A"]
    repeated = rows + [rows[0]]
    assert digest(spark, repeated)["A"][1] != base["A"][1]
    assert digest(spark, repeated)["A"][0] == 51
    assert digest(spark, rows[1:])["A"] != base["A"]


def test_source_consistency_verdicts(spark):
    rows = [(1, "real"), (1, "Real "), (2, " Synthetic"), (2, None), (3, "real"), (3, "synthetic"), (4, None)]
    df = spark.createDataFrame(rows, "batch_id bigint, source string")
    out = {r["batch_id"]: (r["verdict"], r["passes"], r["n_unknown"]) for r in provenance.source_consistency(df).collect()}
    assert out == {1: ("real", True, 0), 2: ("synthetic", True, 1), 3: ("mixed", False, 0), 4: ("unknown", True, 1)}


def test_coverage_picks_latest_serving_entry(spark):
    man = spark.createDataFrame(
        [
            (1, "weather", "Loc-WX0 ", T, T + dt.timedelta(days=10), ["a", "b"], "real", T),
            (2, "weather", "loc-wx0", T, T + dt.timedelta(days=10), ["a", "b"], "real", T + dt.timedelta(days=1)),
            (3, "weather", "loc-wx0", T, T + dt.timedelta(days=10), ["a", "b"], "Synthetic", T + dt.timedelta(days=2)),
            (4, "weather", "loc-wx0", T, T + dt.timedelta(days=10), None, "real", T + dt.timedelta(days=3)),
        ],
        "entry_id bigint, feed string, subject string, range_start timestamp_ntz, range_end timestamp_ntz, variables array<string>, source string, written_at timestamp_ntz",
    )
    req = spark.createDataFrame(
        [
            (10, "weather", "LOC-wx0", T, T + dt.timedelta(days=2), ["a"], False),
            (11, "weather", "loc-wx0", T, T + dt.timedelta(days=2), ["a"], True),
            (12, "weather", "loc-wx0", T, T + dt.timedelta(days=20), ["a"], True),
            (13, "weather", "loc-wx0", T, T + dt.timedelta(days=2), ["c"], True),
        ],
        "request_id bigint, feed string, subject string, range_start timestamp_ntz, range_end timestamp_ntz, variables array<string>, allow_synthetic boolean",
    )
    out = {r["request_id"]: (r["served"], r["entry_id"]) for r in provenance.coverage_check(req, man).collect()}
    assert out == {10: (True, 2), 11: (True, 3), 12: (False, None), 13: (False, None)}


def test_coverage_equals_brute_force_on_nested_equal_and_very_long_ranges(spark):
    rng = random.Random(3)
    entries, requests = [], []
    for i in range(300):
        start = T + dt.timedelta(hours=rng.randint(-2000, 2000))
        hours = rng.choice([0, 1, 23, 24, 95, 96, 97, 1000, 24 * 365 * 60])
        entries.append((i, "f", rng.choice("ab"), start, start + dt.timedelta(hours=hours), rng.sample("xyz", 2), rng.choice(["real", "synthetic"]), T + dt.timedelta(rng.randint(0, 9))))
        entries.append((1000 + i, *entries[-1][1:7], T + dt.timedelta(rng.randint(0, 9))))
    for i in range(200):
        start = T + dt.timedelta(hours=rng.randint(-2500, 2500))
        requests.append((i, "f", rng.choice("ab"), start, start + dt.timedelta(hours=rng.choice([0, 5, 30, 2000])), rng.sample("xyz", rng.randint(0, 2)), rng.random() < 0.5))
    expected = {}
    for i, feed, subject, start, end, variables, synthetic in requests:
        fit = [e for e in entries if e[2] == subject and e[3] <= start and e[4] >= end and set(variables) <= set(e[5]) and (synthetic or e[6] == "real")]
        expected[i] = max(fit, key=lambda e: (e[7], e[0]))[0] if fit else None
    span = "feed string, subject string, range_start timestamp_ntz, range_end timestamp_ntz, variables array<string>"
    man = spark.createDataFrame(entries, f"entry_id bigint, {span}, source string, written_at timestamp_ntz")
    req = spark.createDataFrame(requests, f"request_id bigint, {span}, allow_synthetic boolean")
    found = {r["request_id"]: r["entry_id"] for r in provenance.coverage_check(req, man).collect()}
    assert found == expected and None in found.values() and len(set(found.values())) > 20
