import datetime as dt
import random

from gridcast.functions.time import parse_instant
from gridcast.operators import series

T = dt.datetime(2024, 1, 1)
PRICE = "area_code string, delivery_start timestamp_ntz, price_eur_mwh double, chunk_no int, published_at timestamp_ntz"
UNITS = "unit_id bigint, area_code string, psr_type string, ts timestamp_ntz, generation_mw double, chunk_no int, published_at timestamp_ntz"


def test_price_precedence_chunk_then_publication_then_price(spark):
    rows = [
        ("A", T, 10.0, 2023, T),
        ("A", T, 11.0, 2024, T),
        ("A", T, 12.0, 2024, T - dt.timedelta(days=1)),
        ("A", T + dt.timedelta(hours=1), None, 2024, T),
        ("A", T + dt.timedelta(hours=1), 5.0, 2024, T),
        ("A", T + dt.timedelta(hours=2), float("nan"), 2024, T),
        ("A", T + dt.timedelta(hours=2, minutes=15), 99.0, 2024, T),
    ]
    out = series.price_series(spark.createDataFrame(rows, PRICE))
    got = {r["ts"]: r["price_eur_mwh"] for r in out.collect()}
    assert got == {T: 11.0, T + dt.timedelta(hours=1): 5.0, T + dt.timedelta(hours=2): None}


def test_rollup_counts_a_type_once_per_matching_source(spark):
    rows = [
        (1, "A", "Fossil Coal-derived gas", T, 10.0, 2024, T),
        (2, "A", " wind  OFFSHORE ", T, 3.0, 2024, T),
        (3, "A", "Wind Onshore", T, 4.0, 2024, T),
        (4, "A", "Solar", T, None, 2024, T),
        (5, "A", "Nuclear", T, 7.0, 2024, T),
        (3, "A", "Wind Onshore", T, 40.0, 2023, T + dt.timedelta(days=9)),
    ]
    gen = series.dedupe_generation(spark.createDataFrame(rows, UNITS))
    r = series.rollup_generation(gen).collect()[0]
    assert (r["wind_mw"], r["solar_mw"], r["coal_mw"], r["gas_mw"], r["hydro_mw"]) == (7.0, 0.0, 10.0, 10.0, None)


def test_dedupe_keeps_the_later_chunk(spark):
    rows = [(1, "A", "Solar", T, 1.0, 2023, T + dt.timedelta(days=30)), (1, "A", "Solar", T, 2.0, 2024, T)]
    out = series.dedupe_generation(spark.createDataFrame(rows, UNITS)).collect()
    assert [(r["generation_mw"], r["chunk_no"]) for r in out] == [(2.0, 2024)]


def test_load_times_keep_their_instant(spark):
    texts = ["2024-03-01T11:00:00+01:00", "2024-03-01T10:00:00Z", " 2024-03-01 10:00:00 ", "2024-03-01", "n/a", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant("t")).collect()]
    ten = dt.datetime(2024, 3, 1, 10)
    assert got == [ten, ten, ten, None, None, None]


def test_alignment_is_a_full_outer_join(spark):
    p = spark.createDataFrame([("A", T, 1.0)], "area_code string, ts timestamp_ntz, price_eur_mwh double")
    l = spark.createDataFrame([("A", T + dt.timedelta(hours=1), 2.0)], "area_code string, ts timestamp_ntz, load_mw double")
    g = spark.createDataFrame([("B", T, 3.0)], "area_code string, ts timestamp_ntz, wind_mw double")
    out = sorted(series.align_market_feeds(p, l, g).collect())
    assert [(r["area_code"], r["price_eur_mwh"], r["load_mw"], r["wind_mw"]) for r in out] == [
        ("A", 1.0, None, None), ("A", None, 2.0, None), ("B", None, None, 3.0)
    ]
