import datetime as dt

from gridcast.operators import series
from gridcast.streaming.common import run_to_end
from gridcast.streaming.generation import current_rollup, start_generation_stream
from gridcast.streaming.prices import PRICE_COLUMNS, current_price_table, start_price_stream

T = dt.datetime(2024, 1, 1)
UNITS = "unit_id bigint, area_code string, psr_type string, ts timestamp_ntz, generation_mw double, chunk_no int, published_at timestamp_ntz"


def test_price_stream_equals_batch_after_restart_and_late_revisions(spark, scratch_dir):
    rows = [
        ("A", T + dt.timedelta(hours=h), float(h), 2023, T + dt.timedelta(days=1)) for h in range(24)
    ]
    late = [
        ("A", T + dt.timedelta(hours=3), 99.0, 2024, T + dt.timedelta(days=40)),
        ("A", T + dt.timedelta(hours=4), float("nan"), 2024, T + dt.timedelta(days=41)),
        ("A", T + dt.timedelta(hours=5, minutes=15), 7.0, 2024, T + dt.timedelta(days=41)),
        ("A", T + dt.timedelta(hours=6), 1.0, 2022, T + dt.timedelta(days=50)),
    ]
    src, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    spark.createDataFrame(rows, PRICE_COLUMNS).write.parquet(f"{src}/a")
    run_to_end(start_price_stream(spark, src, table, ckpt))
    spark.createDataFrame(late, PRICE_COLUMNS).write.parquet(f"{src}/b")
    run_to_end(start_price_stream(spark, src, table, ckpt))
    run_to_end(start_price_stream(spark, src, table, ckpt))
    streamed = current_price_table(spark, table)
    batch = series.current_prices(spark.createDataFrame(rows + late, PRICE_COLUMNS))
    assert sorted(streamed.collect(), key=str) == sorted(batch.collect(), key=str)
    got = {r["delivery_start"]: r["price_eur_mwh"] for r in streamed.collect()}
    assert got[T + dt.timedelta(hours=3)] == 99.0
    assert got[T + dt.timedelta(hours=4)] is None
    assert got[T + dt.timedelta(hours=6)] == 6.0


def test_generation_stream_equals_batch(spark, scratch_dir):
    rows = [(u, "A", t, T + dt.timedelta(hours=h), float(u * 10 + h), 2023, T + dt.timedelta(days=1))
            for u, t in [(1, "Wind Onshore"), (2, "Fossil Gas")] for h in range(6)]
    late = [(1, "A", "Wind Onshore", T + dt.timedelta(hours=2), 500.0, 2024, T + dt.timedelta(days=90)),
            (2, "A", "Fossil Gas", T + dt.timedelta(hours=3), None, 2024, T + dt.timedelta(days=90))]
    src, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    spark.createDataFrame(rows, UNITS).write.parquet(f"{src}/a")
    run_to_end(start_generation_stream(spark, src, table, ckpt))
    spark.createDataFrame(late, UNITS).write.parquet(f"{src}/b")
    run_to_end(start_generation_stream(spark, src, table, ckpt))
    streamed = current_rollup(spark, table)
    batch = series.rollup_generation(series.dedupe_generation(spark.createDataFrame(rows + late, UNITS)))
    assert sorted(streamed.collect(), key=str) == sorted(batch.select(*streamed.columns).collect(), key=str)


def test_a_unit_that_changes_area_leaves_no_stale_cell(spark, scratch_dir):
    hours = [T + dt.timedelta(hours=h) for h in range(3)]
    rows = [(1, "A", "Solar", t, 5.0, 2023, T) for t in hours] + [(2, "A", "Solar", hours[0], 1.0, 2023, T)]
    moved = [(1, "B", "Solar", t, 5.0, 2024, T) for t in hours[:2]]
    src, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    for name, part in (("a", rows), ("b", moved)):
        spark.createDataFrame(part, UNITS).write.parquet(f"{src}/{name}")
        run_to_end(start_generation_stream(spark, src, table, ckpt))
    got = {(r["area_code"], r["ts"]): r["solar_mw"] for r in current_rollup(spark, table).collect()}
    assert got == {("A", hours[0]): 1.0, ("A", hours[2]): 5.0, ("B", hours[0]): 5.0, ("B", hours[1]): 5.0}
