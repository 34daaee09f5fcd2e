import datetime as dt
import json
import os
import warnings

import pytest
from pyspark.sql import functions as F

from gridcast.sources import csv_io, feature_store, weather
from pyspark.sql.types import StructType

T = dt.datetime(2024, 1, 1)
SPECS = {
    "area_code": {"role": "identifier", "group": "base"},
    "ts": {"role": "identifier", "group": "base"},
    "y": {"role": "target", "group": "base"},
    "hour": {"role": "feature", "group": "calendar"},
}


def table(spark):
    rows = [("A", T + dt.timedelta(hours=i), float(i), i) for i in range(5)] + [("B", T, 1.0, 0)]
    return feature_store.declare(spark.createDataFrame(rows, "area_code string, ts timestamp_ntz, y double, hour int"), SPECS)


def test_round_trip_keeps_rows_and_metadata(spark, scratch_dir):
    df = table(spark)
    feature_store.write_feature_table(df, f"{scratch_dir}/t", {"v": 1})
    back = feature_store.read_feature_table(spark, f"{scratch_dir}/t", {"v": 1})
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.schema["hour"].metadata == SPECS["hour"]


def test_refusals_and_checks(spark, scratch_dir):
    df = table(spark)
    with pytest.raises(feature_store.FeatureTableError):
        feature_store.write_feature_table(df.where("false"), f"{scratch_dir}/empty", {})
    with pytest.raises(feature_store.FeatureTableError):
        feature_store.write_feature_table(df.withColumn("extra", F.lit(1)), f"{scratch_dir}/undeclared", {})
    with pytest.raises(feature_store.FeatureTableError):
        feature_store.read_feature_table(spark, f"{scratch_dir}/nothing_here")
    feature_store.write_feature_table(df, f"{scratch_dir}/t", {"v": 1})
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        feature_store.read_feature_table(spark, f"{scratch_dir}/t", {"v": 2})
    assert any(issubclass(w.category, feature_store.StaleDefinitionWarning) for w in caught)


def test_codes_keep_their_type_and_missing_series_are_noticed(spark, scratch_dir):
    rows = [("0010", T, 1.0, 0), ("0011", T, 2.0, 0)]
    df = feature_store.declare(spark.createDataFrame(rows, "area_code string, ts timestamp_ntz, y double, hour int"), SPECS)
    feature_store.write_feature_table(df, f"{scratch_dir}/t", {})
    assert sorted(feature_store.read_feature_table(spark, f"{scratch_dir}/t").collect()) == rows
    os.rename(f"{scratch_dir}/t/data/area_code=0011", f"{scratch_dir}/elsewhere")
    with pytest.raises(feature_store.FeatureTableError):
        feature_store.read_feature_table(spark, f"{scratch_dir}/t")


def test_manifest_naming_a_missing_column_fails(spark, scratch_dir):
    df = table(spark)
    feature_store.write_feature_table(df, f"{scratch_dir}/t", {})
    m = feature_store.read_manifest(spark, f"{scratch_dir}/t")
    m["column_order"].append("ghost")
    m["column_specs"]["ghost"] = {"role": "feature", "group": "lag"}
    spark.createDataFrame([(json.dumps(m),)], "manifest string").coalesce(1).write.text(f"{scratch_dir}/t2/_manifest")
    spark.read.parquet(f"{scratch_dir}/t/data").write.partitionBy("area_code").parquet(f"{scratch_dir}/t2/data")
    with pytest.raises(feature_store.FeatureTableError):
        feature_store.read_feature_table(spark, f"{scratch_dir}/t2")


def test_weather_parse_rejects_malformed_bodies(spark):
    def body(times, **arrays):
        hourly = {"time": times, **arrays}
        return json.dumps({"latitude": 1.0, "hourly": hourly})

    full = {v: [1.5, None] for v in weather.WEATHER_VARIABLES}
    good = body(["2024-01-01T00:00", "2024-01-01T01:00"], **full)
    texty = body(["2024-01-01T00:00"], **{**{v: [2] for v in weather.WEATHER_VARIABLES}, "cloud_cover": ["n/a"]})
    missing = body(["2024-01-01T00:00"], **{v: [1] for v in weather.WEATHER_VARIABLES if v != "precipitation"})
    repeated = body(["2024-01-01T00:00", "2024-01-01T00:00"], **full)
    rows = [(1, " Loc-WX0", "A", T, good), (2, "loc-wx0", "A", T, texty), (3, "loc-wx0", "A", T, missing),
            (4, "loc-wx0", "A", T, repeated), (5, "loc-wx0", "A", T, good[:40])]
    df = spark.createDataFrame(rows, "response_id bigint, location string, area_code string, requested_at timestamp_ntz, body string")
    parsed, rejected = weather.parse_weather_responses(df)
    got = {(r["response_id"], r["ts"]): r for r in parsed.collect()}
    assert set(got) == {(1, T), (1, T + dt.timedelta(hours=1)), (2, T)}
    assert got[(1, T)]["location"] == "loc-wx0" and got[(1, T)]["temperature_2m"] == 1.5
    assert got[(1, T + dt.timedelta(hours=1))]["temperature_2m"] is None
    assert got[(2, T)]["cloud_cover"] is None and got[(2, T)]["temperature_2m"] == 2.0
    reasons = {r["response_id"]: list(r["reasons"]) for r in rejected.collect()}
    assert reasons == {3: ["missing:precipitation"], 4: ["repeated_time"], 5: ["bad_json"]}


def test_csv_round_trip(spark, scratch_dir):
    rows = [("A", T, 1.25, None, True), ("A", T + dt.timedelta(hours=1), 0.1 + 0.2, 3.0, False), ("B", T, -1e-9, 2.0, None)]
    schema = StructType.fromDDL("area_code string, ts timestamp_ntz, price_eur_mwh double, load_mw double, is_imputed boolean")
    df = spark.createDataFrame(rows, schema)
    csv_io.export_series_csv(df, f"{scratch_dir}/csv")
    back, rejected = csv_io.load_series_csv(spark, f"{scratch_dir}/csv", schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert rejected.count() == 0
    text = spark.read.text(f"{scratch_dir}/csv/area_code=A").collect()
    assert any("2024-01-01T00:00:00Z" in r[0] for r in text)
