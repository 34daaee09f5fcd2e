import json

from gridcast.operators import scoring

FEATURES = list(scoring.MODEL_FEATURES)


def body(**changes):
    row = {f: 1.0 for f in FEATURES}
    row.update({"hour": 1, "is_holiday": 0, "month": 3, "week_of_year": 10, "day_of_week": 2})
    for k, v in changes.items():
        if v is KeyError:
            row.pop(k)
        else:
            row[k] = v
    return json.dumps(row)


def errors_of(spark, bodies, max_rows=1000):
    rows = [(1, i, "A", None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, row_no int, area_code string, received_at timestamp_ntz, body string")
    out = scoring.validate_feature_rows(df, max_rows=max_rows).orderBy("row_no").collect()
    return [list(r["errors"]) for r in out]


def test_each_rule(spark):
    # Feature rows below are made up for the test.
    cases = [
        body(),
        body(hour=None),
        body(hour="1"),
        body(hour=24),
        body(hour=23, timestamp="2024-01-01T10:00:00Z"),
        body(timestamp="2024-01-01T10:00:00"),
        body(is_holiday=True),
        body(lag_1h=KeyError),
        body(price_eur_mwh=3.0),
        body(month=13, hour="x"),
        '{"hour": 1, "lag_1h": ',
        "[1, 2]",
        body().replace('"lag_2h": 1.0', '"lag_2h": NaN'),
        body().replace('"lag_3h": 1.0', '"lag_3h": Infinity'),
        body() + " trailing",
        body() + " \n",
        body(timestamp="2024-01-01T10:00:00+0100"),
        body(timestamp="2024-01-01T10:00+01"),
    ]
    got = errors_of(spark, cases)
    assert got[0] == []
    assert got[1] == ["not_number:hour"]
    assert got[2] == ["not_number:hour"]
    assert got[3] == ["out_of_range:hour"]
    assert got[4] == []
    assert got[5] == ["bad_timestamp"]
    assert got[6] == []
    assert got[7] == ["missing:lag_1h"]
    assert got[8] == ["extra:price_eur_mwh"]
    assert got[9] == ["not_number:hour", "out_of_range:month"]
    assert got[10] == ["bad_json"]
    assert got[11] == ["bad_json"]
    assert got[12] == ["not_number:lag_2h"]
    assert got[13] == ["not_number:lag_3h"]
    assert got[14] == ["bad_json"]
    assert got[15] == got[16] == got[17] == []


def test_batch_size_counts_distinct_rows(spark):
    rows = [body()] * 3
    got = errors_of(spark, rows, max_rows=2)
    assert got == [["batch_too_large"]] * 3
    df = spark.createDataFrame([(1, 0, "A", None, body())] * 3, "request_id bigint, row_no int, area_code string, received_at timestamp_ntz, body string")
    out = scoring.validate_feature_rows(df, max_rows=2).collect()
    assert len(out) == 1 and out[0]["valid"]
