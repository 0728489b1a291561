import datetime as dt

import numpy as np

from tessera import api


def test_quantile_bins_right_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]], "x double")
    got = {r.x: r.bin for r in api.quantile_bins(df, "x", 5).collect()}
    edges = np.quantile([1, 2, 2, 3, 4, 5, 6, 7, 8, 9], [0.2, 0.4, 0.6, 0.8])
    for x, b in got.items():
        assert b == 1 + int(np.sum(x > edges))


def test_resample_weeks_end_on_sunday_and_fill_zero(spark):
    rows = [(dt.datetime(2024, 1, 1, 10),), (dt.datetime(2024, 1, 7, 23),), (dt.datetime(2024, 1, 22, 1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = sorted((r.period, r.value) for r in api.resample(df, "ts", "week").collect())
    assert got == [(dt.date(2024, 1, 7), 2), (dt.date(2024, 1, 14), 0), (dt.date(2024, 1, 21), 0),
                   (dt.date(2024, 1, 28), 1)]


def test_time_series_split_blocks(spark):
    df = spark.createDataFrame([(i,) for i in range(23)], "t int")
    got = api.time_series_split(df, ["t"], 4).toPandas()
    b = 23 // 5
    for i in range(1, 5):
        f = got[got.fold == i]
        assert sorted(f[f.part == "train"].t) == list(range(i * b))
        assert sorted(f[f.part == "test"].t) == list(range(i * b, (i + 1) * b))


def test_roc_area_equals_rank_auc(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.random(300), 2)
    y = (rng.random(300) < s).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, score double")
    area = api.roc_curve(df, "label", "score").first()["auc"]
    rank = api.auc_table(df, "label", "score").first()["auc"]
    assert abs(area - rank) < 1e-12


def test_undersample_balances_classes(spark):
    df = spark.createDataFrame([(f"k{i}", int(i % 5 == 0)) for i in range(200)], "key string, label int")
    got = api.undersample(df, "label", "key").groupBy("label").count().collect()
    assert sorted(r["count"] for r in got) == [40, 40]
