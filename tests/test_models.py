"""Learned jobs meet their held-out quality bars."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from tests.compare import duckdb_rows
from tripgraph.operators import models
from tripgraph.plans import trips
from tripgraph.plans.trips_sql import CURATED, readable


def test_customer_classifier_auc(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = trips.user_type_classifier(spark, folder).toPandas()
    labels = pd.DataFrame(
        duckdb_rows(folder, f"WITH {CURATED} SELECT trip_id, user_type = 'Customer' FROM trips WHERE user_type IN ('Subscriber', 'Customer') AND trip_id % 10 = 0"),
        columns=["trip_id", "customer"],
    )
    joined = labels.merge(scores, on="trip_id")
    assert len(joined) == len(labels) == len(scores)
    y, s = joined.customer.astype(int).values, joined.p_customer.values
    ranks = pd.Series(s).rank().values
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert ((s >= 0) & (s <= 1)).all() and auc >= 0.65


def test_demand_forecast_beats_station_means(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    forecast = trips.station_demand_forecast(spark, folder).toPandas()
    start = readable("start_time")
    hourly = pd.DataFrame(
        duckdb_rows(folder, f"""WITH {CURATED}
            SELECT start_station_id, date_trunc('hour', {start}) AS hour, count(*) AS n FROM trips
            WHERE start_station_id IS NOT NULL AND {start} IS NOT NULL GROUP BY ALL"""),
        columns=["station_id", "hour", "n"],
    )
    train = hourly[hourly.hour < pd.Timestamp("2031-07-25")]
    first = train.hour.min()
    hours = (pd.Timestamp("2031-07-25") - first) / pd.Timedelta(hours=1)
    means = (train.groupby("station_id").n.sum() / hours).rename("mean")
    assert set(forecast.station_id) == set(means.index)
    assert len(forecast) == 168 * len(means) and (forecast.predicted >= 0).all()
    actual = hourly[hourly.hour >= pd.Timestamp("2031-07-25")]
    merged = forecast.merge(actual, on=["station_id", "hour"], how="left").fillna({"n": 0}).join(means, on="station_id")
    sse = ((merged.predicted - merged.n) ** 2).sum()
    baseline = ((merged["mean"] - merged.n) ** 2).sum()
    assert sse <= 0.95 * baseline
    assert np.isfinite(sse)


def test_training_rows_are_spread_over_enough_tasks(spark):
    rows = spark.range(0, 1_000, numPartitions=1)
    spread = models.in_even_parts(rows, size=10)
    assert spread.rdd.getNumPartitions() == 100 and spread.count() == 1_000
    assert models.in_even_parts(rows, size=1_000).rdd.getNumPartitions() == 1
