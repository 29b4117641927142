"""Learned trip models, trained and applied with Spark ML.

Training and scoring are distributed: features are JVM column expressions,
``VectorAssembler`` builds vectors per partition and the estimators aggregate
partial statistics across tasks. Held-out trips (``trip_id % 10 == 0``) are
never used for training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.times import clock_hour, readable_time
from tripgraph.operators.usage import haversine_km
from tripgraph.session import cut_lineage

TRAINING_ROWS = 1_000_000  # trips whose feature vectors one task keeps while a model is fitted


def in_even_parts(rows: DataFrame, size: int = TRAINING_ROWS) -> DataFrame:
    """``rows`` in parts of about ``size``, if there are more of them than the cluster has cores.

    Files are read in parts of even size on disk. Well-compressed ones hold so
    many rows that their feature vectors would overload a task.
    """
    parts = -(-rows.count() // size)
    return rows.repartition(parts) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows


def held_out() -> Column:
    """Trips kept out of training and scored: ``trip_id % 10 == 0``."""
    return F.col("trip_id") % 10 == 0


def _start_features(trips: DataFrame) -> DataFrame:
    """Features known when a trip starts (plus where it is going)."""
    start = readable_time("start_time")
    coords = [
        F.col("start_station_latitude"),
        F.col("start_station_longitude"),
        F.col("stop_station_latitude"),
        F.col("stop_station_longitude"),
    ]
    usable = F.lit(True)
    for c in coords:
        usable = usable & c.isNotNull() & (c != 0)
    km = F.when(usable, haversine_km(*coords))
    same = F.col("start_station_id").eqNullSafe(F.col("stop_station_id"))
    return trips.select(
        "*",
        start.alias("_start"),
        F.hour(start).alias("hour"),
        (F.dayofweek(start) - 1).alias("weekday"),
        F.coalesce(F.dayofweek(start).isin(1, 7).cast("double"), F.lit(0.0)).alias("weekend"),
        F.coalesce(F.log1p(km), F.lit(0.0)).alias("log_km"),
        km.isNull().cast("double").alias("no_km"),
        same.cast("double").alias("round_trip"),
        F.coalesce((F.col("user_type") == "Customer").cast("double"), F.lit(0.0)).alias("customer"),
        F.col("user_type").isNull().cast("double").alias("no_user_type"),
        F.coalesce((F.col("gender") == 0).cast("double"), F.lit(1.0)).alias("gender_unknown"),
        F.coalesce(F.col("birth_year").cast("double"), F.lit(1980.0)).alias("birth_year_f"),
        (F.col("birth_year").isNull() | F.col("birth_year").isin(1969, 1888, 1899, 1900)).cast("double").alias("birth_placeholder"),
    )


def _time_encoders(prefix: str) -> list:
    return [OneHotEncoder(inputCols=["hour", "weekday"], outputCols=[f"{prefix}_hour", f"{prefix}_weekday"], handleInvalid="keep")]


def predict_durations(trips: DataFrame) -> DataFrame:
    """``(trip_id, predicted_duration)`` for usable held-out trips.

    Usable: duration in 61..21600 s, readable start, both station ids. The
    model is a linear regression of log duration on log distance, round trip,
    rider, time of day and day of week.
    """
    data = _start_features(trips).filter(
        F.col("trip_duration").between(61, 21600)
        & F.col("_start").isNotNull()
        & F.col("start_station_id").isNotNull()
        & F.col("stop_station_id").isNotNull()
    ).withColumn("label", F.log(F.col("trip_duration").cast("double")))
    features = ["log_km", "no_km", "round_trip", "customer", "no_user_type", "weekend", "gender_unknown", "d_hour", "d_weekday"]
    pipeline = Pipeline(
        stages=[
            *_time_encoders("d"),
            VectorAssembler(inputCols=features, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(data.filter(~held_out()))
    scored = model.transform(data.filter(held_out()))
    return scored.select("trip_id", F.exp("prediction").alias("predicted_duration"))


def predict_customers(trips: DataFrame) -> DataFrame:
    """``(trip_id, p_customer)`` for held-out trips labelled Subscriber or Customer.

    Logistic regression on duration, distance, speed, round trip, time of
    day, day of week and rider profile fields.
    """
    labelled = trips.filter(F.col("user_type").isin("Subscriber", "Customer"))
    label = (F.col("user_type") == "Customer").cast("double")
    # The features must not see the rider type, which is the label here.
    data = _start_features(labelled.withColumns({"label": label, "user_type": F.lit(None).cast("string")}))
    duration = F.col("trip_duration").cast("double")
    data = data.withColumns(
        {
            "log_duration": F.coalesce(F.log1p(F.greatest(duration, F.lit(0.0))), F.lit(6.0)),
            "no_duration": F.col("trip_duration").isNull().cast("double"),
            "hour": F.coalesce(F.col("hour"), F.lit(24)),
            "weekday": F.coalesce(F.col("weekday"), F.lit(7)),
        }
    )
    data = data.withColumn("log_speed", F.col("log_km") - F.col("log_duration"))
    features = [
        "log_duration", "no_duration", "log_km", "no_km", "log_speed", "round_trip", "weekend",
        "gender_unknown", "birth_year_f", "birth_placeholder", "c_hour", "c_weekday",
    ]
    pipeline = Pipeline(
        stages=[
            *_time_encoders("c"),
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50),
        ]
    )
    inputs = ["label", "hour", "weekday", *(name for name in features if not name.startswith("c_"))]
    model = pipeline.fit(in_even_parts(data.filter(~held_out()).select(*inputs)))
    scored = model.transform(data.filter(held_out()))
    return scored.select("trip_id", vector_to_array("probability")[1].alias("p_customer"))


def forecast_hourly_departures(trips: DataFrame, train_until: str, horizon_hours: int = 168) -> DataFrame:
    """``(station_id, hour, predicted)`` for every station seen in training, over the horizon.

    Seasonal profile: a station's mean hourly count in training times the
    network-wide ratio of that hour of the week to the mean hour. Aggregates
    only; the forecast grid is generated per station with ``sequence``.
    """
    start = readable_time("start_time")
    # Written once: the steps below read the counts several times, never the trips.
    hourly = cut_lineage(
        trips.select("start_station_id", clock_hour(start).alias("hour"))
        .filter(F.col("start_station_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("start_station_id", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cutoff = F.to_timestamp_ntz(F.lit(train_until))
    train = hourly.filter(F.col("hour") < cutoff)
    span = train.agg(F.min("hour").alias("first")).first()["first"]
    if span is None:
        return trips.sparkSession.createDataFrame([], "station_id bigint, hour timestamp_ntz, predicted double")
    hours_in_training = train.agg(
        F.timestamp_diff("HOUR", F.lit(span), cutoff).alias("h")
    ).first()["h"]
    how = (F.dayofweek("hour") - 1) * 24 + F.hour("hour")
    per_station = train.groupBy("start_station_id").agg((F.sum("n") / F.lit(float(hours_in_training))).alias("rate"))
    weeks = max(hours_in_training / 168.0, 1.0)
    profile = train.groupBy(how.alias("how")).agg((F.sum("n") / F.lit(weeks)).alias("at_how"))
    mean_hour = train.agg((F.sum("n") / F.lit(float(hours_in_training))).alias("m")).first()["m"]
    profile = profile.select("how", (F.col("at_how") / F.lit(mean_hour)).alias("factor"))
    grid = per_station.select(
        F.col("start_station_id").alias("station_id"),
        "rate",
        F.explode(
            F.sequence(cutoff, cutoff + F.make_dt_interval(F.lit(0), F.lit(horizon_hours - 1)), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour"),
    )
    grid = grid.withColumn("how", (F.dayofweek("hour") - 1) * 24 + F.hour("hour"))
    # The profile has at most 168 rows, so broadcasting it is bounded.
    return grid.join(F.broadcast(profile), "how", "left").select(
        "station_id", "hour", (F.col("rate") * F.coalesce("factor", F.lit(1.0))).alias("predicted")
    )


def station_zones(trips: DataFrame, docks: DataFrame, zones: int = 20, seed: int = 7) -> DataFrame:
    """Rebalancing zones: stations grouped by position and by where their riders go.

    Each station (by id) is described by its catalog position and the
    trip-weighted mean position of its destinations, both standardised, so
    stations that are close and exchange riders fall together. K-means
    (Spark ML, distributed Lloyd iterations) assigns ``zones`` groups.
    A station without departures to the catalog goes by its position alone.
    Output: ``station_id, station_name, zone, departures, in_zone_share``, the
    last being the share of the station's departures that stay in its zone,
    NULL without departures.
    """
    places = docks.select("station_id", "station_name", "latitude", "longitude")
    rides = trips.filter(F.col("start_station_id").isNotNull() & F.col("stop_station_id").isNotNull())
    dest = places.select(F.col("station_id").alias("stop_station_id"), F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lon"))
    flows = rides.groupBy("start_station_id", "stop_station_id").agg(F.count(F.lit(1)).alias("n"))
    reach = (
        flows.join(dest, "stop_station_id")
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            (F.sum(F.col("d_lat") * F.col("n")) / F.sum("n")).alias("dest_lat"),
            (F.sum(F.col("d_lon") * F.col("n")) / F.sum("n")).alias("dest_lon"),
            F.sum("n").alias("departures"),
        )
    )
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    stations = places.join(reach, "station_id", "left").select(
        "station_id", "station_name", F.coalesce("departures", F.lit(0)).alias("departures"),
        lat.alias("lat"), lon.alias("lon"),
        F.coalesce("dest_lat", lat).alias("dest_lat"), F.coalesce("dest_lon", lon).alias("dest_lon"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["lat", "lon", "dest_lat", "dest_lon"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(k=zones, seed=seed, featuresCol="features", predictionCol="zone"),
        ]
    )
    assigned = pipeline.fit(stations).transform(stations).select("station_id", "station_name", "departures", "zone")
    zone_of = assigned.select(F.col("station_id").alias("stop_station_id"), F.col("zone").alias("stop_zone"))
    kept = (
        flows.join(zone_of, "stop_station_id")
        .join(assigned.select(F.col("station_id").alias("start_station_id"), "zone"), "start_station_id")
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.sum(F.when(F.col("zone") == F.col("stop_zone"), F.col("n")).otherwise(0)).alias("inside"))
    )
    return assigned.join(kept, "station_id", "left").select(
        "station_id", "station_name", F.col("zone").cast("int").alias("zone"), "departures",
        F.try_divide(F.coalesce("inside", F.lit(0)), "departures").alias("in_zone_share"),
    )
