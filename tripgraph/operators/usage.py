"""Station and bike usage: counts, sums and profiles over curated trips.

Every operator here is one or two partial aggregates: map tasks combine rows
before the shuffle, so a station or bike with a large share of the trips does
not overload a reducer. Station names compare exactly (case, spaces and
Unicode form matter); a NULL name or id is never a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.functions.times import clock_hour, readable_time, seconds_between
from tripgraph.operators.ordering import running_sum

EARTH_RADIUS_KM = 6371.0


def _both_ends(trips: DataFrame, start: str, stop: str, name: str) -> DataFrame:
    """One row per trip end: ``name``, ``dep`` (1 at the start) and ``arr`` (1 at the stop)."""
    return (
        trips.select(
            F.explode(
                F.array(
                    F.struct(F.col(start).alias(name), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                    F.struct(F.col(stop).alias(name), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
                )
            ).alias("_end")
        )
        .select("_end.*")
        .filter(F.col(name).isNotNull())
    )


def station_traffic(trips: DataFrame) -> DataFrame:
    """Trips departing from and arriving at each station name.

    A station seen at one end only gets 0 at the other; a trip returning to its
    own station counts once in each column; a NULL end is skipped while the
    other end still counts. One aggregate, no join.
    """
    ends = _both_ends(trips, "start_station_name", "stop_station_name", "station")
    return ends.groupBy("station").agg(
        F.sum("dep").cast("long").alias("num_departure_trips"),
        F.sum("arr").cast("long").alias("num_arrival_trips"),
    )


def station_traffic_by_id(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Departures and arrivals per station id, labelled with the catalog name.

    Name variants of one station merge because names in trips are ignored.
    The catalog has one row per station, so the label join is a lookup.
    """
    ends = _both_ends(trips, "start_station_id", "stop_station_id", "station_id")
    counts = ends.groupBy("station_id").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
    )
    catalog = docks.select("station_id", "station_name")
    return counts.join(catalog, "station_id", "left").select(
        "station_id", "station_name", "departures", "arrivals"
    )


def station_catalog_check(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Trip (station id, name) pairs whose id is unknown or whose name differs from the catalog."""
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name")),
                F.struct(F.col("stop_station_id").alias("station_id"), F.col("stop_station_name").alias("station_name")),
            )
        ).alias("e")
    ).select("e.*").filter(F.col("station_id").isNotNull())
    uses = ends.groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("uses"))
    catalog = docks.select("station_id", F.col("station_name").alias("catalog_name"))
    joined = uses.join(catalog, "station_id", "left")
    return joined.filter(
        F.col("catalog_name").isNull() | ~F.col("station_name").eqNullSafe(F.col("catalog_name"))
    ).select("station_id", "station_name", "catalog_name", "uses")


def top_bikes(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` bikes with the largest total recorded ride time.

    ``totalTime`` sums non-NULL durations as recorded (negative included) and
    ``numTrips`` counts them. Ties go to the lower ``bike_id``; NULL totals
    rank last. The final sort is a top-k, so only ``n`` rows per task move.
    """
    per_bike = (
        trips.filter(F.col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(
            F.sum("trip_duration").cast("long").alias("totalTime"),
            F.count("trip_duration").alias("numTrips"),
        )
    )
    return per_bike.orderBy(F.col("totalTime").desc_nulls_last(), F.col("bike_id").asc()).limit(n)


def route_flows(trips: DataFrame) -> DataFrame:
    """Trip count, total and mean recorded duration per directed station route."""
    return (
        trips.filter(F.col("start_station_name").isNotNull() & F.col("stop_station_name").isNotNull())
        .groupBy("start_station_name", "stop_station_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_duration").cast("long").alias("total_duration"),
            F.avg("trip_duration").alias("avg_duration"),
        )
    )


def top_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most ridden routes, ranked 1..n; ties by the two names."""
    flows = (
        trips.filter(F.col("start_station_name").isNotNull() & F.col("stop_station_name").isNotNull())
        .groupBy("start_station_name", "stop_station_name")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = flows.orderBy(
        F.col("trips").desc(), F.col("start_station_name"), F.col("stop_station_name")
    ).limit(n)
    # ``top`` holds at most n rows, so the rank window runs on n rows.
    order = Window.orderBy(F.col("trips").desc(), "start_station_name", "stop_station_name")
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "start_station_name",
        "stop_station_name",
        "trips",
    )


def hourly_station_departures(trips: DataFrame) -> DataFrame:
    """Departures per station name and clock hour (start time truncated, no zone)."""
    start = readable_time("start_time")
    return (
        trips.select(F.col("start_station_name").alias("station"), clock_hour(start).alias("hour"))
        .filter(F.col("station").isNotNull() & F.col("hour").isNotNull())
        .groupBy("station", "hour")
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def daily_station_balance(trips: DataFrame) -> DataFrame:
    """Daily departures, arrivals and net gain per station name.

    A departure is dated by its start, an arrival by its stop.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_name").alias("station"),
                    F.to_date(readable_time("start_time")).alias("day"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("stop_station_name").alias("station"),
                    F.to_date(readable_time("stop_time")).alias("day"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("e")
    ).select("e.*").filter(F.col("station").isNotNull() & F.col("day").isNotNull())
    return ends.groupBy("station", "day").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
        (F.sum("arr") - F.sum("dep")).cast("long").alias("net"),
    )


def bike_daily_usage(trips: DataFrame) -> DataFrame:
    """Trips and ride seconds per bike per start day."""
    return (
        trips.select("bike_id", F.to_date(readable_time("start_time")).alias("day"), "trip_duration")
        .filter(F.col("bike_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("bike_id", "day")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_duration").cast("long").alias("ride_seconds"))
    )


def round_trips(trips: DataFrame) -> DataFrame:
    """Per start station: trips, those returning to it, and their share."""
    back = F.col("stop_station_name").eqNullSafe(F.col("start_station_name"))
    counts = (
        trips.filter(F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("station"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(back).alias("round_trips"))
    )
    return counts.withColumn("share", F.col("round_trips") / F.col("trips"))


def user_type_mix_by_station(trips: DataFrame) -> DataFrame:
    """Per start station: trips by subscribers, customers and anyone else."""
    kind = F.col("user_type")
    return (
        trips.filter(F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("station"))
        .agg(
            F.count_if(kind.eqNullSafe(F.lit("Subscriber"))).alias("subscriber_trips"),
            F.count_if(kind.eqNullSafe(F.lit("Customer"))).alias("customer_trips"),
            F.count_if(~kind.eqNullSafe(F.lit("Subscriber")) & ~kind.eqNullSafe(F.lit("Customer"))).alias(
                "other_trips"
            ),
        )
    )


def age_band(birth_year: Column, as_of_year: int = 2031, lowest: int = 1920, highest: int = 2015) -> Column:
    """Ten-year age band ``lo-hi`` at ``as_of_year``; ``unknown`` outside the plausible birth years."""
    age = F.lit(as_of_year) - birth_year
    lo = F.floor(age / 10) * 10
    return F.when(
        birth_year.isNull() | (birth_year < lowest) | (birth_year > highest), F.lit("unknown")
    ).otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))


def rider_age_profile(trips: DataFrame, as_of_year: int = 2031) -> DataFrame:
    """Trips per rider type (NULL as ``unknown``) and ten-year age band."""
    return trips.groupBy(
        F.coalesce(F.col("user_type"), F.lit("unknown")).alias("user_type"),
        age_band(F.col("birth_year"), as_of_year).alias("band"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per whole minute of recorded duration; 60 is an hour or more, -1 negative."""
    d = F.col("trip_duration")
    bucket = F.when(d < 0, F.lit(-1)).when(d >= 3600, F.lit(60)).otherwise(F.floor(d / 60)).cast("int")
    return (
        trips.filter(d.isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def busiest_hours(trips: DataFrame) -> DataFrame:
    """Trips per hour of day, split into weekdays and weekends."""
    start = readable_time("start_time")
    weekend = F.dayofweek(start).isin(1, 7)
    return (
        trips.select(
            F.when(weekend, F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
            F.hour(start).alias("hour"),
            start.alias("_start"),
        )
        .filter(F.col("_start").isNotNull())
        .groupBy("day_type", "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def bike_fleet_summary(trips: DataFrame) -> DataFrame:
    """Per bike: trips, ride seconds, first readable start, last readable stop, stations visited."""
    bikes = trips.filter(F.col("bike_id").isNotNull())
    main = bikes.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_duration").cast("long").alias("ride_seconds"),
        F.min(readable_time("start_time")).alias("first_start"),
        F.max(readable_time("stop_time")).alias("last_stop"),
    )
    names = (
        bikes.select("bike_id", F.explode(F.array("start_station_name", "stop_station_name")).alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
        .groupBy("bike_id")
        .agg(F.count(F.lit(1)).alias("stations"))
    )
    return main.join(names, "bike_id", "left").select(
        "bike_id", "trips", "ride_seconds", "first_start", "last_stop",
        F.coalesce("stations", F.lit(0)).alias("stations"),
    )


def hub_share_by_day(trips: DataFrame) -> DataFrame:
    """Daily share of departures from the busiest start station overall.

    The busiest station (most trips, ties to the lower id) is one scalar,
    found by an aggregate and brought to the Spark driver as a literal.
    """
    dated = trips.select(
        "start_station_id", F.to_date(readable_time("start_time")).alias("day")
    ).filter(F.col("day").isNotNull() & F.col("start_station_id").isNotNull())
    per_day = dated.groupBy("day", "start_station_id").agg(F.count(F.lit(1)).alias("n"))
    busiest = (
        per_day.groupBy("start_station_id")
        .agg(F.sum("n").alias("n"))
        .agg(F.max(F.struct(F.col("n"), -F.col("start_station_id"))).alias("m"))
        .first()
    )
    if busiest is None or busiest["m"] is None:
        return per_day.sparkSession.createDataFrame(
            [], "day date, hub_station_id bigint, trips bigint, hub_trips bigint, share double"
        )
    hub = -busiest["m"][1]
    is_hub = F.col("start_station_id") == F.lit(hub)
    out = per_day.groupBy("day").agg(
        F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(is_hub, F.col("n"))), F.lit(0)).alias("hub_trips")
    )
    return out.select(
        "day",
        F.lit(hub).cast("long").alias("hub_station_id"),
        F.col("trips").cast("long").alias("trips"),
        F.col("hub_trips").cast("long").alias("hub_trips"),
        (F.col("hub_trips") / F.col("trips")).alias("share"),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def trip_distance(trips: DataFrame) -> DataFrame:
    """Straight-line distance and average speed of trips with usable coordinates."""
    coords = [
        "start_station_latitude",
        "start_station_longitude",
        "stop_station_latitude",
        "stop_station_longitude",
    ]
    usable = F.lit(True)
    for c in coords:
        usable = usable & F.col(c).isNotNull() & (F.col(c) != 0)
    dist = haversine_km(*[F.col(c) for c in coords])
    d = F.col("trip_duration")
    return trips.filter(usable).select(
        "trip_id",
        dist.alias("distance_km"),
        F.when(d > 0, dist / (d / F.lit(3600.0))).alias("speed_kmh"),
    )


def duration_mismatch(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Trips whose recorded duration differs from stop minus start by more than the tolerance."""
    elapsed = seconds_between(readable_time("start_time"), readable_time("stop_time"))
    return (
        trips.select("trip_id", "trip_duration", elapsed.alias("elapsed_seconds"))
        .filter(F.col("trip_duration").isNotNull() & F.col("elapsed_seconds").isNotNull())
        .filter(F.abs(F.col("trip_duration") - F.col("elapsed_seconds")) > tolerance_seconds)
    )


def station_occupancy_swing(trips: DataFrame) -> DataFrame:
    """Per station name and day: highest and lowest running bike balance from trips alone.

    Events are arrivals (+1, at readable stop) and departures (-1, at readable
    start), walked in time order per (station, day) with arrivals first at
    equal times, from 0 each day. The running balance of an event is the
    global running total minus the total just before its group's first event,
    so groups are never gathered into one task: the final step is a partial
    aggregate per (station, day).
    """
    events = trips.select(
        "trip_id",
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_name").alias("station"),
                    readable_time("start_time").alias("at"),
                    F.lit(1).alias("kind"),
                    F.lit(-1).alias("delta"),
                ),
                F.struct(
                    F.col("stop_station_name").alias("station"),
                    readable_time("stop_time").alias("at"),
                    F.lit(0).alias("kind"),
                    F.lit(1).alias("delta"),
                ),
            )
        ).alias("e"),
    ).select("trip_id", "e.*")
    events = events.filter(F.col("station").isNotNull() & F.col("at").isNotNull()).withColumn(
        "day", F.to_date("at")
    )
    walked = running_sum(events, ["station", "day", "at", "kind", "trip_id"], "delta", "_run", "_row")
    per_day = walked.groupBy("station", "day").agg(
        F.max("_run").alias("_hi"),
        F.min("_run").alias("_lo"),
        F.min(F.struct(F.col("_row"), (F.col("_run") - F.col("delta")).alias("base"))).alias("_first"),
    )
    base = F.col("_first.base")
    return per_day.select(
        "station",
        "day",
        F.greatest(F.lit(0).cast("long"), F.col("_hi") - base).alias("max_balance"),
        F.least(F.lit(0).cast("long"), F.col("_lo") - base).alias("min_balance"),
    )
