"""Where taxis should wait for passengers: waits between rides and where taxis gather, by cell of the city grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.operators.quantiles import group_medians
from taxilens.operators.spatial import grid_cell, inside_area
from taxilens.plans.oracle_sql import TRIPS_CTE
from taxilens.plans.points import CELL_DEGREES, CITY_LAT, CITY_LON, pickup_dropoff_cell_flows
from taxilens.session import materialize

CELL = ["lat_cell", "lon_cell"]
MINUTE = 60_000_000
HOUR = 60 * MINUTE


def next_pickup_wait(trips: DataFrame) -> DataFrame:
    """Per cell: drop-offs, how many of them see a later pickup in the cell, and the median wait for it in minutes.

    Trips that lack a time or end before they start have no drop-off here, but their pickups count.

    Events are added up by cell and moment. Each drop-off looks for the next pickup within its hour first. If there is none, it takes the first
    pickup of the next hour that has one, from a table with one row for each hour. So a busy cell is spread over as many tasks as it has hours.
    """
    def event(kind: str, counted: Column) -> Column:
        lat, lon = F.col(f"{kind}_latitude"), F.col(f"{kind}_longitude")
        row, column = grid_cell(lat, lon, CITY_LAT[0], CITY_LON[0], CELL_DEGREES)
        is_pickup = kind == "pickup"
        return F.when(counted & inside_area(lat, lon, CITY_LAT, CITY_LON), F.struct(
            row.alias("lat_cell"), column.alias("lon_cell"), F.unix_micros(f"{kind}_datetime").alias("at"),
            F.lit(int(is_pickup)).alias("pickup"), F.lit(int(not is_pickup)).alias("dropoff")))

    both = F.array(event("pickup", F.col("pickup_datetime").isNotNull()), event("dropoff", F.col("dropoff_datetime") >= F.col("pickup_datetime")))
    events = trips.select(F.explode(both).alias("event")).where("event is not null").select("event.*").groupBy(*CELL, "at").agg(
        F.max("pickup").alias("pickup"), F.sum("dropoff").alias("dropoffs"))
    events = materialize(events.withColumn("hour", F.floor(F.col("at") / HOUR)), "cell-events")

    pickup_at = F.when(F.col("pickup") == 1, F.col("at"))
    later_hours = Window.partitionBy(*CELL).orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*CELL, "hour").agg(F.min(pickup_at).alias("first_pickup")).select(*CELL, "hour", F.min("first_pickup").over(later_hours).alias("next_hours"))
    later = Window.partitionBy(*CELL, "hour").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("same_hour", F.min(pickup_at).over(later)).where("dropoffs > 0").join(hours, [*CELL, "hour"])
    waits = found.groupBy(*CELL, (F.coalesce("same_hour", "next_hours") - F.col("at")).alias("wait")).agg(F.sum("dropoffs").alias("n"))
    waits = materialize(waits, "cell-waits")
    medians = group_medians(waits.where("wait is not null"), CELL, "wait", MINUTE)
    return waits.groupBy(*CELL).agg(F.sum("n").alias("dropoffs")).join(medians, CELL, "left").select(
        *CELL, "dropoffs", F.coalesce("n", F.lit(0)).alias("waits"), (F.col("median") / MINUTE).alias("median_minutes"))


def taxi_drift(trips: DataFrame, follow: float = 0.85, error: float = 1e-7) -> DataFrame:
    """Per cell: trips that start there, and the share of taxis that gathers there if each next ride starts where the last one ended.

    With chance ``follow`` a taxi's next cell is that of a random trip from its cell, else any cell; from a cell without trips it is always any
    cell. Moves are repeated until the shares are within the relative ``error`` of those that moves no longer change: a
    move brings any two distributions closer by ``follow``, which bounds what is still to come by the last change.

    Only the shares, one number for each of the grid's at most 3,000 cells, pass through the Spark driver after each move.
    """
    spark = trips.sparkSession
    cells = [F.struct(F.col(f"{end}_lat_cell").alias("lat_cell"), F.col(f"{end}_lon_cell").alias("lon_cell")) for end in ("from", "to")]
    flows = materialize(pickup_dropoff_cell_flows(trips).select(cells[0].alias("start"), cells[1].alias("end"), "trips"), "cell-flows")
    starts = flows.groupBy("start").agg(F.sum("trips").alias("pickups"))
    known = {tuple(r["cell"]): r["pickups"] for r in flows.select(F.explode(F.array("start", "end")).alias("cell")).distinct().join(
        starts.withColumnRenamed("start", "cell"), "cell", "left").collect()}
    moves = materialize(flows.join(starts, "start").select("start", "end", (F.col("trips") / F.col("pickups")).alias("chance")), "cell-moves")

    shares = {cell: 1 / len(known) for cell in known}
    change = 1.0
    while known and change * follow / (1 - follow) > error * min(shares.values()):
        now = spark.createDataFrame(list(shares.items()), "start struct<lat_cell int, lon_cell int>, share double")
        moved = {tuple(r["end"]): r["share"] for r in moves.join(F.broadcast(now), "start").groupBy("end").agg(F.sum(F.col("chance") * F.col("share")).alias("share")).collect()}
        anywhere = 1 - follow * sum(share for cell, share in shares.items() if known[cell])
        after = {cell: follow * moved.get(cell, 0.0) + anywhere / len(known) for cell in known}
        change, shares = sum(abs(after[c] - shares[c]) for c in known), after
    return spark.createDataFrame([(*cell, known[cell] or 0, share) for cell, share in shares.items()], "lat_cell int, lon_cell int, pickups bigint, taxi_share double")


# --- DuckDB statement of the result (used by the tests) ---

NEXT_PICKUP_WAIT_SQL = f"""WITH {TRIPS_CTE},
p AS (SELECT CAST(floor((pickup_latitude - 40.5) / 0.01) AS INTEGER) AS lat_cell, CAST(floor((pickup_longitude + 74.3) / 0.01) AS INTEGER) AS lon_cell, pickup_datetime AS at
      FROM trips WHERE pickup_datetime IS NOT NULL AND pickup_latitude >= 40.5 AND pickup_latitude < 41.0 AND pickup_longitude >= -74.3 AND pickup_longitude < -73.7),
d AS (SELECT CAST(floor((dropoff_latitude - 40.5) / 0.01) AS INTEGER) AS lat_cell, CAST(floor((dropoff_longitude + 74.3) / 0.01) AS INTEGER) AS lon_cell, dropoff_datetime AS at
      FROM trips WHERE dropoff_datetime >= pickup_datetime AND dropoff_latitude >= 40.5 AND dropoff_latitude < 41.0 AND dropoff_longitude >= -74.3 AND dropoff_longitude < -73.7)
SELECT d.lat_cell, d.lon_cell, count(*) AS dropoffs, count(p.at) AS waits, median(epoch_us(p.at) - epoch_us(d.at)) / 60000000 AS median_minutes
FROM d ASOF LEFT JOIN p ON d.lat_cell = p.lat_cell AND d.lon_cell = p.lon_cell AND d.at < p.at GROUP BY 1, 2"""
