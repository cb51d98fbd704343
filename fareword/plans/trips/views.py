"""SQL views of trips and zones, and predefined queries against them."""

from pyspark.sql import DataFrame

from fareword.plans.trips.features import with_features
from fareword.sources.views import run_sql

PASSENGER_STATS = """
    WITH occupied AS (
        SELECT CAST(passenger_count AS DOUBLE) AS party FROM trips WHERE passenger_count > 0
    )
    SELECT avg(party) AS avg_passengers, min(party) AS min_passengers, max(party) AS max_passengers
    FROM occupied
"""

# Also group by day_of_week so that trips with a null pickup time aren't merged into Saturday.
WEEKDAY_RANKING = """
    SELECT day_name, count(*) AS trips
    FROM trips
    GROUP BY day_of_week, day_name
    ORDER BY trips DESC, day_of_week
"""

# Pre-aggregate trips by zone pair to keep the joins small and avoid skewed keys.
TOP_ROUTES = """
    WITH zone_pairs AS (
        SELECT PULocationID, DOLocationID, count(*) AS trips,
               sum(trip_distance) AS miles, count(trip_distance) AS measured,
               sum(total_amount) AS paid, count(total_amount) AS billed
        FROM trips
        GROUP BY ALL
    ),
    boroughs AS (SELECT LocationID, Borough FROM zones WHERE Borough IS NOT NULL)
    SELECT origin.Borough AS pickup_borough,
           destination.Borough AS dropoff_borough,
           sum(trips) AS trips,
           try_divide(sum(miles), sum(measured)) AS avg_distance,
           try_divide(sum(paid), sum(billed)) AS avg_fare
    FROM zone_pairs
    JOIN boroughs AS origin ON origin.LocationID = PULocationID
    JOIN boroughs AS destination ON destination.LocationID = DOLocationID
    GROUP BY ALL
    ORDER BY trips DESC, pickup_borough, dropoff_borough
    LIMIT 10
"""


def run_trip_sql(
    query: str, trips: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    """Run a SQL query against the ``trips`` view and, if provided, the ``zones`` view.

    Both views remain registered in the session. ``trips`` adds the row key, duration and calendar
    columns to the source columns. These are only computed if the query references them.
    """
    views = {"trips": with_features(trips)}
    if zones is not None:
        views["zones"] = zones
    return run_sql(trips.sparkSession, query, **views)
