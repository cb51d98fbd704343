"""Schemas for monthly trip files, whose column names and types drift from year to year."""

_SCHEMA_TEMPLATE = """
    VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count {count_type}, trip_distance double, RatecodeID {count_type},
    store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, payment_type bigint,
    fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double,
    {airport_fee} double, cbd_congestion_fee double
"""

SCHEMA_2025 = _SCHEMA_TEMPLATE.format(count_type="bigint", airport_fee="Airport_fee")

# Superset of the columns from all years, each with its widest type.
WIDEST_SCHEMA = _SCHEMA_TEMPLATE.format(count_type="double", airport_fee="airport_fee")
