"""Small cases of rules that the given tables seldom meet."""

from pyspark.sql import functions as F

from lodgekit.functions.jsonvals import json_number, parsed
from lodgekit.operators.bookings import admit_bookings


def test_last_value_of_a_repeated_json_key_counts(spark):
    row = spark.range(1).select(F.lit('{"service": 1, "service": 4}').alias("text"))
    assert row.select(json_number(parsed(F.col("text")), "service")).first()[0] == 4.0


def test_stays_of_a_missing_room_conflict_before_it_is_reported(spark):
    requests = spark.sql(
        """SELECT * FROM VALUES
        (1L, TIMESTAMP'2024-01-01 00:00:00', 1L, 9L, '2024-07-02', '2024-07-04'),
        (2L, TIMESTAMP'2024-01-01 00:00:01', 1L, 9L, '2024-07-08', '2024-07-09')
        AS t(request_id, ts, user_id, room_id, start_date, end_date)"""
    )
    users = spark.sql("SELECT 1L AS id")
    rooms = spark.sql("SELECT 1L AS id, CAST(50 AS DECIMAL(10,2)) AS price_per_night")
    bookings = spark.sql("SELECT 5L AS id, 9L AS room_id, DATE'2024-07-01' AS start_date, DATE'2024-07-05' AS end_date")
    got = {r.request_id: r.status for r in admit_bookings(requests, users, rooms, bookings).collect()}
    assert got == {1: "conflict", 2: "room_not_found"}
