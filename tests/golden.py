"""Hand-sized tables for golden cases. Names and values are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def d(s):
    return dt.date.fromisoformat(s)


def tables(spark):
    users = spark.createDataFrame(
        [(1, "Ada", "ada@example.test", "x", "admin", T0), (2, "Bo", "bo@example.test", "x", "user", T0),
         (3, "Cem", "cem@example.test", "x", "user", T0)],
        "id bigint, name string, email string, password string, role string, created_at timestamp",
    )
    hotels = spark.createDataFrame(
        [(1, "Harbour House", "Istanbul, TR", None, T0), (2, "Old Town Inn", "ISTANBUL", "old", T0),
         (3, "Lake Lodge", "Ankara", "", T0), (4, "Empty Annex", "Istanbul", None, T0)],
        "id bigint, name string, location string, description string, created_at timestamp",
    )
    rooms = spark.createDataFrame(
        [(1, 1, "101", "Standard", D("100.00"), 2, T0), (2, 1, "102", "Deluxe", D("100.10"), 4, T0),
         (3, 2, "1A", "Suite", D("102.50"), 2, T0), (4, 3, "7", "Single", D("50.00"), 1, T0)],
        "id bigint, hotel_id bigint, room_number string, type string, price_per_night decimal(10,2), capacity int, created_at timestamp",
    )
    bookings = spark.createDataFrame(
        [(1, 2, 1, d("2024-07-15"), d("2024-07-20"), D("500.00"), T0),
         (2, 3, 2, d("2024-07-24"), d("2024-08-03"), D("1001.00"), T0),
         (3, 2, 3, d("2024-06-28"), d("2024-07-03"), D("512.50"), T0)],
        "id bigint, user_id bigint, room_id bigint, start_date date, end_date date, total_price decimal(10,2), created_at timestamp",
    )
    comments = spark.createDataFrame(
        [("c1", 1, 2, "fine", '{"cleanliness":5,"location":4,"service":3,"value_for_money":4}', T0),
         ("c2", 1, 3, "ok", '{"cleanliness":4,"location":"5","service":true}', T0),
         ("c3", 2, 2, " ", "{}", T0), ("c4", 99, 2, "odd", '{"cleanliness":11}', T0),
         ("c5", None, 2, "no hotel", '{"cleanliness":1}', T0), ("c6", 2, 3, "list", "[4, 5]", T0)],
        "_id string, hotel_id bigint, user_id bigint, comment_text string, ratings string, created_at timestamp",
    )
    return users, hotels, rooms, bookings, comments


def booking_requests(spark):
    rows = [
        (1, 2, 4, "2024-08-01", "2024-08-05"), (2, 3, 4, "2024-08-04", "2024-08-08"),
        (3, 3, 4, "2024-08-07", "2024-08-10"), (4, 2, 4, "2024-08-05", "2024-08-07"),
        (5, 2, 1, "2024-07-19", "2024-07-21"), (6, 2, 99, "2024-08-01", "2024-08-02"),
        (7, 2, 99, "2024-08-02", "2024-08-02"), (8, 2, 0, "2024-08-01", "2024-08-02"),
        (9, None, 4, "2024-09-01", "2024-09-02"), (10, 77, 3, "2024-09-01", "2024-09-02"),
        (11, 2, 3, "2024-02-30", "2024-03-02"), (12, 2, 3, " 2024-09-05", "2024-09-06"),
        (13, 2, 3, "", "2024-09-06"), (2, 3, 4, "2024-08-04", "2024-08-08"),
    ]
    return spark.createDataFrame(
        [(rid, T0 + dt.timedelta(minutes=rid), u, r, s, e) for rid, u, r, s, e in rows],
        "request_id bigint, ts timestamp, user_id bigint, room_id bigint, start_date string, end_date string",
    )
