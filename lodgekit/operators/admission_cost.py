"""What first-come admission costs: accepted nights against the best choice of requests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _most_nights_fn():
    """The pass over one partition, built as a closure so executors receive it by value.

    Stays arrive by room and check-out. ``ends`` and ``most`` say how many nights can be sold up to
    a day; a day is listed only if it raises the number. The best that ends with a
    stay is the best up to its check-in and its own nights.
    """
    from bisect import bisect_right

    def fold(batches):
        room, ends, most = None, [], []
        for stays in batches:
            done = []
            for r, s, e in zip(stays["room_id"].tolist(), stays["s"].tolist(), stays["e"].tolist()):
                if r != room:
                    if room is not None:
                        done.append((room, most[-1]))
                    room, ends, most = r, [], []
                k = bisect_right(ends, s)
                nights = e - s + (most[k - 1] if k else 0)
                if not most or nights > most[-1]:
                    if ends and ends[-1] == e:
                        most[-1] = nights
                    else:
                        ends.append(e)
                        most.append(nights)
            yield pd.DataFrame(done, columns=["room_id", "best_nights"])
        if room is not None:
            yield pd.DataFrame([(room, most[-1])], columns=["room_id", "best_nights"])

    return fold


def most_nights(stays: DataFrame) -> DataFrame:
    """Per room the greatest number of nights (``best_nights``) that stays ``[start_date, end_date)`` without overlap can fill.

    Equal stays count once, so a room brings at most as many rows as its calendar has pairs of dates.
    """
    spans = stays.select("room_id", F.unix_date("start_date").alias("s"), F.unix_date("end_date").alias("e")).distinct()
    ordered = spans.repartition("room_id").sortWithinPartitions("room_id", "e", "s")
    return ordered.mapInPandas(_most_nights_fn(), "room_id bigint, best_nights bigint")


def first_come_cost(outcomes: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per room with an eligible request: nights accepted first come, nights of the best choice, and the revenue between them.

    ``outcomes`` are those of ``admit_bookings``; it marks as eligible what would be accepted alone.
    """
    eligible = outcomes.where("eligible")
    nights = F.when(F.col("status") == "accepted", F.datediff("end_date", "start_date")).otherwise(0)
    sold = eligible.groupBy("room_id").agg(F.count(F.lit(1)).alias("eligible_requests"), F.sum(nights).alias("accepted_nights"))
    prices = rooms.select(F.col("id").alias("room_id"), "price_per_night")
    lost = F.col("price_per_night") * (F.col("best_nights") - F.col("accepted_nights")).cast("decimal(10,0)")
    return (
        sold.join(most_nights(eligible), "room_id")
        .join(prices, "room_id")
        .select("room_id", "eligible_requests", "accepted_nights", "best_nights", lost.cast("decimal(20,2)").alias("lost_revenue"))
    )
