"""Erases deleted accounts from every table that knows them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.events import message_user

#: The tables with rows of accounts.
TABLES = [
    "users", "bookings", "comments", "booking_requests", "search_log", "catalog_changes", "comment_requests",
    "registrations", "login_attempts", "booking_events",
]


def _owner(table: str) -> tuple[str, Column]:
    """What a row of ``table`` names its account by, ``user_id`` or ``email``, and where it does so."""
    if table == "users":
        return "user_id", F.col("id")
    if table in ("registrations", "login_attempts"):
        return "email", F.col("email")
    if table == "booking_events":
        return "user_id", message_user(F.col("value"))
    return "user_id", F.col("user_id")


def erase_accounts(tables: dict[str, DataFrame], accounts: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Returns the number of rows per account and table (``user_id, table_name, row_count``), and the tables without them.

    ``accounts`` has the ``user_id`` and ``email`` of each account to erase, once. Emails must be equal byte for
    byte. Queue messages that are not well formed belong to nobody, and free text is not searched.
    """
    counts, left = [], {}
    for name, rows in tables.items():
        key, owner = _owner(name)
        named = rows.withColumn("_owner", owner)
        known = accounts.where(F.col(key).isNotNull()).select(F.col(key).alias("_owner"), F.col("user_id").alias("_user"))
        # Rows are counted per owner first, so that a busy account is not one task.
        per_owner = named.groupBy("_owner").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(per_owner.join(known, "_owner").select(F.col("_user").alias("user_id"), F.lit(name).alias("table_name"), "row_count"))
        left[name] = named.join(known, "_owner", "left_anti").select(rows.columns)
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    return every, left
