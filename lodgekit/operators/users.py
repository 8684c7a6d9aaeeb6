"""Account lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def users_by_email(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Resolve exact login emails to user id and role; case, spaces and Unicode form all count.

    ``emails`` is a one-column DataFrame of attempted emails. Passwords are never read.
    """
    attempts = emails.select(F.col(emails.columns[0]).alias("email")).where(F.col("email").isNotNull()).distinct()
    return attempts.join(users.select("email", F.col("id").alias("user_id"), "role"), "email", "inner")


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Accounts whose email equals another's up to letter case (full Unicode lower-casing)."""
    keyed = users.select(F.col("id").alias("user_id"), "email", F.lower("email").alias("email_key"))
    groups = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return keyed.join(groups, "email_key", "inner").select("user_id", "email", "email_key", "group_size")
