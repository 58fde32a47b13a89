"""What is known of each listener: when they listen and what they are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import epoch_ms_to_second, epoch_ms_to_timestamp
from starloom.plans.plays import PLAY_PAGE

_CANCELLED = "Cancellation Confirmation"


def listener_favourite_hour(raw_log: DataFrame) -> DataFrame:
    """The weekday (Monday = 0) and UTC hour in which each listener plays most; of equals, the earliest in the week."""
    plays = raw_log.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != ""))
    plays = plays.select(F.col("userId").try_cast("int").alias("user_id"), "sessionId", "itemInSession", "ts").distinct()
    start = epoch_ms_to_second(F.col("ts"))
    slots = plays.groupBy("user_id", F.weekday(start).alias("weekday"), F.hour(start).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    fullest = F.max(F.struct("n", (-F.col("weekday")).alias("d"), (-F.col("hour")).alias("h"))).alias("best")
    return slots.groupBy("user_id").agg(fullest, F.sum("n").alias("plays")).select(
        "user_id", (-F.col("best.d")).alias("weekday"), (-F.col("best.h")).alias("hour"), F.col("best.n").alias("slot_plays"), "plays"
    )


def _month(time: Column) -> Column:
    """Months since year 0."""
    return F.year(time) * 12 + F.month(time)


def listener_lifetime_value(raw_log: DataFrame) -> DataFrame:
    """Paid months and plays of each listener from sign-up to cancellation, or to the end of the log.

    A month with actions is paid if one of them was at level ``paid``. A month without any is
    billed all the same: it counts as paid if the listener's last action before it was. Months with
    actions are counted first, so a listener's history is a few rows whatever their number of plays.
    Repeated plays meet by listener and session, where each task holds a bounded share of them.
    """
    ts = F.col("ts")
    rows = raw_log.where(F.col("userId") != "").select(
        F.col("userId").try_cast("int").alias("user_id"), "ts", "registration", "page", "sessionId", "itemInSession",
        (F.col("level") == "paid").alias("paid"),
    )
    users = rows.groupBy("user_id").agg(
        F.min("registration").cast("bigint").alias("signed_up"), F.min(F.when(F.col("page") == _CANCELLED, ts)).alias("cancelled_at")
    )
    inside = (F.col("signed_up").isNull() | (ts >= F.col("signed_up"))) & (F.col("cancelled_at").isNull() | (ts <= F.col("cancelled_at")))
    counted = rows.join(users, "user_id").where(inside)
    paid = F.coalesce("paid", F.lit(False)).cast("int")
    actions = counted.select(
        "user_id", "sessionId", "cancelled_at", _month(epoch_ms_to_second(ts)).alias("month"), paid.alias("paid"),
        F.when(F.col("page") == PLAY_PAGE, F.struct("itemInSession", "ts")).alias("play"),
        (F.coalesce(ts, F.lit(-1)) * 2 + paid).alias("last"),  # the latest action, and of equals a paid one
    )
    month = ["user_id", "cancelled_at", "month"]
    months = (
        actions.repartition("user_id", "sessionId").groupBy(*month, "sessionId", "play")
        .agg(F.max("paid").alias("paid"), F.max("last").alias("last"))
        .groupBy(*month).agg(
            F.max("paid").alias("paid"), (F.pmod(F.max("last"), F.lit(2)) == 1).alias("paid_last"), F.count("play").alias("plays")
        )
    )
    end = raw_log.agg(_month(epoch_ms_to_second(F.max("ts"))).alias("end"))
    following = F.lead("month").over(Window.partitionBy("user_id").orderBy("month"))
    last = F.coalesce(_month(epoch_ms_to_second(F.col("cancelled_at"))), end.scalar())
    silent = F.coalesce(following - 1, last) - F.col("month")
    history = (
        months.withColumn("silent", silent)
        .groupBy("user_id").agg(
            F.sum(F.col("paid") + F.when(F.col("paid_last"), F.col("silent")).otherwise(0)).alias("paid_months"), F.sum("plays").alias("plays")
        )
    )
    return users.join(history, "user_id", "left").select(
        "user_id", epoch_ms_to_timestamp(F.col("signed_up")).alias("signed_up"),
        epoch_ms_to_timestamp(F.col("cancelled_at")).alias("cancelled_at"),
        F.coalesce("paid_months", F.lit(0)).cast("int").alias("paid_months"), F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
    )
