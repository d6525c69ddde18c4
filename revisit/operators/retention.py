"""Observed retention by week: cohorts, and where the change in active clients comes from.

Both reports first reduce the activity to one row per client with the numbers of its
active weeks, at most one per week of the range, so a client with very many rows weighs
no more than any other from the first partial aggregation on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions.dates import to_date


def client_weeks(activity: DataFrame, first_monday, weeks: int) -> DataFrame:
    """Each client's active weeks as a sorted array; week 0 begins on ``first_monday``, later weeks than ``weeks - 1`` are left out."""
    week = F.floor(F.date_diff("submission_date", F.lit(to_date(first_monday))) / 7).cast("int")
    rows = activity.select("client_id", week.alias("week")).where(F.col("week").between(0, weeks - 1))
    return rows.groupBy("client_id").agg(F.sort_array(F.collect_set("week")).alias("weeks"))


def cohort_retention(activity: DataFrame, first_monday, weeks: int) -> DataFrame:
    """Of the clients first seen in a week, how many are active in that week and each later one.

    One row per cohort with clients and week up to the end of the range, also when nobody came back.
    """
    cohort = F.col("weeks")[0]
    counts = (
        client_weeks(activity, first_monday, weeks)
        .select(cohort.alias("cohort"), F.explode("weeks").alias("week"))
        .groupBy("cohort", "week")
        .agg(F.count("week").alias("clients"))
        .groupBy("cohort")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("week") - F.col("cohort"), "clients"))).alias("active"))
    )
    return (
        counts.withColumn("week_number", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1) - F.col("cohort"))))
        .select(
            F.date_add(F.lit(to_date(first_monday)), F.col("cohort") * 7).alias("cohort_week"),
            "week_number",
            F.col("active")[F.lit(0)].alias("cohort_size"),
            F.coalesce(F.try_element_at("active", F.col("week_number")), F.lit(0).cast("long")).alias("active_clients"),
        )
        .withColumn("retention", F.col("active_clients") / F.col("cohort_size"))
    )


def weekly_client_flows(activity: DataFrame, first_monday, weeks: int) -> DataFrame:
    """Active clients of each week, split into new, retained and returned ones, and those lapsed since the week before."""
    clients = client_weeks(activity, first_monday, weeks)
    week = F.col("week")
    after = F.transform("weeks", lambda w: w + 1)
    rows = clients.select("weeks", F.explode(F.array_union("weeks", after)).alias("week")).where(week < weeks).select(
        "week",
        F.array_contains("weeks", week).alias("now"),
        F.array_contains("weeks", week - 1).alias("before"),
        (F.col("weeks")[0] == week).alias("first"),
    )
    kinds = {
        "active_clients": "now",
        "new_clients": "first",
        "retained_clients": "now and before",
        "returned_clients": "now and not before and not first",
        "lapsed_clients": "before and not now",
    }
    counts = rows.groupBy("week").agg(*(F.count_if(F.expr(rule)).alias(name) for name, rule in kinds.items()))
    every = activity.sparkSession.range(weeks).select(F.col("id").cast("int").alias("week"))
    return every.join(counts, "week", "left").select(
        F.date_add(F.lit(to_date(first_monday)), week * 7).alias("week_start"),
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in kinds),
    )
