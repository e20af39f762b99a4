"""Household sheets and children: validation, activity, membership years and category flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.calendar import fiscal_year, tenure_years
from rosterkit.functions.days import day_mask
from rosterkit.operators.common import without_teams
from rosterkit.sources.schemas import FLAG_COLUMNS

# Member codes: gender 0 = boy (m), 1 = girl (f); category 0 = top, 1 = mid, 2 = under.
GENDER_CODES = {"m": 0, "f": 1}
CATEGORY_CODES = {"top": 0, "mid": 1, "und": 2}


def duplicate_households(households: DataFrame) -> DataFrame:
    """Ids or names carried by more than one household row of a team."""
    by_id = (
        households.groupBy("team_id", "parent_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select("team_id", F.lit("parent_id").alias("kind"), F.col("parent_id").cast("string").alias("value"), "n")
    )
    by_name = (
        households.groupBy("team_id", "parent_name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select("team_id", F.lit("parent_name").alias("kind"), F.col("parent_name").alias("value"), "n")
    )
    return by_id.unionByName(by_name)


def ambiguous_teams(households: DataFrame) -> DataFrame:
    """Teams whose sheet repeats a parent_id or a parent_name, so names cannot be resolved."""
    return duplicate_households(households).select("team_id").distinct()


def duplicate_household_rows(households: DataFrame) -> DataFrame:
    """Household rows whose id or name occurs more than once in their team."""
    by_id = Window.partitionBy("team_id", "parent_id")
    by_name = Window.partitionBy("team_id", "parent_name")
    counted = households.withColumns({
        "_same_id": F.count(F.lit(1)).over(by_id),
        "_same_name": F.count(F.lit(1)).over(by_name),
    })
    return counted.filter((F.col("_same_id") > 1) | (F.col("_same_name") > 1)).drop("_same_id", "_same_name")


def with_anchor(households: DataFrame, anchors: DataFrame) -> DataFrame:
    return households.join(anchors, "team_id").withColumn(
        "_days_before", F.datediff(F.col("anchor"), F.col("joined_date"))
    )


def active_households(households: DataFrame, anchors: DataFrame, days: int = 90) -> DataFrame:
    """Non-staff households that joined more than ``days`` days before their team's anchor."""
    return (
        with_anchor(households, anchors)
        .filter((F.col("staff") == 0) & (F.col("_days_before") > days))
        .select("team_id", "parent_id", "parent_name", "staff", "joined_date", "day_prefs", "all_cat_only", "anchor")
    )


def recent_joiners(households: DataFrame, anchors: DataFrame, days: int = 90) -> DataFrame:
    """Non-staff households left out because they joined ``days`` days or less before the anchor."""
    return (
        with_anchor(households, anchors)
        .filter((F.col("staff") == 0) & (F.col("_days_before") <= days))
        .select("team_id", "parent_id", "parent_name", "joined_date", F.col("_days_before").cast("int").alias("days_before"))
    )


def household_tenure(households: DataFrame, as_of: dt.date) -> DataFrame:
    """Fiscal year of joining and years of membership as the planning rules count them."""
    return households.select(
        "team_id", "parent_id", "joined_date",
        fiscal_year(F.col("joined_date")).cast("int").alias("join_fiscal_year"),
        tenure_years(F.col("joined_date"), as_of).alias("tenure_years"),
    )


def day_masks(households: DataFrame) -> DataFrame:
    return households.select("team_id", "parent_id", "day_prefs", day_mask(F.col("day_prefs")).alias("mask"))


def household_members(households: DataFrame, members: DataFrame) -> DataFrame:
    """Households of any kind joined to their children; repeated rows multiply."""
    return households.join(members, ["team_id", "parent_id"]).select(
        "team_id", "parent_id", "parent_name", "gender", "category", "grade"
    )


def member_flag_sql() -> dict[str, str]:
    """SQL of the 18 one-hot flags of a child; unknown or null codes give 0."""
    flags = {}
    for side, g in GENDER_CODES.items():
        for tier, c in CATEGORY_CODES.items():
            flags[f"{side}_{tier}"] = f"gender = {g} AND category = {c}"
        for grade in range(1, 7):
            flags[f"{side}_{grade}"] = f"gender = {g} AND grade = {grade}"
    return {k: f"CAST(coalesce({v}, false) AS INT)" for k, v in flags.items()}


def member_flags(members: DataFrame) -> DataFrame:
    """The 18 one-hot category flags of every child; unknown or null codes give zeros."""
    flags = member_flag_sql()
    return members.selectExpr("team_id", "parent_id", *[f"{flags[c]} AS {c}" for c in FLAG_COLUMNS])


def child_sums(members: DataFrame) -> DataFrame:
    """Per household with children: how many fall in each category, and how many there are.

    Summed before any join (map-side partial aggregation), so a household's row count never
    depends on its number of children.
    """
    return member_flags(members).groupBy("team_id", "parent_id").agg(
        *[F.expr(f"CAST(sum({c}) AS BIGINT) AS {c}") for c in FLAG_COLUMNS], F.expr("count(1) AS _children")
    )


def household_flags(active: DataFrame, children: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """Per active household with ``child_sums``: how many children fall in each category."""
    return (
        without_teams(active, ambiguous)
        .join(children, ["team_id", "parent_id"])
        .select(
            "team_id", "parent_id", "parent_name", *FLAG_COLUMNS,
            (F.coalesce(F.col("all_cat_only").cast("bigint"), F.lit(0)) * F.col("_children")).alias("all_cat_only"),
            "staff", "joined_date", "day_prefs",
        )
    )
