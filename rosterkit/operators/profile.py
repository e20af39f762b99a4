"""Planning profiles of households and the category matrices of households and events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.calendar import tenure_years
from rosterkit.operators.common import lookup
from rosterkit.sources.schemas import FLAG_COLUMNS


def household_profile(flags: DataFrame, counts: DataFrame, as_of: dt.date) -> DataFrame:
    """Flag sums, past duty count (0 when none) and years of membership per active household."""
    return (
        flags.join(counts, ["team_id", "parent_id"], "left")
        .select(
            "team_id", "parent_id", "parent_name", "staff", "joined_date", *FLAG_COLUMNS, "all_cat_only",
            F.coalesce("prior_count", F.lit(0)).cast("bigint").alias("prior_count"),
            tenure_years(F.col("joined_date"), as_of).alias("tenure_years"),
            "day_prefs",
        )
    )


def candidate_profiles(profile: DataFrame, cutoff: int = 8) -> DataFrame:
    """Profiles whose past duty count is at most ``cutoff``."""
    return profile.filter(F.col("prior_count") <= cutoff)


def roster_candidates(profile: DataFrame, cutoff: int = 8) -> DataFrame:
    return candidate_profiles(profile, cutoff).select("team_id", "parent_id", "parent_name", "prior_count", "tenure_years")


def _long_flags(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per flag column: (keys..., cat_name, n)."""
    cells = ", ".join(f"struct('{c}' AS cat_name, CAST({c} AS BIGINT) AS n)" for c in FLAG_COLUMNS)
    return df.selectExpr(*keys, f"inline(array({cells}))")


def household_categories(candidates: DataFrame, categories: DataFrame) -> DataFrame:
    """Candidate x listed category: the number of the candidate's children in it."""
    cats = lookup(categories.select("cat_name"))
    return _long_flags(candidates, ["team_id", "parent_id"]).join(cats, "cat_name", "left_semi").select(
        "team_id", "parent_id", "cat_name", "n"
    )


def event_flag_sums(events: DataFrame) -> DataFrame:
    """Per duty event id, each flag summed over its rows with null as 0."""
    return events.groupBy("team_id", "event_id").agg(
        *[F.expr(f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}") for c in FLAG_COLUMNS]
    )


def event_categories(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Duty event id x listed category: whether (how often) the category practises there."""
    cats = lookup(categories.select("cat_name"))
    return _long_flags(event_flag_sums(events), ["team_id", "event_id"]).join(cats, "cat_name", "left_semi").select(
        "team_id", "event_id", "cat_name", "n"
    )


def prior_load_extremes(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.max("prior_count").alias("max_prior"),
        F.min("prior_count").alias("min_prior"),
    )


def over_cutoff_households(profile: DataFrame, cutoff: int = 8) -> DataFrame:
    """Profiled households left out of planning because their past duty count exceeds ``cutoff``."""
    return profile.filter(F.col("prior_count") > cutoff).select("team_id", "parent_id", "parent_name", "prior_count")
