"""Which household may serve which duty event.

Pairs are found with equi-joins on shared keys (a category, a day bit), never by listing
every event with every household and filtering.  Only ``candidate_pairs`` lists all pairs,
because that listing is its purpose; a team's size bounds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.days import DAY_TYPES, bit, day_mask, has_days
from rosterkit.sources.schemas import TIER_COLUMNS

PAIR_KEY = ["team_id", "event_id", "parent_id"]


def candidate_pairs(event_ids: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every duty event id of a team with every candidate of the same team."""
    return event_ids.join(candidates.select("team_id", "parent_id"), "team_id").select(*PAIR_KEY)


def category_match_pairs(event_cats: DataFrame, household_cats: DataFrame) -> DataFrame:
    """Pairs sharing at least one category with n > 0 on both sides (joined on the category)."""
    ev = event_cats.filter(F.col("n") > 0).select("team_id", "event_id", "cat_name")
    hh = household_cats.filter(F.col("n") > 0).select("team_id", "parent_id", "cat_name")
    return ev.join(hh, ["team_id", "cat_name"]).select(*PAIR_KEY).distinct()


def required_days(events: DataFrame) -> DataFrame:
    """Per duty event id, the mask of day types over all of its rows."""
    return events.groupBy("team_id", "event_id").agg(
        F.bit_or(bit(F.col("day_id"))).cast("int").alias("required")
    )


def candidate_masks(candidates: DataFrame) -> DataFrame:
    return candidates.select("team_id", "parent_id", day_mask(F.col("day_prefs")).alias("mask"))


def weekday_match_pairs(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs whose household accepts every day type of the event (a holiday is its own type).

    Both sides are exploded into day bits and joined on (team, bit); a pair matches when it
    meets on as many bits as the event requires.
    """
    req = required_days(events)
    ev_bits = req.select(
        "team_id", "event_id", "required",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(DAY_TYPES - 1)),
                           lambda b: bit(b).bitwiseAND(F.col("required")) != 0)).alias("bit"),
    )
    hh_bits = candidate_masks(candidates).filter(F.col("mask").isNotNull()).select(
        "team_id", "parent_id",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(DAY_TYPES - 1)),
                           lambda b: bit(b).bitwiseAND(F.col("mask")) != 0)).alias("bit"),
    )
    return (
        ev_bits.join(hh_bits, ["team_id", "bit"])
        .groupBy(*PAIR_KEY, "required").agg(F.count(F.lit(1)).alias("_hits"))
        .filter(F.col("_hits") == F.bit_count(F.col("required")))
        .select(*PAIR_KEY)
    )


def eligible_pairs(events: DataFrame, candidates: DataFrame, category_pairs: DataFrame) -> DataFrame:
    """Category matches whose household also accepts the event's day types."""
    return (
        category_pairs.join(required_days(events), ["team_id", "event_id"])
        .join(candidate_masks(candidates), ["team_id", "parent_id"])
        .filter(has_days(F.col("mask"), F.col("required")))
        .select(*PAIR_KEY)
    )


def all_category_events(event_cats: DataFrame) -> DataFrame:
    """Per duty event id, whether all six tier categories practise there."""
    tiers = event_cats.filter(F.col("cat_name").isin(*TIER_COLUMNS))
    return tiers.groupBy("team_id", "event_id").agg(
        (F.min((F.col("n") > 0).cast("int")) == 1).alias("all_tiers")
    )


def all_category_pairs(pairs: DataFrame, event_cats: DataFrame, candidates: DataFrame) -> DataFrame:
    """Drops pairs putting an 'all categories only' household on an event lacking a tier."""
    return (
        pairs.join(all_category_events(event_cats), ["team_id", "event_id"], "left")
        .join(candidates.select("team_id", "parent_id", "all_cat_only"), ["team_id", "parent_id"], "left")
        .filter((F.coalesce(F.col("all_cat_only"), F.lit(0)) <= 0) | F.coalesce(F.col("all_tiers"), F.lit(False)))
        .select(*PAIR_KEY)
    )


def eligible_counts(event_ids: DataFrame, pairs: DataFrame) -> DataFrame:
    per_event = pairs.groupBy("team_id", "event_id").agg(F.count(F.lit(1)).alias("n_eligible"))
    return event_ids.join(per_event, ["team_id", "event_id"], "left").select(
        "team_id", "event_id", F.coalesce("n_eligible", F.lit(0)).alias("n_eligible")
    )


def thin_events(event_ids: DataFrame, pairs: DataFrame, seats: int = 2) -> DataFrame:
    """Duty event ids with fewer eligible households than seats."""
    return eligible_counts(event_ids, pairs).filter(F.col("n_eligible") < seats)


def team_plan_size(event_ids: DataFrame, candidates: DataFrame, pairs: DataFrame,
                   seats: int = 2, period_cap: int = 2) -> DataFrame:
    ev = event_ids.groupBy("team_id").agg(F.count(F.lit(1)).alias("events"))
    cand = candidates.groupBy("team_id").agg(F.count(F.lit(1)).alias("candidates"))
    pr = pairs.groupBy("team_id").agg(F.count(F.lit(1)).alias("pairs"))
    return (
        ev.join(cand, "team_id", "left").join(pr, "team_id", "left")
        .select(
            "team_id", "events",
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
            F.coalesce("pairs", F.lit(0)).alias("pairs"),
            (F.col("events") * seats).alias("seats_needed"),
            (F.coalesce("candidates", F.lit(0)) * period_cap).alias("seats_available"),
        )
    )


def idle_candidates(candidates: DataFrame, event_ids: DataFrame, pairs: DataFrame) -> DataFrame:
    """Candidates of teams with duty events who are eligible for none of them.

    They cannot be assigned, yet their past count still bounds the team's highest load.
    """
    with_events = candidates.join(event_ids.select("team_id").distinct(), "team_id", "left_semi")
    return with_events.join(pairs.select("team_id", "parent_id").distinct(), ["team_id", "parent_id"], "left_anti").select(
        "team_id", "parent_id", "parent_name", "prior_count")
