"""Duty history: seats, past duty counts and name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.common import positions, without_teams
from rosterkit.operators.report import households_by_load

EMPTY_SEAT = "-"


def seat_rows(history: DataFrame) -> DataFrame:
    """Both seats of every history row, one row per seat (1 = duty1, 2 = duty2), nulls kept."""
    seats = F.array(
        F.struct(F.lit(1).alias("seat"), F.col("duty1").alias("name")),
        F.struct(F.lit(2).alias("seat"), F.col("duty2").alias("name")),
    )
    return history.select("team_id", "year", "month", "day", F.inline(seats))


def filled_seats(history: DataFrame) -> DataFrame:
    """Seats that name somebody: neither null nor '-'."""
    return seat_rows(history).filter(F.col("name").isNotNull() & (F.col("name") != EMPTY_SEAT))


def seat_counts(history: DataFrame) -> DataFrame:
    """Seats per team and seat text, aggregated map-side before any shuffle or join."""
    return filled_seats(history).groupBy("team_id", "name").agg(F.count(F.lit(1)).alias("seats"))


def duties_by_date(history: DataFrame) -> DataFrame:
    """Every filled seat numbered per team in date order (order within a date is open)."""
    seats = filled_seats(history)
    return positions(seats, ["team_id"], ["year", "month", "day"]).select(
        "team_id", "year", "month", "day", "seat", "name", "pos"
    )


def _by_name(households: DataFrame) -> DataFrame:
    return households.select("team_id", F.col("parent_name").alias("name"), "parent_id")


def duty_counts(history: DataFrame, active: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """Past duty count of each active household with at least one seat held."""
    counts = seat_counts(history)
    return (
        without_teams(_by_name(active), ambiguous)
        .join(counts, ["team_id", "name"])
        .select("team_id", "parent_id", F.col("seats").alias("prior_count"))
    )


def history_duty_counts(history: DataFrame, active: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """Every active household with its past duty count (0 included), fewest first per team."""
    counts = duty_counts(history, active, ambiguous)
    everyone = (
        without_teams(active, ambiguous)
        .join(counts, ["team_id", "parent_id"], "left")
        .select("team_id", "parent_id", "parent_name", F.coalesce("prior_count", F.lit(0)).alias("prior_count"))
    )
    return households_by_load(everyone, "prior_count")


def unmatched_duty_names(history: DataFrame, households: DataFrame) -> DataFrame:
    """Seat texts naming no household of their team (staff included), with their seat counts."""
    names = _by_name(households).select("team_id", "name").distinct()
    return seat_counts(history).join(names, ["team_id", "name"], "left_anti")


def fiscal_year_duty_counts(history: DataFrame, households: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """Seats held per household (staff included) and April-to-March fiscal year."""
    fy = F.when(F.col("month") >= 4, F.col("year")).otherwise(F.col("year") - 1).cast("int")
    per_year = (
        filled_seats(history).withColumn("fiscal_year", fy)
        .groupBy("team_id", "name", "fiscal_year").agg(F.count(F.lit(1)).alias("seats"))
    )
    return (
        without_teams(_by_name(households), ambiguous)
        .join(per_year, ["team_id", "name"])
        .select("team_id", "parent_id", "fiscal_year", "seats")
    )


# Prefix of join keys made for seats that can match no household; names never contain it.
NO_MATCH = "\u0000"


def _seat_key(seat: str, row_hash) -> F.Column:
    """The seat text, or for an empty seat a key unique to the row that matches nothing.

    Empty seats are common, so giving them one shared key would put them all in one task.
    """
    c = F.col(seat)
    return F.when(c.isNull() | (c == EMPTY_SEAT), F.concat(F.lit(NO_MATCH), row_hash.cast("string"))).otherwise(c)


# Names held most often are split over salted keys. Any other name holds under 1/1000 of all seats.
HOT_NAMES = 1000
NAME_SALTS = 64


def _hot_names(history: DataFrame) -> DataFrame:
    """(team_id, _key, _hot) of the most frequent seat names; at most HOT_NAMES rows, so it is broadcast."""
    most = seat_counts(history).orderBy(F.desc("seats"), "team_id", "name").limit(HOT_NAMES)
    return F.broadcast(most.select("team_id", F.col("name").alias("_key"), F.lit(True).alias("_hot")))


def _with_household_id(rows: DataFrame, households: DataFrame, hot: DataFrame, seat: str, row_hash) -> DataFrame:
    """Adds ``{seat}_id`` by a left join on the name, with hot names spread over NAME_SALTS keys."""
    key = ["team_id", "_key"]
    copies = F.sequence(F.lit(0), F.when(F.col("_hot"), NAME_SALTS - 1).otherwise(0))
    ids = (
        households.select("team_id", F.col("parent_name").alias("_key"), F.col("parent_id").alias(f"{seat}_id"))
        .join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    )
    salt = F.when(F.col("_hot"), F.pmod(row_hash, F.lit(NAME_SALTS))).otherwise(0).cast("int")
    return (
        rows.withColumn("_key", _seat_key(seat, row_hash)).join(hot, key, "left").withColumn("_salt", salt)
        .join(ids, [*key, "_salt"], "left").drop("_key", "_hot", "_salt")
    )


def history_with_ids(history: DataFrame, households: DataFrame) -> DataFrame:
    """Every history row with the household id of each seat, as two successive left joins.

    A name shared by several households repeats the row once per match and seat.  One name may
    hold a large share of all seats: its rows meet copies of its household in several tasks.
    """
    cols = history.columns
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    hot = _hot_names(history)
    first = _with_household_id(history, households, hot, "duty1", row_hash)
    return _with_household_id(first, households, hot, "duty2", row_hash).select(*cols, "duty1_id", "duty2_id")


def same_person_seats(history: DataFrame) -> DataFrame:
    """History rows whose two seats name the same text, so one household counts twice.

    The sheets never check that the two duty parents differ; organisers review these rows.
    """
    filled = F.col("duty1").isNotNull() & (F.col("duty1") != EMPTY_SEAT)
    return history.filter(filled & (F.col("duty1") == F.col("duty2"))).select(
        "team_id", "year", "month", "day", "time_range", F.col("duty1").alias("name")
    )
