"""Date-ordered seat numbering and flag checks, against direct computations in Python."""

from __future__ import annotations

import collections

from rosterkit import jobs
from rosterkit.sources.schemas import FLAG_COLUMNS
from rosterkit.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_labels import grades, tiers


def test_duties_by_date_numbers_each_team_in_date_order(spark):
    folder = data_dir("odd")
    got = jobs.duties_by_date(spark, folder).toPandas()
    history = read_table(spark, folder, "history").toPandas()
    expected = collections.Counter()
    for r in history.itertuples():
        for seat, name in ((1, r.duty1), (2, r.duty2)):
            if name is not None and name != "-":
                expected[(r.team_id, r.year, r.month, r.day, seat, name)] += 1
    assert collections.Counter(map(tuple, got[["team_id", "year", "month", "day", "seat", "name"]].values.tolist())) \
        == expected
    for _, rows in got.groupby("team_id"):
        rows = rows.sort_values("pos")
        assert rows.pos.tolist() == list(range(1, len(rows) + 1))
        dates = list(zip(rows.year, rows.month, rows.day))
        assert dates == sorted(dates)


def derived_flags(label):
    if label is None:
        return dict.fromkeys(("und", "mid", "top", "1", "2", "3", "4", "5", "6"), 0)
    t = dict(zip(("und", "mid", "top"), tiers(label)))
    g = grades(label)
    t.update({str(k): int(k in g) for k in range(1, 7)})
    return t


def test_flag_label_mismatch_matches_direct_check(spark):
    folder = data_dir("odd")
    schedule = read_table(spark, folder, "schedule").toPandas()
    expected = collections.Counter()
    for r in schedule.to_dict("records"):
        for col in FLAG_COLUMNS:
            side, flag = col.split("_")
            derived = derived_flags(r[f"{side}_cat"])[flag]
            typed = r[col]
            if typed is None or typed != typed or int(typed) != derived:
                expected[(r["team_id"], r["event_id"], col, None if typed != typed or typed is None else int(typed),
                          derived)] += 1
    got = collections.Counter(tuple(x) for x in jobs.flag_label_mismatch(spark, folder).collect())
    assert got == expected


def test_numbering_survives_one_hot_group(spark):
    from pyspark.sql import functions as F

    from rosterkit.operators.common import positions

    # Made-up seats: one team and one date hold almost every row, with repeated rows, plus odd
    # rows on other dates and teams.
    hot = spark.range(6000).select(F.lit(1).cast("long").alias("team_id"), F.lit(2024).alias("year"),
                                   F.lit(5).alias("month"), F.lit(3).alias("day"),
                                   (F.col("id") % 7).cast("string").alias("name"))
    odd = spark.createDataFrame([(1, 2024, 5, 1, "Ash"), (1, 2024, 6, 1, "Ash"), (2, 2023, 4, 1, None)],
                                "team_id long, year int, month int, day int, name string")
    numbered = positions(hot.unionByName(odd), ["team_id"], ["year", "month", "day"]).toPandas()
    for team, rows in numbered.groupby("team_id"):
        rows = rows.sort_values("pos")
        assert rows.pos.tolist() == list(range(1, len(rows) + 1))
        assert list(zip(rows.year, rows.month, rows.day)) == sorted(zip(rows.year, rows.month, rows.day))
    assert len(numbered) == 6003
