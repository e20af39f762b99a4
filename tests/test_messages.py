"""Announcements extract to the rows their text describes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rosterkit.sources.tables import read_table
from tests.conftest import data_dir

# A made-up duty announcement in the teams' format: a legend, a revised date, a practice
# match, a holiday with staff plus two wrapped names.
REVISED = """💟 日にち
🕖 時間
➖➖➖➖
💟 2月3日（土）
🕘 9:00~11:00
🚹 アンダー
🏫 North Hall
お当番:Ash、Birch
⏬️⏬️⏬️
⚠️変更後⚠️
💟 2月3日(土)
🕙 10:00〜12:.30
🚹 アンダーミドル
🏫 North Hall
お当番:Ash、Cedar
ーーー
🏀 練習試合
🕓 16:00~18:00
🚹 トップ
🚺 2~4年生
🏫 South Hall
お当番:役員➕️Elm
➖➖➖➖
💟 2月23日(金/祝)
🕗 8:00~12:30
🚹 3年生以下
🚺 トップ
🏫 North Hall
お当番:役員➕️Fir
受付の方:Hazel"""

# Made-up odd blocks: a slash date without weekday, a 🏢 venue, a duty line without colon,
# a duty line wrapped in warnings, an added slot inheriting its date, and a tournament.
ODD = """📣3月のお当番表📣
➖➖➖➖➖➖➖
💟 3/9
🕘 9:00~11:30
🚺 ミドル
🏢 East Gym
お当番 Oak、Pine
➖️➖️➖️➖️➖️➖️➖️
💟 3月10日（日）
🏆 大会
🕐 13:00～15:30
🚹 5年生以上
🏫 West Hall
⚠️お当番:Rowan、Spruce⚠️
⚠️ 開始時刻が変わる可能性あり

✨追加✨
🕓 16:00~18:30
🚹 1,2年生
🏫 West Hall
お当番:Teak、Teak
➖➖➖➖➖➖➖
📝 連絡事項
・大会の集合は開始十五分前です。"""


@pytest.fixture(scope="module")
def holidays(spark):
    return read_table(spark, data_dir("sf0.001"), "holidays")


def frame(spark, rows):
    return spark.createDataFrame(rows, "message_id long, team_id long, kind string, year int, posted_at timestamp, text string")


# Made-up: one date is revised, then a slot is added to another; a notice follows a full duty line.
ADDITION = """➖➖➖
💟 2月3日
🕘 9:00~11:00
お当番:Fir、Oak
持ち物は水筒です
➖➖➖
💟 2月4日
🕘 9:00~11:00
お当番:Ash、Elm
⚠️変更後⚠️
💟 2月4日
🕙 10:00~12:00
お当番:Ash、Yew
✨追加✨
💟 2月3日
🕓 16:00~18:00
お当番:役員➕Pine"""


# Made-up: 4 February is revised between two slots of 3 February; a long label stands before a wrapped name.
OTHER_DATE = """➖➖➖
💟 2月3日
🕘 9:00~11:00
お当番:Fir、Oak
➖➖➖
💟 2月4日
🕘 9:00~11:00
お当番:Ash、Elm
⚠️変更後⚠️
💟 2月4日
🕙 10:00~12:00
お当番:Ash
低学年チームの担当者:Yew
➖➖➖
💟 2月3日
🕓 16:00~18:00
お当番:Pine、Teak"""


def test_extracted_names_resolve_to_households(spark):
    from pyspark.sql import functions as F

    from rosterkit import jobs

    folder = data_dir("sf0.001")
    rows = jobs.extract_history(spark, folder)
    seats = rows.select("team_id", F.explode(F.array("duty1", "duty2")).alias("name")).filter("name <> '役員'")
    names = read_table(spark, folder, "households").select("team_id", F.col("parent_name").alias("name")).distinct()
    assert seats.count() > 1000
    assert seats.join(names, ["team_id", "name"], "left_anti").count() == 0
