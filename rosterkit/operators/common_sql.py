"""Building blocks of the reference SQL (DuckDB dialect) that tests compare the jobs with.

Each block is a named common table expression over the tables registered under their own
names.  A reference query is ``with_(blocks...) + "SELECT ..."``.
"""

from __future__ import annotations


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\x{{3000}}]+|[\s\x{{3000}}]+$', '', 'g')"


def clock(piece: str) -> str:
    """Minutes of an ``H:MM`` piece, or NULL."""
    t = trim_ws(piece)
    h = f"TRY_CAST(split_part({t}, ':', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({t}, ':', 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{2}}') AND {h} <= 23 AND {m} <= 59 "
            f"THEN {h} * 60 + {m} END)")


def start_min(tr: str = "time_range") -> str:
    return clock(f"string_split({tr}, '~')[1]")


def end_min(tr: str = "time_range") -> str:
    return clock(f"string_split({tr}, '~')[2]")


def real_date(y: str = "year", m: str = "month", d: str = "day") -> str:
    return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"


FLAGS = [f"{s}_{c}" for s in ("m", "f") for c in ("und", "mid", "top", "1", "2", "3", "4", "5", "6")]

BLOCKS: dict[str, str] = {
    "duty_rows": f"""
        SELECT s.*, w.day_id, {start_min('s.time_range')} AS start_min, {end_min('s.time_range')} AS end_min
        FROM schedule s JOIN weekdays w ON s.day_name = w.day_name WHERE s.need_duty = 1""",
    "duty_ids": "SELECT DISTINCT team_id, event_id FROM duty_rows",
    "anchors": f"""
        SELECT team_id, anchor FROM (
          SELECT team_id, {real_date()} AS anchor,
                 row_number() OVER (PARTITION BY team_id ORDER BY event_id, {real_date()}) AS rn
          FROM duty_rows WHERE {real_date()} IS NOT NULL) x WHERE rn = 1""",
    "ambiguous": """
        SELECT team_id FROM households GROUP BY team_id, parent_id HAVING count(*) > 1
        UNION SELECT team_id FROM households GROUP BY team_id, parent_name HAVING count(*) > 1""",
    "active": """
        SELECT h.*, a.anchor FROM households h JOIN anchors a USING (team_id)
        WHERE h.staff = 0 AND h.joined_date IS NOT NULL AND (a.anchor - h.joined_date) > 90""",
    "seats": """
        SELECT team_id, duty1 AS name FROM history WHERE duty1 IS NOT NULL AND duty1 <> '-'
        UNION ALL SELECT team_id, duty2 FROM history WHERE duty2 IS NOT NULL AND duty2 <> '-'""",
    "counts": """
        SELECT a.team_id, a.parent_id, count(*) AS prior_count
        FROM active a JOIN seats s ON s.team_id = a.team_id AND s.name = a.parent_name
        WHERE a.team_id NOT IN (SELECT team_id FROM ambiguous)
        GROUP BY a.team_id, a.parent_id""",
    "mflags": "SELECT team_id, parent_id, " + ", ".join(
        f"CASE WHEN gender = {g} AND {col} = {v} THEN 1 ELSE 0 END AS {s}_{name}"
        for s, g in (("m", 0), ("f", 1))
        for name, col, v in [("und", "category", 2), ("mid", "category", 1), ("top", "category", 0)]
        + [(str(k), "grade", k) for k in range(1, 7)]
    ) + " FROM members",
    "hflags": "SELECT a.team_id, a.parent_id, a.parent_name, a.staff, a.joined_date, a.day_prefs, "
    + ", ".join(f"CAST(sum(m.{c}) AS BIGINT) AS {c}" for c in FLAGS)
    + """, CAST(coalesce(any_value(a.all_cat_only), 0) * count(*) AS BIGINT) AS all_cat_only
        FROM active a JOIN mflags m USING (team_id, parent_id)
        WHERE a.team_id NOT IN (SELECT team_id FROM ambiguous)
        GROUP BY a.team_id, a.parent_id, a.parent_name, a.staff, a.joined_date, a.day_prefs""",
    "profile": """
        SELECT f.*, CAST(coalesce(c.prior_count, 0) AS BIGINT) AS prior_count,
               CAST(2024 - year(f.joined_date) AS INTEGER) AS tenure_years
        FROM hflags f LEFT JOIN counts c USING (team_id, parent_id)""",
    "candidates": "SELECT * FROM profile WHERE prior_count <= 8",
    "masks": r"""
        SELECT team_id, parent_id, day_prefs,
          CASE WHEN day_prefs IS NULL OR day_prefs = '' THEN NULL
               WHEN list_bool_and(list_transform(string_split(day_prefs, ','),
                      lambda x: regexp_full_match(regexp_replace(x, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g'), '[0-9]+')
                           AND TRY_CAST(regexp_replace(x, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS BIGINT) <= 7))
               THEN CAST(list_sum(list_transform(list_distinct(list_transform(string_split(day_prefs, ','),
                      lambda x: TRY_CAST(regexp_replace(x, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS INTEGER))),
                      lambda i: CAST(pow(2, i) AS INTEGER))) AS INTEGER)
          END AS mask
        FROM households""",
    "event_cats": "SELECT team_id, event_id, cat_name, CAST(sum(n) AS BIGINT) AS n FROM ("
    + " UNION ALL ".join(f"SELECT team_id, event_id, '{c}' AS cat_name, coalesce({c}, 0) AS n FROM duty_rows" for c in FLAGS)
    + ") x WHERE cat_name IN (SELECT cat_name FROM categories) GROUP BY team_id, event_id, cat_name",
    "household_cats": "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT team_id, parent_id, '{c}' AS cat_name, CAST({c} AS BIGINT) AS n FROM candidates" for c in FLAGS
    ) + ") x WHERE cat_name IN (SELECT cat_name FROM categories)",
    "category_pairs": """
        SELECT DISTINCT e.team_id, e.event_id, h.parent_id
        FROM event_cats e JOIN household_cats h ON e.team_id = h.team_id AND e.cat_name = h.cat_name
        WHERE e.n > 0 AND h.n > 0""",
    "weekday_pairs": """
        SELECT i.team_id, i.event_id, c.parent_id
        FROM duty_ids i JOIN candidates c USING (team_id) JOIN masks m USING (team_id, parent_id)
        WHERE m.mask IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM duty_rows r WHERE r.team_id = i.team_id AND r.event_id = i.event_id
            AND (m.mask // CAST(pow(2, r.day_id) AS INTEGER)) % 2 = 0)""",
    "eligible": "SELECT * FROM category_pairs INTERSECT SELECT * FROM weekday_pairs",
}

# Blocks each block reads, so that with_() can add them in order.
NEEDS = {
    "duty_ids": ["duty_rows"], "anchors": ["duty_rows"], "active": ["anchors"],
    "counts": ["active", "seats", "ambiguous"], "hflags": ["active", "mflags", "ambiguous"],
    "profile": ["hflags", "counts"], "candidates": ["profile"], "event_cats": ["duty_rows"],
    "household_cats": ["candidates"], "category_pairs": ["event_cats", "household_cats"],
    "weekday_pairs": ["duty_ids", "candidates", "masks", "duty_rows"],
    "eligible": ["category_pairs", "weekday_pairs"],
}


def with_(*names: str) -> str:
    order: list[str] = []

    def add(n: str) -> None:
        for d in NEEDS.get(n, []):
            add(d)
        if n not in order:
            order.append(n)

    for n in names:
        add(n)
    return "WITH " + ",\n".join(f"{n} AS ({BLOCKS[n]})" for n in order) + "\n"
