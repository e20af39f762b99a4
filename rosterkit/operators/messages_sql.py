"""Reference SQL (DuckDB) for the line-level message operators."""

_NORMALIZED = (
    r"regexp_replace(replace(replace(replace(replace(replace(replace(raw, chr(65039), ''), '〜', '~'), '～', '~'),"
    r" '（', '('), '）', ')'), ':.', ':'), '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')"
)

_LINES = f"""
x AS (SELECT message_id, team_id, string_split(text, chr(10)) AS arr FROM messages),
raw_lines AS (SELECT message_id, team_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS line_no,
                     unnest(arr) AS raw FROM x),
lines AS (SELECT message_id, team_id, line_no, {_NORMALIZED} AS line FROM raw_lines)"""

_BLOCKS = _LINES + r""",
marked AS (SELECT *, (regexp_full_match(line, '[➖ー一]{3,}') OR starts_with(line, '⏬')
                     OR regexp_replace(line, '[⚠✨\s\x{3000}]', '', 'g') IN ('変更後', '追加')) AS is_boundary FROM lines),
blocks AS (SELECT *, CAST(sum(CAST(is_boundary AS INTEGER)) OVER (PARTITION BY message_id ORDER BY line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS block_no FROM marked)"""

MESSAGE_LINES_SQL = "WITH " + _LINES + "\nSELECT message_id, team_id, line_no, line FROM lines"

SEGMENT_SLOTS_SQL = "WITH " + _BLOCKS + "\nSELECT message_id, line_no, block_no, is_boundary FROM blocks"

SLOT_DATES_SQL = "WITH " + _BLOCKS + r""",
dated AS (
  SELECT message_id, block_no, line_no,
    CASE WHEN regexp_matches(line, '[0-9]{1,2}月[0-9]{1,2}日')
         THEN TRY_CAST(regexp_extract(line, '([0-9]{1,2})月([0-9]{1,2})日', 1) AS INTEGER)
         ELSE TRY_CAST(regexp_extract(line, '([0-9]{1,2})/([0-9]{1,2})', 1) AS INTEGER) END AS month,
    CASE WHEN regexp_matches(line, '[0-9]{1,2}月[0-9]{1,2}日')
         THEN TRY_CAST(regexp_extract(line, '([0-9]{1,2})月([0-9]{1,2})日', 2) AS INTEGER)
         ELSE TRY_CAST(regexp_extract(line, '([0-9]{1,2})/([0-9]{1,2})', 2) AS INTEGER) END AS day
  FROM blocks
  WHERE starts_with(line, '💟') AND (regexp_matches(line, '[0-9]{1,2}月[0-9]{1,2}日') OR regexp_matches(line, '[0-9]{1,2}/[0-9]{1,2}'))),
own AS (SELECT message_id, block_no, arg_min(month, line_no) AS month, arg_min(day, line_no) AS day
        FROM dated GROUP BY message_id, block_no),
all_blocks AS (SELECT DISTINCT message_id, block_no FROM blocks),
joined AS (SELECT b.message_id, b.block_no, o.month, o.day, o.block_no AS dated_block
           FROM all_blocks b LEFT JOIN own o USING (message_id, block_no)),
filled AS (SELECT message_id, block_no,
             last_value(dated_block IGNORE NULLS) OVER (PARTITION BY message_id ORDER BY block_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src FROM joined)
SELECT f.message_id, f.block_no, m.year, o.month, o.day
FROM filled f JOIN messages m USING (message_id)
LEFT JOIN own o ON o.message_id = f.message_id AND o.block_no = f.src"""

SLOT_NOTES_SQL = "WITH " + _BLOCKS + """
SELECT message_id, block_no,
  CASE WHEN bool_or(NOT starts_with(line, '⚠') AND contains(line, '練習試合')) THEN '練習試合'
       WHEN bool_or(NOT starts_with(line, '⚠') AND contains(line, '大会')) THEN '大会'
       ELSE '' END AS note
FROM blocks GROUP BY message_id, block_no"""

DUPLICATE_MESSAGES_SQL = """
SELECT message_id, team_id, kept_id FROM (
  SELECT message_id, team_id,
         first_value(message_id) OVER (PARTITION BY team_id, kind, year, text ORDER BY posted_at, message_id) AS kept_id
  FROM messages) x
WHERE message_id <> kept_id"""
