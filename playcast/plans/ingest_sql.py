"""DuckDB reference queries for :mod:`playcast.plans.ingest`."""

from playcast.plans.datasets_sql import IS_CLASS, SPLIT_LABEL, normalize_team_code


def split_lines(table: str, *, trim: bool, missing: str = "''") -> str:
    """Build a subquery that parses each non-header CSV line into a list ``f`` of unquoted fields."""
    leading_spaces = " *" if trim else ""
    return f"""(
    SELECT *, [CASE WHEN text NOT IN ({missing}) THEN text END FOR text IN unquoted] AS f
    FROM (SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                     FOR field IN regexp_extract_all(
                       line_text || ',', '{leading_spaces}("(?:[^"]|"")*"|[^,]*),', 1)] AS unquoted
          FROM {table} WHERE line_no > 1))"""


def parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_double(expr: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def parse_date(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END"


EMPTY_OR_NA = "'', 'NA'"

FEED_FIELDS = f"""
    {parse_integer("f[1]")} AS game_id, f[2] AS pos_team, f[3] AS def_team,
    {parse_integer("f[4]")} AS yardline_100, {parse_integer("f[5]")} AS yds_till_first,
    {parse_integer("f[6]")} AS half_sec_remaining, {parse_integer("f[7]")} AS score_differential,
    {parse_integer("f[8]")} AS pos_team_timeouts, f[9] AS play_type"""

HAS_INVALID_NUMBER = f"""len([text FOR text IN [f[1], f[4], f[5], f[6], f[7], f[8]]
    IF text IS NOT NULL AND {parse_integer("text")} IS NULL]) > 0"""

TYPED_RAW_EXPORT = f"""
SELECT {parse_integer("f[1]")} AS play_id, {parse_integer("f[2]")} AS game_id, {parse_date("f[3]")} AS game_date,
       f[4] AS posteam, f[5] AS defteam, {parse_integer("f[6]")} AS qtr,
       {parse_integer("f[7]")} AS half_seconds_remaining, {parse_integer("f[8]")} AS down,
       {parse_integer("f[9]")} AS ydstogo, {parse_integer("f[10]")} AS yardline_100, f[11] AS play_desc,
       f[12] AS play_type, {parse_integer("f[13]")} AS yards_gained, {parse_double("f[14]")} AS wind_speed,
       {parse_integer("f[15]")} AS posteam_timeouts_remaining, {parse_integer("f[16]")} AS score_differential
FROM {split_lines("raw_lines", trim=True, missing=EMPTY_OR_NA)}
WHERE len(f) = 16
"""


def _column_types(table: str) -> str:
    return f"""
    WITH header AS (
      SELECT string_split(replace(arg_min(line_text, file_name), chr(65279), ''), ',') AS names
      FROM {table} WHERE line_no = 1),
    cells AS (
      SELECT line_id, unnest(f) AS text, unnest(names) AS column_name,
             generate_subscripts(names, 1) AS ordinal
      FROM {split_lines(table, trim=True, missing=EMPTY_OR_NA)}
      RIGHT JOIN header ON len(f) = len(names))
    SELECT '{table}' AS source, ordinal::INT AS ordinal, column_name,
           CASE count(text) WHEN 0 THEN 'string'
                WHEN count({parse_integer("text")}) THEN 'bigint'
                WHEN count({parse_double("text")}) THEN 'double'
                WHEN count({parse_date("text")}) THEN 'date' ELSE 'string' END AS inferred_type,
           count(text) AS n_values, count(line_id) - count(text) AS n_missing
    FROM cells GROUP BY ordinal, column_name"""


INFERRED_COLUMN_TYPES = (
    f"({_column_types('raw_lines')}) UNION ALL ({_column_types('study_lines')})"
)

TRIMMED_EXPORT = f"""
SELECT f[2] AS game_id, f[1] AS play_id, f[4] AS posteam, f[5] AS defteam, f[12] AS play_type,
       f[7] AS half_seconds_remaining, f[8] AS down, f[9] AS ydstogo, f[10] AS yardline_100,
       f[16] AS score_differential, f[15] AS posteam_timeouts_remaining
FROM {split_lines("raw_lines", trim=False)}
WHERE len(f) = 16
"""

CURATED_PLAYS = f"""
SELECT game_id, posteam AS pos_team, defteam AS def_team, yardline_100, ydstogo AS yds_till_first,
       half_seconds_remaining AS half_sec_remaining, score_differential,
       posteam_timeouts_remaining AS pos_team_timeouts, play_type AS label
FROM ({TYPED_RAW_EXPORT})
WHERE game_id > 2014000000 AND {IS_CLASS}
"""

CURATED_HISTORY = f"""
SELECT * REPLACE ({normalize_team_code("pos_team")} AS pos_team, {normalize_team_code("def_team")} AS def_team),
       {SPLIT_LABEL} AS side
FROM (SELECT {FEED_FIELDS} FROM {split_lines("curated_lines", trim=True)}
      WHERE len(f) = 9 AND NOT {HAS_INVALID_NUMBER})
WHERE game_id <> 2018000000
"""

DROPPED_LINES_PER_FILE = f"""
WITH judged AS (
  SELECT file_name,
         CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN len(f) <> 9 THEN 'width'
              WHEN {HAS_INVALID_NUMBER} THEN 'number' ELSE 'kept' END AS fate
  FROM {split_lines("curated_lines", trim=True)})
SELECT file_name, count(fate) AS n_lines, count(*) FILTER (fate = 'blank') AS n_blank,
       count(*) FILTER (fate = 'width') AS n_wrong_width,
       count(*) FILTER (fate = 'number') AS n_bad_number, count(*) FILTER (fate = 'kept') AS n_kept
FROM (SELECT DISTINCT file_name FROM curated_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""

CLEAN_STUDY_TABLE = f"""
SELECT * FROM (
  SELECT {parse_integer("f[1]")} AS game_id, f[5] AS play_type,
         {parse_integer("f[6]")} AS half_seconds_remaining, {parse_integer("f[7]")} AS down,
         {parse_integer("f[8]")} AS ydstogo, {parse_integer("f[9]")} AS yardline_100,
         {parse_integer("f[10]")} AS score_differential, {parse_integer("f[11]")} AS posteam_timeouts_remaining
  FROM {split_lines("study_lines", trim=False, missing=EMPTY_OR_NA)} WHERE len(f) = 11)
WHERE game_id > 2015000000 AND {IS_CLASS} AND COLUMNS(*) IS NOT NULL
"""
