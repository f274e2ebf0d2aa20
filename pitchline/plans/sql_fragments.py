"""Shared pieces of the DuckDB SQL that states what each job returns.

The jobs' SQL constants are assembled from these fragments. They run over
views named after the input tables and are used by the tests as an
independent statement of each result, written another way than the Spark
plan (for example join-and-rank instead of the as-of windows).
"""

from __future__ import annotations

# The whitespace class of pitchline.functions.text in RE2 syntax.
WHITESPACE_RE2 = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"


def ws(expr: str) -> str:
    """SQL that removes every whitespace character from ``expr``."""
    return f"regexp_replace({expr}, '{WHITESPACE_RE2}', '', 'g')"


def trim_ws(expr: str) -> str:
    """SQL that removes whitespace at both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_RE2}|{WHITESPACE_RE2}$', '', 'g')"


CURRENT_MATCHES = (
    "SELECT * FROM match_results "
    "QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1"
)

RESULT_EXPR = (
    "CASE WHEN home_score > away_score THEN 1 WHEN home_score < away_score THEN 2 "
    "WHEN home_score = away_score THEN 0 END"
)

CLEAN_CURRENT = f"""
SELECT match_id, date, {ws('home_team')} AS home_team, {ws('away_team')} AS away_team,
       home_score, away_score, {ws('tournament')} AS tournament, {ws('city')} AS city,
       {ws('country')} AS country, neutral, loaded_at, {RESULT_EXPR} AS result
FROM ({CURRENT_MATCHES})
"""

# Two rows per current match from the cleaned table ``m``.
TIMELINE_FROM_M = """
SELECT match_id, 0 AS side, date, home_team AS team, home_score AS goals_for, away_score AS goals_against,
       result, CASE WHEN result IS NULL THEN NULL WHEN result = 0 THEN 1 WHEN result = 1 THEN 3 ELSE 0 END AS points
FROM m
UNION ALL
SELECT match_id, 1 AS side, date, away_team AS team, away_score AS goals_for, home_score AS goals_against,
       result, CASE WHEN result IS NULL THEN NULL WHEN result = 0 THEN 1 WHEN result = 2 THEN 3 ELSE 0 END AS points
FROM m
"""

RANKING_RELEASES = f"""
SELECT rank_date, {ws('country_full')} AS team, total_points, rank, file_seq
FROM ranking_history
QUALIFY row_number() OVER (
    PARTITION BY {ws('country_full')}, rank_date
    ORDER BY file_seq DESC, total_points DESC NULLS LAST, rank ASC NULLS LAST) = 1
"""

ELO_PARSED = f"""
SELECT *, CASE
    WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE)
  END AS elo_date
FROM elo_history
"""

ELO_RATINGS = f"""
SELECT elo_date, {ws('team')} AS team, rating, change
FROM ({ELO_PARSED})
WHERE elo_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {ws('team')}, elo_date
    ORDER BY rating DESC NULLS LAST, change DESC NULLS LAST) = 1
"""

RANKING_ALIASES = "SELECT alias, any_value(name) AS name FROM team_aliases WHERE source = 'ranking' GROUP BY alias"
ELO_ALIASES = "SELECT alias, any_value(name) AS name FROM team_aliases WHERE source = 'elo' GROUP BY alias"

# Per team appearance: mean of the previous n values (n = 3).
ROLLING_FORM_FROM_TL = """
SELECT *, avg(goals_for) OVER w AS avg_goals_for, avg(goals_against) OVER w AS avg_goals_against,
       avg(points) OVER w AS avg_points
FROM tl
WINDOW w AS (PARTITION BY team ORDER BY date, match_id, side ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

DAY_FORM_FROM_FORM = """
SELECT team, date, avg_goals_for, avg_goals_against, avg_points FROM form
QUALIFY row_number() OVER (PARTITION BY team, date ORDER BY match_id, side) = 1
"""
