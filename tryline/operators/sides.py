"""Team-side views of game rows: appearances, outcomes, head-to-head, form.

A game row names the home side (``team_id``) and the away side
(``opposition_team_id``). Listing both sides with ``inline`` turns "games a
team played, home or away" into one narrow scan instead of an OR join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.functions.scoring import outcome, strict_outcome


def both_sides(games: DataFrame, *extra: str) -> DataFrame:
    """Two rows per game, one per side, with the side's own and the
    opponent's scores and the home-side scores kept."""
    def side(team, opp, ts, os, home):
        return F.struct(
            F.col(team).alias("side_team_id"),
            F.col(opp).alias("side_opponent_id"),
            F.col(ts).alias("points_for"),
            F.col(os).alias("points_against"),
            F.lit(home).alias("is_home"),
        )

    return games.select(
        "game_id",
        "kickoff_time",
        "team_score",
        "opposition_score",
        *extra,
        F.inline(
            F.array(
                side("team_id", "opposition_team_id", "team_score", "opposition_score", True),
                side("opposition_team_id", "team_id", "opposition_score", "team_score", False),
            )
        ),
    )


def team_appearances(games: DataFrame) -> DataFrame:
    """Every game a team played, with its side and the kickoff."""
    return both_sides(games).select(
        F.col("side_team_id").alias("team_id"), "game_id", "is_home", "kickoff_time"
    )


def team_game_outcomes(games: DataFrame) -> DataFrame:
    """Each team's result in each game from its own side (null when a score
    is missing)."""
    return both_sides(games).select(
        F.col("side_team_id").alias("team_id"),
        "game_id",
        strict_outcome("points_for", "points_against").alias("outcome"),
        "points_for",
        "points_against",
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Home wins, away wins and draws per ordered (home, away) pair; games
    with a null score count in none. Partial counts are combined map-side."""
    ts, os = F.col("team_score"), F.col("opposition_score")
    return games.groupBy("team_id", "opposition_team_id").agg(
        F.count_if(ts > os).alias("home_wins"),
        F.count_if(ts < os).alias("away_wins"),
        F.count_if(ts == os).alias("draws"),
    )


def head_to_head_any_venue(games: DataFrame) -> DataFrame:
    """Wins, losses and draws of each team against each opponent, at home and
    away together; games with a null score count in none."""
    own, other = F.col("points_for"), F.col("points_against")
    return both_sides(games).groupBy(
        F.col("side_team_id").alias("team_id"), F.col("side_opponent_id").alias("opposition_team_id")
    ).agg(
        F.count_if(own > other).alias("wins"),
        F.count_if(own < other).alias("losses"),
        F.count_if(own == other).alias("draws"),
    )


def recent_form(games: DataFrame, n: int = 5, own_side: bool = False) -> DataFrame:
    """Each team's last ``n`` games (kickoff, then game id, newest first) as
    a W/L/D string, scored from the home side or, with ``own_side``, from the
    team's own; a null score gives D. ``row_number() <= n`` is planned as a window group limit, so
    each map task forwards at most ``n`` rows per team to the shuffle."""
    scores = ("points_for", "points_against") if own_side else ("team_score", "opposition_score")
    s = both_sides(games).select(
        F.col("side_team_id").alias("team_id"),
        "game_id",
        "kickoff_time",
        outcome(*scores).alias("letter"),
    )
    w = Window.partitionBy("team_id").orderBy(F.col("kickoff_time").desc_nulls_last(), F.col("game_id").desc())
    top = s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return top.groupBy("team_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "letter"))), lambda x: x["letter"]), ""
        ).alias("form")
    )


# Reference SQL (DuckDB) of the views above over a SQL query of game rows.
def _sides_sql(games_sql: str) -> str:
    return f"""
WITH g AS ({games_sql}),
s AS (
    SELECT team_id AS side_team_id, game_id, kickoff_time, team_score, opposition_score,
           team_score AS points_for, opposition_score AS points_against, true AS is_home FROM g
    UNION ALL
    SELECT opposition_team_id, game_id, kickoff_time, team_score, opposition_score,
           opposition_score, team_score, false FROM g)"""


def head_to_head_sql(games_sql: str) -> str:
    return f"""
SELECT team_id, opposition_team_id, count_if(team_score > opposition_score) AS home_wins,
       count_if(team_score < opposition_score) AS away_wins, count_if(team_score = opposition_score) AS draws
FROM ({games_sql}) GROUP BY team_id, opposition_team_id
"""


def recent_form_sql(games_sql: str, n: int = 5) -> str:
    return f"""{_sides_sql(games_sql)},
r AS (
    SELECT side_team_id AS team_id,
           CASE WHEN team_score > opposition_score THEN 'W' WHEN team_score < opposition_score THEN 'L' ELSE 'D' END AS letter,
           row_number() OVER (PARTITION BY side_team_id ORDER BY kickoff_time DESC NULLS LAST, game_id DESC) AS rn
    FROM s)
SELECT team_id, string_agg(letter, '' ORDER BY rn) AS form FROM r WHERE rn <= {n} GROUP BY team_id
"""


def team_appearances_sql(games_sql: str) -> str:
    return f"""{_sides_sql(games_sql)}
SELECT side_team_id AS team_id, game_id, is_home, kickoff_time FROM s
"""


def team_game_outcomes_sql(games_sql: str) -> str:
    return f"""{_sides_sql(games_sql)}
SELECT side_team_id AS team_id, game_id,
       CASE WHEN points_for IS NULL OR points_against IS NULL THEN NULL
            WHEN points_for > points_against THEN 'W' WHEN points_for < points_against THEN 'L' ELSE 'D' END AS outcome,
       points_for, points_against
FROM s
"""
