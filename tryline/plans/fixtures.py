"""Fixture cards for fans: current odds joined to the match model with the
head-to-head record and recent form of both sides, exported as one search
document per game; plus the squad-value series built from player prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.functions.ids import stable_id, stable_id_sql
from tryline.operators.sides import head_to_head, recent_form
from tryline.plans.model import MatchModel
from tryline.sources.documents import latest_by

ODDS_COLUMNS = ["home_prob", "away_prob", "draw_prob", "home_odd", "away_odd", "draw_odd"]


def latest_game_odds(game_odds: DataFrame) -> DataFrame:
    """One current odds row per game: the update with the greatest
    ``updated_at``, then ``odds_id``. A null in it overwrites earlier values."""
    rows = game_odds.select(
        stable_id("source_game_id", F.col("data_source")).alias("game_id"),
        "data_source",
        *ODDS_COLUMNS,
        "updated_at",
        "odds_id",
    )
    return latest_by(rows, ["game_id"], [F.col("updated_at").desc(), F.col("odds_id").desc()])


def _context_parts(model: MatchModel, odds: DataFrame) -> DataFrame:
    model.prepare("games", "sides")
    games = model.game_rows().select(
        "game_id", "team_id", "opposition_team_id", "venue", "kickoff_time", "round", "league_id",
        "team_score", "opposition_score", "game_status",
    )
    teams = model.team_rows()
    home = teams.select(
        F.col("team_id"),
        F.col("name").alias("home_name"),
        F.col("abbreviation").alias("home_abbreviation"),
        F.col("image_url").alias("home_logo"),
        F.col("sport_id"),
    )
    away = teams.select(
        F.col("team_id").alias("opposition_team_id"),
        F.col("name").alias("away_name"),
        F.col("abbreviation").alias("away_abbreviation"),
        F.col("image_url").alias("away_logo"),
    )
    sports = model.sports().select(F.col("id").alias("sport_id"), F.col("name").alias("sport"))
    leagues = model.leagues().select("league_id", F.col("name").alias("league_name"))
    return (
        odds.join(games, "game_id", "left")
        .join(home, "team_id", "left")
        .join(away, "opposition_team_id", "left")
        .join(sports, "sport_id", "left")
        .join(leagues, "league_id", "left")
    )


def _missing_reason():
    return (
        F.when(F.col("team_id").isNull(), "game")
        .when(F.col("home_name").isNull() | F.col("away_name").isNull(), "team")
        .when(F.col("sport").isNull(), "sport")
        .when(F.col("league_name").isNull(), "league")
    )


def fixture_context_with_rejects(model: MatchModel, game_odds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(context, rejected): odds rows whose game, team, sport or league is
    missing go to ``rejected`` with the first missing part."""
    parts = _context_parts(model, latest_game_odds(game_odds)).withColumn("missing", _missing_reason())
    rejected = parts.filter(F.col("missing").isNotNull()).select("game_id", "data_source", "missing")
    return parts.filter(F.col("missing").isNull()).drop("missing"), rejected


def fixture_context(model: MatchModel, game_odds: DataFrame) -> DataFrame:
    """Game, both teams, the home team's sport and the league of each
    current odds row found among loaded games."""
    ctx, _ = fixture_context_with_rejects(model, game_odds)
    return ctx.select(
        "game_id", "team_id", "opposition_team_id", "home_name", "away_name", "venue",
        "kickoff_time", "round", "sport", "league_name",
    )


CARD_COLUMNS = [
    "game_id", "data_source", "team_id", "opposition_team_id", "home_name", "away_name",
    "home_abbreviation", "away_abbreviation", "home_logo", "away_logo", "venue",
    "kickoff_time", "round", "sport", "league_name", "status", *ODDS_COLUMNS,
    "h2h_home_wins", "h2h_away_wins", "h2h_draws", "home_form", "away_form", "odds_updated_at",
]


def fixture_cards(model: MatchModel, game_odds: DataFrame, n_form: int = 5, real_status: bool = False) -> DataFrame:
    """One 28-field card per current odds row: odds, context, the ordered
    head-to-head record and both teams' recent form. Cards are announced
    before kickoff, so the status is ``not_started`` unless ``real_status``."""
    ctx, _ = fixture_context_with_rejects(model, game_odds)
    games = model.games()
    h2h = head_to_head(games).select(
        "team_id", "opposition_team_id",
        F.col("home_wins").alias("h2h_home_wins"),
        F.col("away_wins").alias("h2h_away_wins"),
        F.col("draws").alias("h2h_draws"),
    )
    form = recent_form(games, n_form)
    home_form = form.select("team_id", F.col("form").alias("home_form"))
    away_form = form.select(F.col("team_id").alias("opposition_team_id"), F.col("form").alias("away_form"))
    cards = (
        ctx.join(h2h, ["team_id", "opposition_team_id"], "left")
        .join(home_form, "team_id", "left")
        .join(away_form, "opposition_team_id", "left")
        .select(
            "*",
            (F.col("game_status") if real_status else F.lit("not_started")).alias("status"),
            F.col("updated_at").alias("odds_updated_at"),
        )
    )
    for c in ("h2h_home_wins", "h2h_away_wins", "h2h_draws"):
        cards = cards.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return cards.select(*CARD_COLUMNS)


def index_name(league_name) -> F.Column:
    """Search index of a card: the league name lower-cased, spaces as hyphens."""
    col = F.col(league_name) if isinstance(league_name, str) else league_name
    return F.replace(F.lower(col), F.lit(" "), F.lit("-"))


def fixture_documents(cards: DataFrame) -> DataFrame:
    """One search document per game (the newest odds win), as
    (index, doc_id, document JSON)."""
    latest = latest_by(cards, ["game_id"], [F.col("odds_updated_at").desc_nulls_last()])
    return latest.select(
        index_name("league_name").alias("index"),
        F.col("game_id").alias("doc_id"),
        F.to_json(F.struct(*[F.col(c) for c in CARD_COLUMNS])).alias("document"),
    )


def bulk_lines(documents: DataFrame) -> DataFrame:
    """Bulk-index NDJSON: one row per document with its action line and its
    document line, which thus always stay together."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return documents.select(F.concat_ws("\n", action, "document").alias("value"))


def latest_prices(price_updates: DataFrame) -> DataFrame:
    """A player's market price per game: the latest non-null update (by
    ``updated_at``, then ``price_id``) for each athlete and game, with ids
    derived like every other source id (UUIDv5 of the source id and the
    provider)."""
    prices = price_updates.filter(F.col("updated_price").isNotNull()).select(
        stable_id("source_athlete_id", F.col("data_source")).alias("athlete_id"),
        stable_id("source_game_id", F.col("data_source")).alias("game_id"),
        "data_source",
        "updated_price",
        "updated_at",
        "price_id",
    )
    return latest_by(prices, ["athlete_id", "game_id"], [F.col("updated_at").desc(), F.col("price_id").desc()])


def squad_value(model: MatchModel, price_updates: DataFrame, year: int, k: int = 23, min_games: int = 30) -> DataFrame:
    """Per team and game kicked off in ``year``: the sum of the ``k`` highest
    player prices (latest non-null price per athlete and game), with the
    team's games numbered by kickoff; teams with fewer than ``min_games``
    such games are left out."""
    prices = latest_prices(price_updates)
    games = model.games().filter(F.year("kickoff_time") == year).select("game_id", "kickoff_time")
    roster = model.rosters().select("game_id", "team_id", "athlete_id")
    priced = prices.join(games, "game_id", "left_semi").join(roster, ["game_id", "athlete_id"], "inner")
    w_top = Window.partitionBy("team_id", "game_id").orderBy(F.col("updated_price").desc(), F.col("athlete_id"))
    top = priced.withColumn("r", F.row_number().over(w_top)).filter(F.col("r") <= k)
    value = top.groupBy("team_id", "game_id").agg(F.sum("updated_price").alias("value")).join(games, "game_id")
    per_team = value.groupBy("team_id").agg(F.count(F.lit(1)).alias("n_games")).filter(F.col("n_games") >= min_games)
    kept = value.join(per_team.select("team_id"), "team_id", "left_semi")
    w_seq = Window.partitionBy("team_id").orderBy(F.col("kickoff_time").asc_nulls_last(), F.col("game_id"))
    return kept.select("team_id", "game_id", F.row_number().over(w_seq).alias("seq"), "value")


def squad_value_at_kickoff(games: DataFrame, rosters: DataFrame, price_updates: DataFrame, k: int = 23) -> DataFrame:
    """Sum of the ``k`` highest prices of each team's listed players, as known
    when the game kicked off.

    Updates and games of a player are put in one order of time, so that a
    single pass carries the latest price to every kickoff. An update at the
    kickoff itself counts; null prices leave the older one standing.
    """
    updates = price_updates.filter("updated_price IS NOT NULL").select(
        stable_id("source_athlete_id", F.col("data_source")).alias("athlete_id"), F.col("updated_at").cast("timestamp_ntz").alias("at"),
        F.lit(0).alias("is_game"), "price_id", F.col("updated_price").alias("price"), F.lit(None).cast("string").alias("game_id"), F.lit(None).cast("string").alias("team_id"),
    )
    listed = rosters.select("game_id", "team_id", "athlete_id").distinct().join(games.filter("kickoff_time IS NOT NULL").select("game_id", "kickoff_time"), "game_id")
    kickoffs = listed.select(
        "athlete_id", F.col("kickoff_time").alias("at"), F.lit(1).alias("is_game"), F.lit(None).cast("long").alias("price_id"), F.lit(None).cast("double").alias("price"), "game_id", "team_id"
    )
    order = Window.partitionBy("athlete_id").orderBy("at", "is_game", "price_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = updates.unionByName(kickoffs).withColumn("price", F.last("price", ignorenulls=True).over(order)).filter("is_game = 1")
    prices = F.sort_array(F.collect_list("price"), asc=False)  # a team lists a few dozen players
    teams = known.groupBy("team_id", "game_id").agg(F.count("price").alias("priced"), prices.alias("prices"))
    value = F.aggregate(F.slice("prices", 1, k), F.lit(0.0), lambda total, price: total + price)
    return teams.select("team_id", "game_id", "priced", F.when(F.col("priced") > 0, value).alias("value"))


# SQL of ``latest_game_odds`` over a table named ``game_odds``; the game id
# is the UUIDv5 (DNS namespace) of source_game_id followed by data_source.
LATEST_GAME_ODDS_SQL = f"""
SELECT game_id, home_prob, away_prob, draw_prob, home_odd, away_odd, draw_odd, updated_at FROM (
    SELECT {stable_id_sql("source_game_id", "data_source")} AS game_id, * FROM game_odds)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, odds_id DESC) = 1
"""

# SQL of the price table (``athlete_price_history``) over ``price_updates``.
ATHLETE_PRICE_HISTORY_SQL = f"""
SELECT athlete_id, game_id, data_source, updated_price AS price, updated_at FROM (
    SELECT {stable_id_sql("source_athlete_id", "data_source")} AS athlete_id,
           {stable_id_sql("source_game_id", "data_source")} AS game_id,
           data_source, updated_price, updated_at, price_id
    FROM price_updates WHERE updated_price IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY athlete_id, game_id ORDER BY updated_at DESC, price_id DESC) = 1
"""
