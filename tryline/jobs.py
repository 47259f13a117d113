"""Runnable jobs: each takes a session and the folder of landed tables and
returns its result DataFrame. Jobs that maintain tables write them under a
fresh run folder in ``spark.checkpoint.dir`` and return what they stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.functions.ids import stable_id
from tryline.operators import sides
from tryline.plans import (
    fixtures, images, incremental, quality, ratings, reference, refits, seasons, strength, timeline, winprob,
)
from tryline.plans.feeds import PROVIDERS
from tryline.plans.model import GAME_COLUMNS, MatchModel, StoredModel
from tryline.session import run_path, temporary_runs
from tryline.settings import DEFAULT, Settings
from tryline.sinks.store import KeyedStore
from tryline.sources import directory, documents
from tryline.sources.coefficients import model_coefficient_vectors as _vectors
from tryline.sources.coefficients import read_coefficient_folder
from tryline.sources.tables import Catalog
from tryline.operators.ontology import provider_ontology as _provider_ontology
from tryline.operators.ontology import unmapped_actions as _unmapped


CHANGED_GAMES = "game_id string, data_source string, team_score bigint, opposition_score bigint, game_status string, change string"


def _catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def _model(spark: SparkSession, root: str, providers=PROVIDERS, settings: Settings = DEFAULT) -> MatchModel:
    return MatchModel(_catalog(spark, root), providers, settings.mlr)


def _folder(spark: SparkSession, name: str, settings: Settings) -> str:
    return f"{settings.store.rstrip('/')}/{name}" if settings.store else run_path(spark, name)


def _store(spark: SparkSession, name: str, settings: Settings = DEFAULT) -> KeyedStore:
    return KeyedStore(spark, _folder(spark, name, settings))


# ------------------------------------------------------------------ files and manifests


def latest_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Current landing of each landed path."""
    return documents.latest_feed_files(_catalog(spark, root).feed_files)


def parse_feed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Validity, envelope and size of every current file."""
    return documents.document_flags(documents.latest_feed_files(_catalog(spark, root).feed_files))


def build_feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    """mlr games found from landed paths, written as the manifest table."""
    manifest = documents.mlr_file_manifest(_catalog(spark, root).feed_files)
    return _store(spark, "mlr-manifest").write("mlr_manifest", manifest)


def list_landed_files(spark: SparkSession, root: str, prefix: str = "", suffix: str = ".json") -> DataFrame:
    """Put every current file into storage and list what lies there."""
    folder = _folder(spark, "landed-files", DEFAULT)
    written = documents.store_files(documents.latest_feed_files(_catalog(spark, root).feed_files), folder)
    if not written:
        return spark.createDataFrame([], "path string, n_bytes bigint")
    return documents.list_files(spark, folder, prefix, suffix)


def manifest_games(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned endpoint manifest."""
    m = documents.manifest_games(_catalog(spark, root).feed_manifest)
    return m.select(
        "provider", "game_key", "competition_id", "league_name", "sport_id", "season_start", "season_end", "game_start"
    )


def quarantined_games(spark: SparkSession, root: str) -> DataFrame:
    """Games that cannot be loaded with the first failing reason: the load
    sets them aside, loads the remaining games and writes the list next to
    the loaded tables."""
    store = _store(spark, "quarantine")
    with temporary_runs(spark):
        _model(spark, root).write(store)
    return store.read("quarantined_games")


# ------------------------------------------------------------------ ingestion


def _ingest(spark: SparkSession, root: str, providers, name: str) -> DataFrame:
    store = _store(spark, name)
    with temporary_runs(spark):
        return _model(spark, root, providers).write(store)["games_seasons"].select(*GAME_COLUMNS)


def ingest_mlr_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the mlr feed into the keyed model; returns the stored games."""
    return _ingest(spark, root, ("mlr",), "ingest-mlr")


def ingest_urc_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the urc feed into the keyed model; returns the stored games."""
    return _ingest(spark, root, ("urc",), "ingest-urc")


def ingest_sage_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the sage feed into the keyed model; returns the stored games."""
    return _ingest(spark, root, ("sage",), "ingest-sage")


def ingest_pulse_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the pulse feed into the keyed model; returns the stored games."""
    return _ingest(spark, root, ("pulse",), "ingest-pulse")


def ingest_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Load all four feeds, each upserted into its own part of every table."""
    return _ingest(spark, root, PROVIDERS, "ingest-all")


def incremental_feed_load(
    spark: SparkSession, root: str, since: str = "2025-01-01 00:00:00", settings: Settings = DEFAULT
) -> DataFrame:
    """Load the files that landed after the last run into the tables it kept,
    and tell which games are new or changed. Without an earlier run, one up to
    ``since`` comes first."""
    cat, store = _catalog(spark, root), _store(spark, "feeds", settings)
    if incremental.loaded_until(store) is None:
        incremental.load_landings(cat, store, settings.mlr, until=since)
    before = store.read("games_seasons")
    incremental.load_landings(cat, store, settings.mlr)
    after = store.read("games_seasons")
    if after is None:  # no file has ever landed
        return spark.createDataFrame([], CHANGED_GAMES)
    return incremental.changed_games(before, after).select(
        "game_id", "data_source", "team_score", "opposition_score", "game_status", "change"
    )


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows offered and written per table and provider in a full load."""
    store = _store(spark, "load-metrics")
    with temporary_runs(spark):
        _model(spark, root).write(store)
    rows = [(m["table_name"], m["part"], m["offered"], m["written"]) for m in store.metrics]
    df = spark.createDataFrame(rows, "table_name string, data_source string, offered bigint, written bigint")
    return df.withColumn("success_ratio", F.try_divide(F.col("written").cast("double"), F.col("offered")))


# ------------------------------------------------------------------ model views


def match_games(spark: SparkSession, root: str) -> DataFrame:
    """One game row per loaded match of all four providers."""
    return _model(spark, root).games()


def match_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """League, season and competition rows of the loaded games."""
    return _model(spark, root).dimensions()


def match_teams(spark: SparkSession, root: str) -> DataFrame:
    """One row per team, from its latest game."""
    return _model(spark, root).teams()


def athlete_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per athlete, from the player's latest game."""
    return _model(spark, root).athletes()


def team_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct team and athlete pair."""
    return _model(spark, root).memberships()


def game_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Shirt number, position and substitute flag per game and player."""
    return _model(spark, root).rosters()


def team_action_facts(spark: SparkSession, root: str) -> DataFrame:
    """Team statistics as canonical action rows."""
    return _model(spark, root).team_actions()


def player_action_facts(spark: SparkSession, root: str) -> DataFrame:
    """Player statistics as canonical action counts."""
    return _model(spark, root).player_actions()


def provider_ontology(spark: SparkSession, root: str, provider: str = "mlr") -> DataFrame:
    """One provider's raw-to-canonical action mapping."""
    return _provider_ontology(_catalog(spark, root).action_ontology, provider)


def unmapped_actions(spark: SparkSession, root: str) -> DataFrame:
    """Raw stat names in valid documents that the ontology does not map, with
    occurrence counts."""
    model = _model(spark, root)
    f = model.document_frames
    stats = f.team_stats.select("provider", "raw").unionByName(f.player_stats.select("provider", "raw"))
    return _unmapped(stats, model.actions).groupBy("provider", "raw").agg(F.count(F.lit(1)).alias("occurrences"))


def stable_ids(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic id of every athlete, team and game that valid documents
    name, per provider."""
    f = _model(spark, root).document_frames
    src = (
        f.players.select("provider", F.lit("athlete").alias("kind"), F.col("player_src").alias("source_id"))
        .unionByName(f.sides.select("provider", F.lit("team").alias("kind"), F.col("team_src").alias("source_id")))
        # A report without its results file names teams only beside their stats.
        .unionByName(f.team_stats.select("provider", F.lit("team").alias("kind"), F.col("team_src").alias("source_id")))
        .unionByName(f.players.select("provider", F.lit("team").alias("kind"), F.col("team_src").alias("source_id")))
        .unionByName(f.games.select("provider", F.lit("game").alias("kind"), F.col("game_key").alias("source_id")))
        .filter(F.col("source_id").isNotNull())
        .distinct()
    )
    return src.select("provider", "kind", "source_id", stable_id("source_id", F.col("provider")).alias("id"))


def game_status_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Canonical status of each mlr game."""
    return timeline.game_status_mapping(_catalog(spark, root))


# ------------------------------------------------------------------ fixtures


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Home wins, away wins and draws per ordered pair of teams."""
    return sides.head_to_head(_model(spark, root).games())


def recent_form(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each team's last five games as a W/L/D string, newest first."""
    return sides.recent_form(_model(spark, root).games(), settings.form_games)


def team_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Every game a team played, with its side."""
    return sides.team_appearances(_model(spark, root).games())


def team_game_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each team's result in each game from its own side."""
    return sides.team_game_outcomes(_model(spark, root).games())


def latest_game_odds(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Current odds per game, upserted into the keyed odds table; an update
    older than the stored one changes nothing."""
    odds = fixtures.latest_game_odds(_catalog(spark, root).game_odds).drop("odds_id", "data_source")
    columns, store = odds.columns, _store(spark, "game-odds", settings)
    stored = store.read("game_odds")
    if stored is not None:
        known = stored.select("game_id", F.col("updated_at").alias("stored_at"))
        odds = odds.join(known, "game_id", "left").where("stored_at IS NULL OR updated_at >= stored_at").select(*columns)
    return store.upsert("game_odds", odds, ["game_id"]).select(*columns)


def fixture_context(spark: SparkSession, root: str) -> DataFrame:
    """Game, teams, sport and league of each current odds row; odds rows
    whose game, team, sport or league is missing are written aside."""
    cat = _catalog(spark, root)
    ctx, rejected = fixtures.fixture_context_with_rejects(MatchModel(cat, PROVIDERS, DEFAULT.mlr), cat.game_odds)
    _store(spark, "fixture-context").write("rejected_odds", rejected)
    return ctx.select(
        "game_id", "team_id", "opposition_team_id", "home_name", "away_name", "venue",
        "kickoff_time", "round", "sport", "league_name",
    )


def fixture_cards(spark: SparkSession, root: str) -> DataFrame:
    """One fan card per current odds row."""
    cat = _catalog(spark, root)
    return fixtures.fixture_cards(MatchModel(cat, PROVIDERS, DEFAULT.mlr), cat.game_odds, DEFAULT.form_games)


def fixture_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fixture cards as one search document per game, with the bulk NDJSON
    written for indexing."""
    cat = _catalog(spark, root)
    cards = fixtures.fixture_cards(MatchModel(cat, PROVIDERS, DEFAULT.mlr), cat.game_odds, DEFAULT.form_games)
    store = _store(spark, "fixture-documents")
    docs = store.upsert("fixture_documents", fixtures.fixture_documents(cards), ["doc_id"])
    fixtures.bulk_lines(docs).write.mode("errorifexists").text(store.root + "/bulk")
    return docs


def athlete_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Latest market price per athlete and game, upserted as the keyed price
    table the squad-value series reads."""
    prices = fixtures.latest_prices(_catalog(spark, root).price_updates).select(
        "athlete_id", "game_id", "data_source", F.col("updated_price").alias("price"), "updated_at"
    )
    return _store(spark, "athlete-prices").upsert("athlete_price_history", prices, ["athlete_id", "game_id"])


def squad_value(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sum of each team's top player prices per game in a year."""
    cat = _catalog(spark, root)
    return fixtures.squad_value(
        MatchModel(cat, PROVIDERS, settings.mlr), cat.price_updates, settings.squad_year,
        settings.squad_size, settings.squad_min_games,
    )


def squad_value_at_kickoff(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Value of each team's listed players at the prices known at kickoff."""
    model = _model(spark, root).prepare("games", "players")
    return fixtures.squad_value_at_kickoff(model.games(), model.rosters(), _catalog(spark, root).price_updates, settings.squad_size)


# ------------------------------------------------------------------ seasons


def _provider_games(model: MatchModel) -> DataFrame:
    return model.game_rows().select(*GAME_COLUMNS, F.col("provider").alias("data_source"))


def _counted_results(model: MatchModel) -> DataFrame:
    games = _provider_games(model)
    return strength.counted_results(games, seasons.finished_games(games, model.catalog.status_map))


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Every team's rating in points, from all results of its provider."""
    return strength.team_strength(_counted_results(_model(spark, root)))


def forecast_games(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of every game from the results known before its month."""
    model = _model(spark, root)
    return strength.forecast_games(_provider_games(model), _counted_results(model))


def action_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every player action with subtotals by provider, league, team
    and position."""
    model = _model(spark, root).prepare("games", "players", "player_stats")
    return seasons.action_totals(model.player_actions(), model.games(), model.rosters())


def active_athletes(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Different players of each provider's games in the last ``days`` days,
    from stored daily summaries."""
    model = _model(spark, root).prepare("games", "players")
    daily = seasons.daily_athletes(_provider_games(model), model.rosters())
    return seasons.active_athletes(_store(spark, "active-athletes").write("daily_athletes", daily), days)


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    """League table of every season with each team's results and form."""
    return seasons.league_standings(_model(spark, root).games(), _catalog(spark, root).status_map)


def athlete_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Season totals, rates per 80 minutes and league ranks of players."""
    model = _model(spark, root).prepare("games", "player_stats")
    return seasons.athlete_season_stats(model.games(), model.player_actions())


# ------------------------------------------------------------------ ratings


def load_reference_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store thresholds, xP weights and coefficients; return thresholds."""
    return reference.load_reference_tables(_catalog(spark, root), _store(spark, "reference"))


def refresh_rating_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the rating cut-offs from all games and put them into the
    stored threshold table, whose points and other rows stay. Keys with an
    unknown impact are written aside."""
    cat, store = _catalog(spark, root), _store(spark, "thresholds")
    store.upsert("power_ranking_coefficients", ratings.threshold_table(cat.rating_thresholds), refits.THRESHOLD_KEY)
    store.write("unknown_impacts", ratings.unknown_impacts(cat.rating_thresholds))
    cuts = store.write("rating_cut_offs", refits.rating_cut_offs(MatchModel(cat, PROVIDERS, DEFAULT.mlr), cat.rating_thresholds))
    store.upsert("power_ranking_coefficients", cuts.drop("impact", "n_rows"), refits.THRESHOLD_KEY)
    return cuts


def recent_games(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Loaded games inside the look-back window."""
    g = ratings.recent_games(_model(spark, root).games(), settings.as_of, settings.look_back_days)
    return g.select("game_id", "kickoff_time", "team_id", "opposition_team_id")


def rating_grid(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows paired with their threshold rows and counts."""
    cat = _catalog(spark, root)
    grid = ratings.rating_grid(MatchModel(cat, PROVIDERS, DEFAULT.mlr), cat.rating_thresholds)
    return grid.select("game_id", "athlete_id", "team_id", "action_name", "impact", "n")


def rating_points(spark: SparkSession, root: str) -> DataFrame:
    """Tier points per player, game and rated action; threshold rows with an
    unknown impact are written aside."""
    cat = _catalog(spark, root)
    _store(spark, "rating-points").write("unknown_impacts", ratings.unknown_impacts(cat.rating_thresholds))
    return ratings.rating_points(MatchModel(cat, PROVIDERS, DEFAULT.mlr), cat.rating_thresholds)


def _rankings(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> tuple[MatchModel, DataFrame]:
    cat = _catalog(spark, root)
    model = MatchModel(cat, PROVIDERS, settings.mlr)
    return model, ratings.power_rankings(model, cat.rating_thresholds, settings.as_of, settings.look_back_days)


def power_rankings(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ratings of players in recent games, upserted by athlete and game."""
    model, ranks = _rankings(spark, root, settings)
    store = _store(spark, "power-rankings")
    store.write("rating_rejects", ratings.rating_rejects(model, model.catalog.rating_thresholds))
    return store.upsert("athlete_match_power_rankings", ranks, ["athlete_id", "game_id"])


def rating_box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of non-zero ratings."""
    return ratings.rating_box_summary(_rankings(spark, root)[1])


def rating_histogram(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Equal-width histogram of non-zero ratings."""
    return ratings.rating_histogram(_rankings(spark, root, settings)[1], settings.histogram_bins)


def rating_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of non-zero ratings per sport."""
    model, ranks = _rankings(spark, root)
    return ratings.rating_quantiles_approx(model, ranks)


def unmapped_positions(spark: SparkSession, root: str) -> DataFrame:
    """Raw positions and shirt numbers the position ontology lacks."""
    model = _model(spark, root)
    return ratings.unmapped_positions(model, model.document_frames.players)


def ingest_and_rate(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Scheduled run: load all feeds, then rate recent games from the stored
    tables; returns the stored ratings."""
    cat = _catalog(spark, root)
    model = MatchModel(cat, PROVIDERS, settings.mlr)
    store = _store(spark, "ingest-and-rate", settings)
    with temporary_runs(spark):
        model.write(store)
        ranks = ratings.power_rankings(StoredModel(model, store), cat.rating_thresholds, settings.as_of, settings.look_back_days)
        store.write("rating_rejects", ratings.rating_rejects(model, cat.rating_thresholds))
        return store.upsert("athlete_match_power_rankings", ranks, ["athlete_id", "game_id"])


# ------------------------------------------------------------------ quality


def table_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the loaded tables; one CSV report per table and provider."""
    model = _model(spark, root)
    tables = quality.staged_tables(model)
    quality.write_reports(quality.provider_profiles(model, tables=tables), run_path(spark, "profile-reports"))
    return quality.table_profiles(model, tables=tables)


def column_profiles(spark: SparkSession, root: str, table: str = "timeline_events") -> DataFrame:
    """Null percentage of every column of one raw table."""
    return quality.column_profiles(_catalog(spark, root).table(table))


def column_duplicates(spark: SparkSession, root: str, table: str = "feed_manifest") -> DataFrame:
    """Repeats per column of one raw table."""
    return quality.column_duplicates(_catalog(spark, root).table(table))


def image_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of athletes with an image per provider."""
    return quality.image_coverage(_model(spark, root))


def distinct_athletes_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct athletes per provider and season year."""
    return quality.distinct_athletes_approx(_model(spark, root))


# ------------------------------------------------------------------ images and directory


def image_asset_plan(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Source, target key and public URL of every team and player image."""
    return images.image_asset_plan(_model(spark, root), settings.image_base_url)


def update_team_images(spark: SparkSession, root: str) -> DataFrame:
    """Image URLs set on existing teams."""
    return images.update_team_images(_model(spark, root))


def patch_athlete_images(spark: SparkSession, root: str) -> DataFrame:
    """Athletes' image column patched from player image URLs."""
    return images.patch_athlete_images(_model(spark, root))


def image_asset_sync(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the image plan, and the teams and athletes with the public URLs of
    their images; returns the stored plan."""
    model = _model(spark, root)
    store = _store(spark, "image-sync")
    plan = store.write("image_asset_plan", images.image_asset_plan(model, settings.image_base_url))
    teams, athletes = images.with_public_urls(model.team_rows(), model.athlete_rows(), plan)
    store.write("teams", teams)
    store.write("athletes", athletes)
    return plan


def team_directory(spark: SparkSession, root: str) -> DataFrame:
    """Successful team-directory responses appended as team rows."""
    return _store(spark, "team-directory").append(
        "team_directory", directory.team_directory(_catalog(spark, root).directory_responses)
    )


# ------------------------------------------------------------------ play-by-play


def live_event_facts(spark: SparkSession, root: str) -> DataFrame:
    """One play-by-play fact per live event, keyed for upsert."""
    return timeline.live_event_facts(_catalog(spark, root).timeline_events)


def player_timeline_events(spark: SparkSession, root: str) -> DataFrame:
    """Counted participant rows of mapped timeline events."""
    return timeline.player_timeline_events(_catalog(spark, root)).drop("event_time")


def team_timeline_events(spark: SparkSession, root: str) -> DataFrame:
    """Mapped timeline events with the final score."""
    return timeline.team_timeline_events(_catalog(spark, root))


def snapshot_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative team metrics per snapshot time."""
    return timeline.snapshot_metrics(_catalog(spark, root))


def reconcile_live_scores(spark: SparkSession, root: str) -> DataFrame:
    """Official, live and snapshot scores of each game, and whether they differ."""
    return timeline.reconcile_live_scores(_catalog(spark, root))


def ordered_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Live events numbered in match order."""
    return timeline.ordered_timeline(_catalog(spark, root).timeline_events)


def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Game clock and gap to the previous event."""
    return timeline.event_gaps(_catalog(spark, root).timeline_events)


def latest_live_event(spark: SparkSession, root: str) -> DataFrame:
    """The newest event of each live game."""
    return timeline.latest_live_event(_catalog(spark, root).timeline_events)


def action_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct live action labels with event counts."""
    return timeline.action_vocabulary(_catalog(spark, root).timeline_events)


def option_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct option pairs per event name."""
    return timeline.option_vocabulary(_catalog(spark, root).timeline_events)


def known_raw_actions(spark: SparkSession, root: str) -> DataFrame:
    """mlr player metrics the ontology knows, under their raw names."""
    return timeline.known_raw_actions(_catalog(spark, root))


def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    """Live events with home, away and acting team names."""
    return timeline.enriched_events(_catalog(spark, root))


# ------------------------------------------------------------------ win probability


def live_model(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> winprob.LiveModel:
    cat = _catalog(spark, root)
    return winprob.LiveModel(
        cat.timeline_events, cat.xp_weights, cat.model_coefficients, timeline.results_sides(cat),
        settings.mlr.competition_id, settings.mlr.sport_id, settings.prior,
    )


def model_coefficient_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient text parsed into numeric vectors."""
    return _vectors(_catalog(spark, root).model_coefficients)


def model_curves(spark: SparkSession, root: str) -> DataFrame:
    """Mean curves of every model on the 5-minute grid."""
    return winprob.model_curves(_catalog(spark, root).model_coefficients)


def event_xp(spark: SparkSession, root: str) -> DataFrame:
    """xP credited to the acting side of each live event."""
    return live_model(spark, root).xp().select(
        "game_key", "event_id", "home_xp", "away_xp", "xp_diff", "score_diff"
    )


def team_xp_by_name(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """xP of each live event credited to the side whose name (spaces trimmed)
    the event's team carries, for feeds whose events name teams without ids."""
    cat = _catalog(spark, root)
    ev = timeline.unique_events(cat.timeline_events)
    return winprob.event_xp(ev, cat.xp_weights, timeline.results_sides(cat), settings.mlr.sport_id, by="name").select(
        "game_key", "event_id", "home_xp", "away_xp", "xp_diff", "score_diff"
    )


def cumulative_xp(spark: SparkSession, root: str) -> DataFrame:
    """Running xP difference through each game."""
    return live_model(spark, root).cumulative().select("game_key", "event_id", "cum_xp_diff")


def outcome_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of each event's state given a home win and a loss."""
    return live_model(spark, root).scored().select("game_key", "event_id", "f_win", "f_loss")


def margin_probability(spark: SparkSession, root: str) -> DataFrame:
    """Chance the home side finishes ahead from score and time left."""
    return live_model(spark, root).scored().select("game_key", "event_id", "margin")


def win_probability_batch(spark: SparkSession, root: str) -> DataFrame:
    """Home and away win probability after every live event; the latest
    event's probabilities per game are written as the live odds table."""
    probs = live_model(spark, root).probabilities().select(
        "game_key", "event_id", F.col("match_time").alias("game_time"), "home_prob", "away_prob",
        "match_time_ms", "time_of_day",
    )
    store = _store(spark, "win-probability")
    stored = store.write("win_probability", probs)
    latest = documents.latest_by(
        stored, ["game_key"], [F.col("match_time_ms").desc(), F.col("time_of_day").desc(), F.col("event_id").desc()]
    )
    store.upsert("live_odds", latest.drop("match_time_ms", "time_of_day"), ["game_key"])
    return stored.select("game_key", "event_id", "game_time", "home_prob", "away_prob")


def _first_sport(xp_weights: DataFrame) -> str | None:
    return xp_weights.agg(F.min("sports_id")).first()[0]


def fit_win_probability_model(spark: SparkSession, root: str, sports_id: str | None = None) -> DataFrame:
    """Refit each competition's win-probability coefficients, write them as
    coefficient files and load these into the keyed coefficient table."""
    cat, store = _catalog(spark, root), _store(spark, "fitted-model")
    sport = sports_id or _first_sport(cat.xp_weights)
    fitted = store.write("fitted_coefficients", refits.fit_win_probability(cat, sport))
    files = f"{store.root}/coefficient-files"
    lines = refits.coefficient_lines(fitted)
    lines.repartition("competition_name").write.partitionBy("competition_name").csv(files)
    if not fitted.isEmpty():
        store.upsert("in_game_model_coefficients", _vectors(read_coefficient_folder(spark, files, sport)), ["sport_id", "competition_id", "coefficient"])
    return fitted


def refresh_xp_weights(spark: SparkSession, root: str, sports_id: str | None = None) -> DataFrame:
    """Re-estimate what each live action is worth and put it into the stored
    weight table, whose other rows stay."""
    cat, store = _catalog(spark, root), _store(spark, "xp-weights")
    store.upsert("xp_ratings", reference.xp_ratings(cat.xp_weights), ["sports_id", "action"])
    values = refits.action_values(cat).select(F.lit(sports_id or _first_sport(cat.xp_weights)).alias("sports_id"), "action", "events", "xp_rating")
    values = store.write("action_values", values)
    store.upsert("xp_ratings", values.drop("events"), ["sports_id", "action"])
    return values


def win_probability_calibration(spark: SparkSession, root: str, competition_id: str | None = None, sports_id: str | None = None) -> DataFrame:
    """In-game win probabilities against final results."""
    cat = _catalog(spark, root)
    first = cat.model_coefficients.agg(F.min(F.struct("competition_id", "sport_id"))).first()[0]
    live = winprob.LiveModel(
        cat.timeline_events, cat.xp_weights, cat.model_coefficients, timeline.results_sides(cat),
        competition_id or first and first["competition_id"], sports_id or first and first["sport_id"], DEFAULT.prior,
    )
    return winprob.calibration(live.probabilities(), refits.finished_results(cat))


# ------------------------------------------------------------------ streams


def _event_stream(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root).stream("timeline_events")


def stream_live_events(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream the live event feed into the play-by-play fact table (keyed by
    athlete, game, team and time); returns the table once the available
    events are in."""
    from tryline.streaming.live import live_events_stream

    out = _folder(spark, "stream-live-events", settings)
    events = _event_stream(spark, root)
    stream = live_events_stream(spark, out, events.schema)
    stream.run(events, f"{out}/checkpoint").awaitTermination()
    return stream.table("live_events").select(*timeline.LIVE_FACT_COLUMNS)


def stream_play_spells(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream the live event feed into the table of spells of play."""
    from tryline.streaming.live import play_spells_stream

    out, events = _folder(spark, "stream-play-spells", settings), _event_stream(spark, root)
    stream = play_spells_stream(spark, out, events.schema)
    stream.run(events, f"{out}/checkpoint").awaitTermination()
    return stream.table("play_spells")


def stream_silent_games(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream the live event feed and report where it fell silent before a
    game was over."""
    from tryline.streaming.live import arrival_gaps_stream

    out, events = _folder(spark, "stream-silent-games", settings), _event_stream(spark, root)
    stream = arrival_gaps_stream(spark, out, events.schema)
    stream.run(events, f"{out}/checkpoint").awaitTermination()
    return timeline.silent_games(stream.table("arrival_gaps")).select("game_key", "silent_since", "last_minute", "resumed_at")


def _win_probability_stream(spark: SparkSession, root: str, settings: Settings = DEFAULT):
    from tryline.streaming.live import win_probability_stream

    cat = _catalog(spark, root)
    out = _folder(spark, "stream-win-probability", settings)
    events = _event_stream(spark, root)
    sides = timeline.results_sides(cat).select("game_key", "home_team_id", "away_team_id", "home_name", "away_name")
    stream = win_probability_stream(
        spark, out, events.schema, cat.xp_weights, cat.model_coefficients, sides,
        settings.mlr.competition_id, settings.mlr.sport_id, settings.prior,
    )
    stream.run(events, f"{out}/checkpoint").awaitTermination()
    return stream


def stream_win_probability(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream the live event feed into per-event win probabilities; returns
    them once the available events are in."""
    return _win_probability_stream(spark, root, settings).table("win_probability").select(
        "game_key", "event_id", "game_time", "home_prob", "away_prob"
    )


def stream_live_odds(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream the live event feed into the live odds table, one row per game
    with its latest event's probabilities."""
    return _win_probability_stream(spark, root, settings).table("live_odds").select(
        "game_key", "game_time", "team_name", "opponent_name", "home_prob", "away_prob"
    )


def stream_snapshots(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream landed snapshot files into the cumulative team-metric table;
    unreadable files go to the stream's quarantine table."""
    from tryline.streaming.live import snapshot_files, snapshot_stream

    cat = _catalog(spark, root)
    out = _folder(spark, "stream-snapshots", settings)
    files = snapshot_files(cat.stream("feed_files")).select(*documents.FILE_COLUMNS)
    stream = snapshot_stream(spark, out, files.schema)
    stream.run(files, f"{out}/checkpoint").awaitTermination()
    return stream.table("snapshot_metrics")


def stream_quarantined_snapshots(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream landed snapshot files, load the readable ones, and return every
    landing that was set aside, with the reason."""
    from tryline.streaming.live import rejected_snapshot_stream, snapshot_files

    stream_snapshots(spark, root, settings)
    out = _folder(spark, "stream-quarantined-snapshots", settings)
    files = snapshot_files(_catalog(spark, root).stream("feed_files")).select(*documents.FILE_COLUMNS)
    stream = rejected_snapshot_stream(spark, out, files.schema)
    stream.run(files, f"{out}/checkpoint").awaitTermination()
    return stream.table("rejected_snapshots")
