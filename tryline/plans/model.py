"""The keyed match model built from the normalised feeds.

``MatchModel`` turns :class:`tryline.plans.feeds.FeedFrames` into the
relational tables every downstream job reads: games, teams, leagues and
seasons, athletes, team memberships, rosters and the long-format action
facts. ``write`` upserts them, parents first, into a :class:`KeyedStore`.
"""

from __future__ import annotations

from copy import copy
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.functions.ids import stable_id
from tryline.functions.text import to_double
from tryline.operators.ontology import (
    action_lookup,
    map_actions,
    map_positions,
    map_status,
    position_lookup,
)
from tryline.plans.feeds import PROVIDERS, FeedFrames, MlrSettings, normalise
from tryline.session import run_concurrently, stage
from tryline.sinks.store import KeyedStore
from tryline.sources.documents import latest_by
from tryline.sources.tables import Catalog

GAME_COLUMNS = [
    "game_id", "team_id", "opposition_team_id", "team_score", "opposition_score",
    "venue", "kickoff_time", "competition_name", "league_id", "round", "game_status",
]

# Declared keys of the stored tables.
TABLE_KEYS = {
    "organizations": ["id"],
    "sports": ["id"],
    "competitions": ["id"],
    "seasons": ["id"],
    "leagues": ["id"],
    "teams": ["team_id"],
    "games_seasons": ["game_id"],
    "team_actions": ["game_id", "team_id", "action"],
    "athletes": ["athlete_id"],
    "teams_athletes": ["athlete_id", "team_id"],
    "game_roster": ["athlete_id", "game_id", "team_id"],
    "sports_action": ["game_id", "team_id", "athlete_id", "action"],
    "sports_action_pbp": ["athlete_id", "game_id", "team_id", "timestamp"],
}


#: Tables that a load replaces game by game; the others are upserted by key.
GAME_TABLES = ("games_seasons", "team_actions", "game_roster", "sports_action")
#: The game that an entity's row comes from.
ORIGIN = ["kickoff_time", "game_key"]
#: Stands for an unknown kickoff, which is older than any other.
FIRST_KICKOFF = datetime(1, 1, 1)


def _sid(src: str, provider: str = "provider"):
    return stable_id(F.col(src), F.col(provider))


def _newest_first(*tie_breaks: str):
    return [F.col("kickoff_time").desc_nulls_last(), F.col("game_key").desc(), *[F.col(c).desc() for c in tie_breaks]]


def _last_entry() -> list[Column]:
    """Of several entries for the same thing in a document, the last counts."""
    return [F.col("team_pos").desc(), F.col("player_pos").desc(), F.col("stat_pos").desc()]


def _latest_in_game(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """``latest_by`` for rows within a game. A game's rows go to one task, so
    later steps by game, or by its teams and players, need no other shuffle."""
    return latest_by(rows.repartition("game_id"), ["game_id", *keys], order)


class MatchModel:
    """Loaded games of the chosen providers and the tables derived from them."""

    def __init__(
        self,
        catalog: Catalog,
        providers: tuple[str, ...] = PROVIDERS,
        mlr: MlrSettings = MlrSettings(),
    ):
        self.catalog = catalog
        self.providers = providers
        self.mlr = mlr
        #: Columns of ORIGIN that entity rows carry: none but while storing.
        self.origin: list[str] = []

    def _without_origin(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*(c for c in ORIGIN if c not in self.origin))

    @cached_property
    def frames(self) -> FeedFrames:
        manifest = self.catalog.feed_manifest if any(p != "mlr" for p in self.providers) else None
        return normalise(self.catalog.documents, manifest, self.providers, self.mlr).staged()

    @cached_property
    def document_frames(self) -> FeedFrames:
        """The frames of every valid document, also of games that can't be
        loaded."""
        manifest = self.catalog.feed_manifest if any(p != "mlr" for p in self.providers) else None
        return normalise(self.catalog.documents, manifest, self.providers, self.mlr, whole_games=False).staged()

    def prepare(self, *names: str) -> "MatchModel":
        """Stage the named frames together (independent jobs) before a plan
        that reads several of them."""
        self.frames.prefetch(names)
        return self

    @cached_property
    def actions(self) -> DataFrame:
        return action_lookup(self.catalog.action_ontology)

    @cached_property
    def positions(self) -> DataFrame:
        return position_lookup(self.catalog.position_ontology)

    # ------------------------------------------------------------ games
    def game_rows(self) -> DataFrame:
        """Games with provider columns kept (for joins by provider)."""
        games = self.frames.games
        if "mlr" in self.providers:
            games = map_status(games, self.catalog.status_map)
            status = F.when(F.col("provider") == "mlr", F.col("status")).otherwise(F.col("raw_status"))
        else:
            status = F.col("raw_status")
        return games.select(
            "*",
            _sid("home_src").alias("team_id"),
            _sid("away_src").alias("opposition_team_id"),
            _sid("league_src").alias("league_id"),
            _sid("season_src").alias("season_id"),
            status.alias("game_status"),
        )

    def games(self) -> DataFrame:
        """One row per loaded game: sides, scores, venue, kickoff, status."""
        return self.game_rows().select(*GAME_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.frames.quarantine

    # ------------------------------------------------------------ dimensions
    def leagues(self) -> DataFrame:
        """One row per league referenced by a loaded game."""
        g = self.game_rows().filter(F.col("league_id").isNotNull())
        year_start = F.make_date(F.year("season_start"), F.lit(1), F.lit(1))
        year_end = F.make_date(F.year("season_start"), F.lit(12), F.lit(31))
        rows = g.select(
            "league_id",
            "season_id",
            "competition_id",
            F.col("provider").alias("data_source"),
            F.when(F.col("provider") == "pulse", F.col("season_start")).otherwise(year_start).alias("season_start"),
            F.when(F.col("provider") == "pulse", F.col("season_end")).otherwise(year_end).alias("season_end"),
            F.col("league_name").alias("name"),
            "source_season_id",
            "source_league_id",
            "kickoff_time",
            "game_key",
        )
        return self._without_origin(latest_by(rows, ["league_id"], _newest_first()))

    def dimensions(self) -> DataFrame:
        return self.leagues().select(
            "league_id", "season_id", "competition_id", "data_source", "season_start", "season_end"
        )

    def seasons(self) -> DataFrame:
        lg = self.leagues().filter(F.col("season_id").isNotNull())
        rows = lg.select(
            F.col("season_id").alias("id"),
            F.col("name"),
            F.col("season_start").alias("start_date"),
            F.col("season_end").alias("end_date"),
            F.lit(True).alias("games_supported"),
            "data_source",
            "competition_id",
            *self.origin,
        )
        return latest_by(rows, ["id"], [F.col("start_date").desc_nulls_last(), F.col("name").desc()])

    def league_table(self) -> DataFrame:
        return self.leagues().select(
            F.col("league_id").alias("id"),
            "name",
            "season_id",
            F.col("season_start").alias("start_date"),
            F.col("season_end").alias("end_date"),
            "source_season_id",
            "source_league_id",
            "data_source",
            *self.origin,
        )

    def competitions(self) -> DataFrame:
        g = self.game_rows().filter(F.col("competition_id").isNotNull())
        rows = g.select(
            F.col("competition_id").alias("id"),
            F.col("competition_name").alias("name"),
            "sport_id",
            "organization_id",
            "kickoff_time",
            "game_key",
        )
        return self._without_origin(latest_by(rows, ["id"], _newest_first()))

    def sports(self) -> DataFrame:
        g = self.game_rows().filter(F.col("sport_id").isNotNull())
        rows = g.select(F.col("sport_id").alias("id"), F.col("sport_name").alias("name"), "kickoff_time", "game_key")
        return latest_by(rows, ["id"], _newest_first()).select("id", "name", F.lit(True).alias("games_supported"), *self.origin)

    def organizations(self) -> DataFrame:
        g = self.game_rows().filter(F.col("organization_id").isNotNull())
        rows = g.select(
            F.col("organization_id").alias("id"),
            F.col("organization_name").alias("name"),
            F.col("provider").alias("data_source"),
            "kickoff_time",
            "game_key",
        )
        return self._without_origin(latest_by(rows, ["id"], _newest_first()))

    # ------------------------------------------------------------ teams
    def team_rows(self) -> DataFrame:
        """One row per team: values from its latest game by kickoff."""
        s = self.frames.sides.select(
            "*",
            _sid("team_src").alias("team_id"),
            F.col("team_src").alias("source_id"),
            F.col("provider").alias("data_source"),
        )
        return latest_by(s, ["team_id"], _newest_first()).select(
            "team_id",
            "source_id",
            "name",
            "abbreviation",
            "data_source",
            "sport_id",
            "organization_id",
            "image_url",
            "on_dark_image_url",
            "on_light_image_url",
            *self.origin,
        )

    def teams(self) -> DataFrame:
        return self.team_rows().select("team_id", "source_id", "name", "abbreviation", "data_source")

    # ------------------------------------------------------------ players
    def player_rows(self) -> DataFrame:
        """Every listed player per game with ids and mapped positions."""
        p = map_positions(self.frames.players, self.positions)
        return p.select(
            "*",
            _sid("player_src").alias("athlete_id"),
            _sid("team_src").alias("team_id"),
            F.when(F.col("provider") == "sage", F.col("position_label"))
            .otherwise(F.col("_position"))
            .alias("position"),
            F.when(F.col("provider") == "sage", F.lit(None).cast("string"))
            .otherwise(F.col("_position_group"))
            .alias("position_group"),
        ).drop("_position", "_position_group")

    def athlete_rows(self) -> DataFrame:
        """One row per athlete, values from the player's latest game."""
        p = self.player_rows().filter(F.col("athlete_id").isNotNull())
        rows = p.select(
            "athlete_id",
            F.col("player_src").alias("source_id"),
            "first_name",
            "last_name",
            F.concat_ws(" ", "first_name", "last_name").alias("name"),
            "team_id",
            "position",
            F.col("position_group").alias("position_class"),
            F.col("provider").alias("data_source"),
            "nick_name",
            F.col("full_name").alias("player_name"),
            "gender",
            "date_of_birth",
            "height",
            "weight",
            "image_url",
            "kickoff_time",
            "game_key",
            "team_pos",
            "player_pos",
        )
        newest = latest_by(rows, ["athlete_id"], _newest_first("team_pos", "player_pos"))
        return self._without_origin(newest.drop("team_pos", "player_pos"))

    def athletes(self) -> DataFrame:
        return self.athlete_rows().select(
            "athlete_id", "source_id", "first_name", "last_name", "name", "team_id", "position", "data_source"
        )

    def membership_rows(self) -> DataFrame:
        """Distinct team and athlete pairs with their provider (ids are
        salted by provider, so a pair belongs to one provider)."""
        return (
            self.player_rows()
            .filter(F.col("athlete_id").isNotNull() & F.col("team_id").isNotNull())
            .select("team_id", "athlete_id", F.col("provider").alias("data_source"))
            .distinct()
        )

    def memberships(self) -> DataFrame:
        return self.membership_rows().select("team_id", "athlete_id")

    def roster_rows(self) -> DataFrame:
        p = self.player_rows().filter(F.col("athlete_id").isNotNull())
        is_sub = (
            F.when(F.col("provider") == "urc", F.coalesce(F.col("position") == "replacement", F.lit(False)))
            .when(F.col("provider") == "sage", F.lit(None).cast("boolean"))
            .otherwise(F.col("sub_flag"))
        )
        rows = p.select(
            "game_id",
            "team_id",
            "athlete_id",
            "player_number",
            # Rosters hold canonical positions only; sage labels have no
            # ontology column, so they are unknown here (athletes keep them).
            F.when(F.col("provider") == "sage", F.lit(None).cast("string")).otherwise(F.col("position")).alias("position"),
            "position_group",
            is_sub.alias("is_substitute"),
            F.col("provider").alias("data_source"),
            "team_pos",
            "player_pos",
        )
        return _latest_in_game(
            rows, ["team_id", "athlete_id"], [F.col("team_pos").desc(), F.col("player_pos").desc()]
        ).drop("team_pos", "player_pos")

    def rosters(self) -> DataFrame:
        return self.roster_rows().select(
            "game_id", "team_id", "athlete_id", "player_number", "position", "position_group", "is_substitute"
        )

    # ------------------------------------------------------------ facts
    def team_action_rows(self) -> DataFrame:
        """Team stats as canonical action rows with their provider; null
        values are kept."""
        t = map_actions(self.frames.team_stats, self.actions)
        rows = t.select(
            "game_id",
            _sid("team_src").alias("team_id"),
            "action",
            to_double(F.col("value")).alias("action_count"),
            F.col("provider").alias("data_source"),
            "stat_pos",
        )
        return _latest_in_game(rows, ["team_id", "action"], [F.col("stat_pos").desc()]).drop("stat_pos")

    def team_actions(self) -> DataFrame:
        return self.team_action_rows().select("game_id", "team_id", "action", "action_count")

    def _player_stat_rows(self, stats: DataFrame) -> DataFrame:
        """Player stats as canonical action counts with their place in the
        document. mlr keeps nulls and rounds half-even to 2 places; other
        providers drop null or non-numeric values."""
        t = map_actions(stats, self.actions)
        value = to_double(F.col("value"))
        value = F.when(F.col("provider") == "mlr", F.bround(value, 2)).otherwise(value)
        return t.select(
            "game_id",
            "team_id",
            "athlete_id",
            "action",
            value.alias("action_count"),
            F.col("provider").alias("data_source"),
            "team_pos",
            "player_pos",
            "stat_pos",
        ).filter((F.col("data_source") == "mlr") | F.col("action_count").isNotNull())

    def player_actions(self) -> DataFrame:
        """One canonical action count per player, team and action of a game."""
        return _latest_in_game(
            self._player_stat_rows(self.frames.player_stats), ["team_id", "athlete_id", "action"], _last_entry()
        ).drop("team_pos", "player_pos", "stat_pos")

    def player_counts(self, games: DataFrame | None = None) -> DataFrame:
        """One count per player and action of a game (of all or the given games),
        ignoring the team; when several teams list an action, the smallest team
        id's counts. A player's rows go to one task."""
        stats = self.frames.player_stats if games is None else self.frames.player_stats_of(games)
        rows = self._player_stat_rows(stats).repartition("game_id", "athlete_id")
        one = latest_by(rows, ["game_id", "athlete_id", "action"], [F.col("team_id").asc(), *_last_entry()])
        return one.select("game_id", "athlete_id", "action", "action_count")

    def play_by_play_rows(self) -> DataFrame:
        """Participants of mapped mlr timeline events."""
        from tryline.plans.timeline import player_timeline_events

        return player_timeline_events(self.catalog).select(
            "athlete_id", "game_id", "team_id",
            F.col("event_time").alias("timestamp"),
            "game_time", "action", "action_count", "team_score", "opposition_score",
            F.lit("mlr").alias("data_source"),
        ).filter(F.col("athlete_id").isNotNull())

    # ------------------------------------------------------------ writing
    def _stored_form(self) -> "MatchModel":
        """This model with the origin of each entity's row, by which a later
        load of an older game knows not to overwrite it."""
        other = copy(self)
        other.origin = ORIGIN
        return other

    def _of(self, provider: str) -> "MatchModel":
        """This model with the games of one provider."""
        other = copy(self)
        other.frames = self.frames.of(provider)
        return other

    def _upsert(self, store: KeyedStore, name: str, rows: DataFrame, part: str | None = None) -> None:
        """Upsert rows, leaving those alone that come from a later game."""
        stored = store.read(name)
        if stored is not None and "game_key" in rows.columns:
            known = stored.select(*TABLE_KEYS[name], F.struct(F.coalesce("kickoff_time", F.lit(FIRST_KICKOFF)), "game_key").alias("stored_origin"))
            own = F.struct(F.coalesce("kickoff_time", F.lit(FIRST_KICKOFF)), "game_key")
            newer = F.col("stored_origin").isNull() | (own >= F.col("stored_origin")) | (F.col("game_key") == F.col("stored_origin.game_key"))
            rows = rows.join(known, TABLE_KEYS[name], "left").filter(newer).select(*rows.columns)
        store.upsert(name, rows, TABLE_KEYS[name], part=part)

    def write(self, store: KeyedStore, include_pbp: bool = True) -> dict[str, DataFrame]:
        """Store every table, parents before children, each provider in its own
        part. Returns the stored games table and writes the quarantine list.

        Organizations, teams, athletes and the like are upserted by key; what
        belongs to a game replaces all that was stored of it. Tables of one
        level of the hierarchy (sports before leagues and teams, before games
        and athletes, before facts and rosters) are written together as
        independent jobs; a level starts when the one above it is stored."""
        self.frames.prefetch()
        own = self._stored_form()
        parents = [
            ("organizations", own.organizations()),
            ("sports", own.sports()),
            ("competitions", own.competitions()),
        ]
        run_concurrently([lambda n=n, df=df: self._upsert(store, n, df) for n, df in parents])
        season = F.coalesce(F.year("season_start"), F.lit(0)).alias("season")
        games = stage(self.game_rows().select(*GAME_COLUMNS, F.col("provider").alias("data_source"), season), "loaded-games")
        seasons = games.select("game_id", "season")
        stored = store.read("games_seasons")
        listed = games.select("game_id", "season", "data_source")
        if stored is not None:  # a game's season may have been corrected
            earlier = stored.join(games.select("game_id"), "game_id", "left_semi").select(*listed.columns)
            listed = stage(listed.union(earlier).distinct(), "listed-games")
        levels = [
            [("seasons", own.seasons()), ("leagues", own.league_table()), ("teams", own.team_rows())],
            [("games_seasons", games), ("athletes", own.athlete_rows())],
            [("team_actions", None), ("teams_athletes", self.membership_rows()), ("game_roster", None), ("sports_action", None)],
        ]
        if include_pbp and "mlr" in self.providers:
            levels[-1].append(("sports_action_pbp", self.play_by_play_rows()))
        # An upserted table is computed once, then each provider's part is read
        # back and stored on its own. Rows of games are read only once, so they
        # go straight into the store.
        tables = [(n, df) for level in levels for n, df in level if n not in GAME_TABLES]
        staged = dict(
            zip(
                [n for n, _ in tables],
                run_concurrently([lambda n=n, df=df: stage(df, f"table-{n}") for n, df in tables]),
            )
        )

        parts = {p: self._of(p) for p in self.providers}

        def game_rows(name: str, provider: str) -> DataFrame:
            if name == "games_seasons":
                return games.filter(F.col("data_source") == provider)
            part = parts[provider]
            rows = {"team_actions": part.team_action_rows, "game_roster": part.roster_rows, "sports_action": part.player_actions}
            return rows[name]().join(seasons, "game_id")

        def keep(name: str, provider: str) -> None:
            mine = F.col("data_source") == provider
            if name in GAME_TABLES:
                store.replace_games(name, game_rows(name, provider), listed.filter(mine), part=provider)
            else:
                self._upsert(store, name, staged[name].filter(mine), part=provider)

        for level in levels:
            run_concurrently([lambda n=n, p=p: keep(n, p) for n, _ in level for p in self.providers])
        store.write("quarantined_games", self.quarantine())
        if self.frames.partial is not None:  # games loaded without their players
            store.write("partial_games", self.frames.partial)
        return {"games_seasons": store.read("games_seasons")}


class StoredModel(MatchModel):
    """The match model as a store keeps it, with the games of earlier loads.
    A table that no load has written yet is derived from the feeds."""

    def __init__(self, loaded: MatchModel, store: KeyedStore):
        super().__init__(loaded.catalog, loaded.providers, loaded.mlr)
        self.loaded, self.store = loaded, store

    @property
    def frames(self) -> FeedFrames:
        return self.loaded.frames

    def prepare(self, *names: str) -> "StoredModel":
        return self

    def _stored(self, table: str, derived: DataFrame) -> DataFrame:
        stored = self.store.read(table)
        return derived if stored is None else stored.select(*derived.columns)

    def games(self) -> DataFrame:
        return self._stored("games_seasons", super().games())

    def team_rows(self) -> DataFrame:
        return self._stored("teams", super().team_rows())

    def rosters(self) -> DataFrame:
        return self._stored("game_roster", super().rosters())

    def player_actions(self) -> DataFrame:
        return self._stored("sports_action", super().player_actions())

    def player_counts(self, games: DataFrame | None = None) -> DataFrame:
        facts = self.player_actions()
        if games is not None:
            facts = facts.join(games.select("game_id"), "game_id", "left_semi")
        one = latest_by(facts.repartition("game_id", "athlete_id"), ["game_id", "athlete_id", "action"], [F.col("team_id").asc()])
        return one.select("game_id", "athlete_id", "action", "action_count")


def loaded_games_sql() -> str:
    """SQL (DuckDB) of the loaded game rows of all four providers over
    ``feed_files``, ``feed_manifest`` and ``status_map``, for reference
    queries that start from the games."""
    from tryline.functions.ids import stable_id_sql as sid

    def cur(provider: str, kind: str, key: str) -> str:
        return f"""(SELECT {key} AS game_key, body FROM cur
            WHERE provider = '{provider}' AND kind = '{kind}'
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, file_id DESC, path DESC) = 1)"""

    valid = "json_valid(body) AND json_type(body) = 'OBJECT'"
    data = "CASE WHEN json_exists(body, '$.data') THEN json_extract(body, '$.data') ELSE json(body) END"
    stem = "regexp_replace(split_part(path, '/', -1), '\\.json$', '')"
    score = "CAST(trunc(TRY_CAST({} AS DOUBLE)) AS BIGINT)"
    teams = "from_json(json_extract(body, '$.teams'), '[{\"teamId\": \"VARCHAR\", \"score\": \"VARCHAR\"}]')"
    return f"""
WITH cur AS (
    SELECT * FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
manifest AS (
    SELECT * FROM feed_manifest
    QUALIFY row_number() OVER (PARTITION BY provider, game_key ORDER BY entry_id DESC) = 1),
mlr_keys AS (
    SELECT DISTINCT regexp_extract(path, '^mlr/[0-9]{{4}}/([^/]+)/', 1) AS game_key FROM cur
    WHERE provider = 'mlr' AND regexp_matches(path, '^mlr/[0-9]{{4}}/[^/]+/(results|match_report|match_timeline|live_match_timeline)\\.json$')),
mlr_res AS {cur('mlr', 'results', "split_part(path, '/', 3)")},
mlr_rep AS {cur('mlr', 'match_report', "split_part(path, '/', 3)")},
mlr AS (
    SELECT k.game_key, r.body, {teams.replace('body', 'r.body')} AS teams
    FROM mlr_keys k JOIN mlr_res r USING (game_key) JOIN mlr_rep m USING (game_key)
    WHERE json_valid(r.body) AND json_type(r.body) = 'OBJECT' AND json_valid(m.body) AND json_type(m.body) = 'OBJECT'),
urc AS (
    SELECT m.game_key, m.competition_name, {data.replace('body', 'd.body')} AS doc
    FROM manifest m JOIN {cur('urc', 'match', stem)} d USING (game_key)
    WHERE m.provider = 'urc' AND json_valid(d.body) AND json_type(d.body) = 'OBJECT'),
sage AS (
    SELECT m.game_key, m.competition_name, m.game_start_date, {data.replace('body', 't.body')} AS doc,
           CASE WHEN json_valid(p.body) AND json_type(p.body) = 'OBJECT'
                THEN json_extract_string({data.replace('body', 'p.body')}, '$.season.guid') END AS season
    FROM manifest m JOIN {cur('sage', 'team_stats', "regexp_replace(" + stem + ", '_team_stats$', '')")} t USING (game_key)
    LEFT JOIN {cur('sage', 'player_stats', "regexp_replace(" + stem + ", '_player_stats$', '')")} p USING (game_key)
    WHERE m.provider = 'sage' AND json_valid(t.body) AND json_type(t.body) = 'OBJECT'),
pulse AS (
    SELECT m.game_key, m.competition_name, m.source_league_id, json(d.body) AS doc
    FROM manifest m JOIN {cur('pulse', 'match', stem)} d USING (game_key)
    WHERE m.provider = 'pulse' AND json_valid(d.body) AND json_type(d.body) = 'OBJECT')
SELECT {sid('game_key', "'mlr'")} AS game_id,
       {sid("json_extract_string(body, '$.homeTeamId')", "'mlr'")} AS team_id,
       {sid("json_extract_string(body, '$.awayTeamId')", "'mlr'")} AS opposition_team_id,
       {score.format("list_filter(teams, lambda t: t.teamId = json_extract_string(body, '$.homeTeamId'))[1].score")} AS team_score,
       {score.format("list_filter(teams, lambda t: t.teamId = json_extract_string(body, '$.awayTeamId'))[1].score")} AS opposition_score,
       json_extract_string(body, '$.venueName') AS venue,
       TRY_CAST(json_extract_string(body, '$.dateString') || ' ' || json_extract_string(body, '$.timeString') AS TIMESTAMP) AS kickoff_time,
       json_extract_string(body, '$.seriesName') AS competition_name,
       {sid("json_extract_string(body, '$.seasonId')", "'mlr'")} AS league_id,
       json_extract_string(body, '$.roundNumber') AS round,
       (SELECT status FROM status_map WHERE provider_status = json_extract_string(body, '$.status')) AS game_status
FROM mlr
UNION ALL
SELECT {sid('game_key', "'urc'")}, {sid("json_extract_string(doc, '$.homeTeam.id')", "'urc'")},
       {sid("json_extract_string(doc, '$.awayTeam.id')", "'urc'")},
       {score.format("json_extract_string(doc, '$.homeTeam.score')")}, {score.format("json_extract_string(doc, '$.awayTeam.score')")},
       json_extract_string(doc, '$.venue.name'), TRY_CAST(json_extract_string(doc, '$.date') AS TIMESTAMP), competition_name,
       {sid("json_extract_string(doc, '$.season')", "'urc'")}, json_extract_string(doc, '$.round'),
       json_extract_string(doc, '$.status')
FROM urc
UNION ALL
SELECT {sid('game_key', "'sage'")}, {sid("json_extract_string(doc, '$.teams.teamA.guid')", "'sage'")},
       {sid("json_extract_string(doc, '$.teams.teamB.guid')", "'sage'")},
       {score.format("json_extract_string(doc, '$.extra.teamA.Score')")}, {score.format("json_extract_string(doc, '$.extra.teamB.Score')")},
       NULL, TRY_CAST(trim(regexp_replace(game_start_date, '[“”‘’"'']', '', 'g')) AS TIMESTAMP), competition_name,
       {sid('season', "'sage'")}, NULL, 'Full Time'
FROM sage
UNION ALL
SELECT {sid('game_key', "'pulse'")}, {sid("json_extract_string(doc, '$.match.teams[0].id')", "'pulse'")},
       {sid("json_extract_string(doc, '$.match.teams[1].id')", "'pulse'")},
       {score.format("json_extract_string(doc, '$.teamStats[0].stats.Points')")},
       {score.format("json_extract_string(doc, '$.teamStats[1].stats.Points')")},
       concat_ws(' ', json_extract_string(doc, '$.match.venue.name'), json_extract_string(doc, '$.match.venue.city'),
                 json_extract_string(doc, '$.match.venue.country')),
       epoch_ms(TRY_CAST(json_extract_string(doc, '$.match.events[0].start.millis') AS BIGINT)), competition_name,
       {sid('source_league_id', "'pulse'")}, json_extract_string(doc, '$.round'), 'Complete'
FROM pulse
"""


# Reference SQL of the game-based views, over the loaded games.
MATCH_GAMES_SQL = loaded_games_sql()
