"""Feed normalisation: four providers' match documents into common frames.

Each provider sends differently shaped documents (mlr: results, report and
timeline files; urc: one match file; sage: team and player stat files; pulse:
one match file with index-0-home arrays). ``normalise_feeds`` decodes the
current landing of every file once, with declared schemas, and projects each
provider onto the same five frames:

* ``games``        one row per loaded game, sides as source ids
* ``sides``        two rows per game (home, away) with the team's names
* ``team_stats``   one row per team stat entry, raw name and raw value
* ``players``      one row per listed player per game
* ``player_stats`` one row per player stat entry, raw name and raw value

plus ``quarantine``: games that cannot be loaded and why. Positions in the
documents (``stat_pos``, ``player_pos``) are kept so that "the later entry
wins" rules have an order to follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.functions.ids import stable_id
from tryline.session import run_concurrently, run_path, stage
from tryline.functions.text import (
    millis_to_timestamp_ntz,
    parse_timestamp_ntz,
    to_double,
)
from tryline.sources.documents import (
    MLR_GAME_KINDS,
    FeedDocuments,
    game_key,
    latest_by,
    manifest_games,
)

PROVIDERS = ("mlr", "urc", "sage", "pulse")
# The document kinds each provider's games are built from.
PROVIDER_KINDS = {
    "mlr": [("mlr", "results"), ("mlr", "match_report")],
    "urc": [("urc", "match")],
    "sage": [("sage", "team_stats"), ("sage", "player_stats")],
    "pulse": [("pulse", "match")],
}


@dataclass(frozen=True)
class MlrSettings:
    """Competition metadata the mlr feed does not carry; set per deployment."""

    competition_id: str | None = None
    sport_id: str | None = None
    sport_name: str | None = None
    organization_id: str | None = None
    organization_name: str | None = None


GAME_COLUMNS = [
    "provider", "game_key", "game_id", "home_src", "away_src", "team_score",
    "opposition_score", "venue", "kickoff_time", "competition_name",
    "competition_id", "league_src", "season_src", "season_start", "season_end",
    "league_name", "round", "raw_status", "sport_id", "sport_name",
    "organization_id", "organization_name", "source_season_id", "source_league_id",
]
SIDE_COLUMNS = [
    "provider", "game_key", "game_id", "kickoff_time", "sport_id", "organization_id",
    "is_home", "team_src", "name", "abbreviation", "score", "image_url",
    "on_dark_image_url", "on_light_image_url",
]
TEAM_STAT_COLUMNS = ["provider", "game_id", "team_src", "stat_pos", "raw", "value"]
PLAYER_COLUMNS = [
    "provider", "game_key", "game_id", "kickoff_time", "season_start", "team_src",
    "team_pos", "player_pos", "player_src", "first_name", "last_name", "full_name",
    "nick_name", "position_label", "player_number", "sub_flag", "gender",
    "date_of_birth", "height", "weight", "image_url",
]
PLAYER_STAT_COLUMNS = [
    "provider", "game_id", "team_id", "athlete_id", "team_pos", "player_pos",
    "stat_pos", "raw", "value",
]
QUARANTINE_COLUMNS = ["provider", "game_key", "reason"]


@dataclass
class FeedFrames:
    games: DataFrame
    sides: DataFrame
    team_stats: DataFrame
    players: DataFrame
    player_stats: DataFrame
    quarantine: DataFrame
    partial: DataFrame | None = field(default=None)
    # Each provider's own frames, when these are the union of several.
    parts: dict = field(default_factory=dict)

    def union(self, other: "FeedFrames") -> "FeedFrames":
        def u(a, b):
            if a is None:
                return b
            if b is None:
                return a
            return a.unionByName(b)

        return FeedFrames(
            u(self.games, other.games),
            u(self.sides, other.sides),
            u(self.team_stats, other.team_stats),
            u(self.players, other.players),
            u(self.player_stats, other.player_stats),
            u(self.quarantine, other.quarantine),
            u(self.partial, other.partial),
        )

    def staged(self) -> "StagedFrames":
        """The frames written once as tables partitioned by provider, each on
        first use, so the many tables derived from them start from short
        plans and a lost executor re-reads instead of re-exploding documents."""
        return StagedFrames(self)


class StagedFrames:
    """:class:`FeedFrames` whose frames are staged on first access."""

    NAMES = ("games", "sides", "team_stats", "players", "player_stats", "quarantine")

    def __init__(self, frames: FeedFrames):
        self._frames = frames
        self._staged: dict[str, DataFrame] = {}
        self.partial = frames.partial

    def __getattr__(self, name: str) -> DataFrame:
        if name not in StagedFrames.NAMES:
            raise AttributeError(name)
        if name not in self._staged:
            self._staged[name] = self._stage(name)
        return self._staged[name]

    def _stage(self, name: str) -> DataFrame:
        """Write each provider's rows of one frame as its own job, into one
        provider-partitioned folder, so the providers' plans are built and
        run side by side."""
        frame = getattr(self._frames, name)
        root = run_path(frame.sparkSession, f"frame-{name}")
        parts = self._frames.parts or {None: self._frames}
        providers = [p for p in parts if p is not None]
        if not providers:
            return stage(frame, f"frame-{name}", ["provider"])

        def write(p: str):
            getattr(parts[p], name).drop("provider").write.mode("errorifexists").parquet(f"{root}/provider={p}")

        run_concurrently([lambda p=p: write(p) for p in providers])
        spark = frame.sparkSession
        return spark.read.schema(frame.schema).option("basePath", root).parquet(
            *[f"{root}/provider={p}" for p in providers]
        ).select(*frame.columns)

    def of(self, provider: str) -> FeedFrames:
        """The staged frames with one provider's rows only."""
        return FeedFrames(*(getattr(self, n).filter(F.col("provider") == provider) for n in self.NAMES))

    def player_stats_of(self, games: DataFrame) -> DataFrame:
        """The player stats of some games only, read from their documents. The
        games' ids are sent to all tasks, so no document is moved for this."""
        stats = self._staged.get("player_stats", self._frames.player_stats)
        return stats.join(F.broadcast(games.select("game_id")), "game_id", "left_semi")

    def prefetch(self, names=NAMES) -> None:
        """Stage several frames at once (independent jobs)."""
        missing = [n for n in names if n not in self._staged]
        staged = run_concurrently([lambda n=n: self._stage(n) for n in missing])
        self._staged.update(zip(missing, staged))


def _to_long(c: Column) -> Column:
    return to_double(c).try_cast("long")


def _to_int(c: Column) -> Column:
    return to_double(c).try_cast("int")


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def _with_documents(games: DataFrame, provider: str) -> DataFrame:
    """Stage a provider's games joined with their documents. All frames read
    these rows, so the documents are shuffled once and not for each frame."""
    return stage(games, f"games-{provider}")


def _reason(required_valid: list[Column]) -> Column:
    missing = None
    invalid = None
    for v in required_valid:
        missing = v.isNull() if missing is None else (missing | v.isNull())
        invalid = (~v) if invalid is None else (invalid | ~v)
    return F.when(missing, "missing_file").when(invalid, "invalid_json")


def _readable(valid: list[Column], whole_games: bool) -> Column:
    """Whether all of a game's files are valid or, unless only whole games
    count, at least one is."""
    known = F.array(*[F.coalesce(v, F.lit(False)) for v in valid])
    return F.forall(known, lambda v: v) if whole_games else F.exists(known, lambda v: v)


def _sides(loaded: DataFrame, home: Column, away: Column, provider: str) -> DataFrame:
    """Two rows per game from home and away side structs with fields
    (team_src, name, abbreviation, score, image_url, on_dark_image_url,
    on_light_image_url)."""
    return loaded.select(
        F.lit(provider).alias("provider"),
        "game_key",
        "game_id",
        "kickoff_time",
        "sport_id",
        "organization_id",
        F.inline(F.array(home.withField("is_home", F.lit(True)), away.withField("is_home", F.lit(False)))),
    ).select(*SIDE_COLUMNS)


def _side(team_src, name, abbreviation, score, image=None, dark=None, light=None) -> Column:
    return F.struct(
        team_src.alias("team_src"),
        name.alias("name"),
        abbreviation.alias("abbreviation"),
        score.alias("score"),
        (image if image is not None else _null("string")).alias("image_url"),
        (dark if dark is not None else _null("string")).alias("on_dark_image_url"),
        (light if light is not None else _null("string")).alias("on_light_image_url"),
    )


def _with_stats(roster: DataFrame, provider: str, player_src: Column, stats: str) -> DataFrame:
    """Listed players with their ids and all their stats. The ids are worked out
    here, once per player, and not for each stat."""
    return roster.select(
        F.lit(provider).alias("provider"),
        "game_id",
        stable_id("team_src", provider).alias("team_id"),
        stable_id(player_src, provider).alias("athlete_id"),
        "team_pos",
        "player_pos",
        F.col(stats).alias("stats"),
    )


# ---------------------------------------------------------------- mlr


def normalise_mlr(current: FeedDocuments, settings: MlrSettings, whole_games: bool = True) -> FeedFrames:
    """mlr: a game needs valid ``results`` and ``match_report`` files.

    Sides are found by ``homeTeamId``/``awayTeamId`` whatever the order of the
    ``teams`` array. The year comes from the file path. Competition, sport and
    organization come from ``settings``.
    """
    pattern = r"^mlr/([0-9]{4})/([^/]+)/([^/]+)\.json$"
    keys = (
        current.files.filter((F.col("provider") == "mlr") & F.col("kind").isin(*MLR_GAME_KINDS))
        .filter(F.col("path").rlike(pattern))
        .select(
            F.regexp_extract("path", pattern, 2).alias("game_key"),
            F.regexp_extract("path", pattern, 1).cast("int").alias("year"),
        )
        .groupBy("game_key")
        .agg(F.min("year").alias("year"))
    )
    results = current.of_games("mlr", "results").select(
        "game_key", F.col("valid").alias("results_valid"), F.col("doc").alias("r")
    )
    reports = current.of_games("mlr", "match_report").select(
        "game_key", F.col("valid").alias("report_valid"), F.col("doc").alias("m")
    )
    games_in = _with_documents(keys.join(results, "game_key", "left").join(reports, "game_key", "left"), "mlr")
    reason = _reason([F.col("results_valid"), F.col("report_valid")])
    quarantine = games_in.filter(reason.isNotNull()).select(
        F.lit("mlr").alias("provider"), "game_key", reason.alias("reason")
    )

    r = F.col("r")
    home = F.get(F.filter(r.teams, lambda t: t.teamId == r.homeTeamId), 0)
    away = F.get(F.filter(r.teams, lambda t: t.teamId == r.awayTeamId), 0)
    readable = _readable([F.col("results_valid"), F.col("report_valid")], whole_games)
    loaded = games_in.filter(readable).select(
        "game_key",
        "year",
        "m",
        stable_id("game_key", "mlr").alias("game_id"),
        r.homeTeamId.alias("home_src"),
        r.awayTeamId.alias("away_src"),
        home.alias("home"),
        away.alias("away"),
        r.venueName.alias("venue"),
        parse_timestamp_ntz(F.concat(r.dateString, F.lit(" "), r.timeString)).alias("kickoff_time"),
        r.seriesName.alias("competition_name"),
        r.seasonId.alias("season_id_src"),
        r.seasonName.alias("season_name"),
        r.roundNumber.alias("round"),
        r.status.alias("raw_status"),
        F.lit(settings.sport_id).cast("string").alias("sport_id"),
        F.lit(settings.organization_id).cast("string").alias("organization_id"),
    )
    games = loaded.select(
        F.lit("mlr").alias("provider"),
        "game_key",
        "game_id",
        "home_src",
        "away_src",
        _to_long(F.col("home.score")).alias("team_score"),
        _to_long(F.col("away.score")).alias("opposition_score"),
        "venue",
        "kickoff_time",
        "competition_name",
        F.lit(settings.competition_id).cast("string").alias("competition_id"),
        F.col("season_id_src").alias("league_src"),
        F.col("season_id_src").alias("season_src"),
        F.make_date("year", F.lit(1), F.lit(1)).alias("season_start"),
        F.make_date("year", F.lit(12), F.lit(31)).alias("season_end"),
        F.col("season_name").alias("league_name"),
        "round",
        "raw_status",
        "sport_id",
        F.lit(settings.sport_name).cast("string").alias("sport_name"),
        "organization_id",
        F.lit(settings.organization_name).cast("string").alias("organization_name"),
        _null("string").alias("source_season_id"),
        _null("string").alias("source_league_id"),
    )
    sides = _sides(
        loaded,
        _side(F.col("home_src"), F.col("home.name"), F.col("home.name"), _to_long(F.col("home.score"))),
        _side(F.col("away_src"), F.col("away.name"), F.col("away.name"), _to_long(F.col("away.score"))),
        "mlr",
    )
    teams = loaded.select(
        "game_key", "game_id", "kickoff_time", "year",
        F.posexplode_outer("m.teams").alias("team_pos", "team"),
    ).filter(F.col("team").isNotNull())
    team_stats = teams.select(
        F.lit("mlr").alias("provider"),
        "game_id",
        F.col("team.teamId").alias("team_src"),
        F.posexplode("team.metrics").alias("stat_pos", "metric"),
    ).select(
        "provider", "game_id", "team_src", "stat_pos",
        F.col("metric.name").alias("raw"), F.col("metric.value").alias("value"),
    )
    roster = teams.select(
        "game_key", "game_id", "kickoff_time", "year", "team_pos",
        F.col("team.teamId").alias("team_src"),
        F.posexplode("team.players").alias("player_pos", "p"),
    )
    is_sub = F.exists(
        "p.metrics", lambda m: (m.name == "Matches as Sub") & (to_double(m.value) == 1.0)
    )
    players = roster.select(
        F.lit("mlr").alias("provider"),
        "game_key",
        "game_id",
        "kickoff_time",
        F.make_date("year", F.lit(1), F.lit(1)).alias("season_start"),
        "team_src",
        "team_pos",
        "player_pos",
        F.col("p.playerId").alias("player_src"),
        F.col("p.firstName").alias("first_name"),
        F.col("p.lastName").alias("last_name"),
        F.col("p.fullname").alias("full_name"),
        F.col("p.displayName").alias("nick_name"),
        F.col("p.startingNumber").alias("position_label"),
        _to_int(F.col("p.startingNumber")).alias("player_number"),
        F.coalesce(is_sub, F.lit(False)).alias("sub_flag"),
        _null("string").alias("gender"),
        _null("date").alias("date_of_birth"),
        _null("double").alias("height"),
        _null("double").alias("weight"),
        _null("string").alias("image_url"),
    )
    player_stats = _with_stats(roster, "mlr", F.col("p.playerId"), "p.metrics").select(
        *PLAYER_STAT_COLUMNS[:6],
        F.posexplode("stats").alias("stat_pos", "metric"),
    ).select(
        *PLAYER_STAT_COLUMNS[:6],
        "stat_pos",
        F.col("metric.name").alias("raw"),
        F.col("metric.value").alias("value"),
    )
    return FeedFrames(games, sides, team_stats, players, player_stats, quarantine)


# ---------------------------------------------------------------- urc

_URC_FIELDS = ["id", "season", "date", "round", "status", "venue", "homeTeam", "awayTeam"]


def _manifest_for(manifest: DataFrame, provider: str) -> DataFrame:
    return manifest.filter(F.col("provider") == provider).drop("provider")


def normalise_urc(current: FeedDocuments, manifest: DataFrame) -> FeedFrames:
    """urc: games listed in the manifest with a ``urc/YYYY/<key>.json`` file.
    Sides are ``homeTeam`` and ``awayTeam``; the status passes through as
    sent; stats are open-keyed maps."""
    docs = current.of_games("urc", "match").select("game_key", "valid", "doc")
    games_in = _with_documents(_manifest_for(manifest, "urc").join(docs, "game_key", "left"), "urc")
    reason = _reason([F.col("valid")])
    quarantine = games_in.filter(reason.isNotNull()).select(
        F.lit("urc").alias("provider"), "game_key", reason.alias("reason")
    )
    doc = F.col("doc")
    match = F.coalesce(doc.data, F.struct(*[doc[f].alias(f) for f in _URC_FIELDS]))
    loaded = games_in.filter(reason.isNull()).select(
        "*", match.alias("g"), stable_id("game_key", "urc").alias("game_id")
    ).withColumn("kickoff_time", parse_timestamp_ntz(F.col("g.date")))
    games = loaded.select(
        F.lit("urc").alias("provider"),
        "game_key",
        "game_id",
        F.col("g.homeTeam.id").alias("home_src"),
        F.col("g.awayTeam.id").alias("away_src"),
        _to_long(F.col("g.homeTeam.score")).alias("team_score"),
        _to_long(F.col("g.awayTeam.score")).alias("opposition_score"),
        F.col("g.venue.name").alias("venue"),
        "kickoff_time",
        "competition_name",
        "competition_id",
        F.col("g.season").alias("league_src"),
        F.col("g.season").alias("season_src"),
        "season_start",
        "season_end",
        "league_name",
        F.col("g.round").alias("round"),
        F.col("g.status").alias("raw_status"),
        "sport_id",
        "sport_name",
        "organization_id",
        "organization_name",
        _null("string").alias("source_season_id"),
        _null("string").alias("source_league_id"),
    )

    def side(s: str) -> Column:
        t = F.col(f"g.{s}")
        return _side(
            t.id, t["name"], t.shortName, _to_long(t.score), t.imageUrl,
            t.imageUrls["ON_DARK"], t.imageUrls["ON_LIGHT"],
        )

    sides = _sides(loaded, side("homeTeam"), side("awayTeam"), "urc")
    both = loaded.select(
        "game_key", "game_id", "kickoff_time", "season_start",
        F.posexplode(F.array(F.col("g.homeTeam"), F.col("g.awayTeam"))).alias("team_pos", "team"),
    )
    team_stats = both.select(
        F.lit("urc").alias("provider"),
        "game_id",
        F.col("team.id").alias("team_src"),
        F.posexplode("team.stats").alias("stat_pos", "raw", "value"),
    )
    roster = both.select(
        "game_key", "game_id", "kickoff_time", "season_start", "team_pos",
        F.col("team.id").alias("team_src"),
        F.posexplode("team.players").alias("player_pos", "p"),
    )
    players = roster.select(
        F.lit("urc").alias("provider"),
        "game_key",
        "game_id",
        "kickoff_time",
        "season_start",
        "team_src",
        "team_pos",
        "player_pos",
        F.col("p.id").alias("player_src"),
        F.col("p.firstName").alias("first_name"),
        F.col("p.lastName").alias("last_name"),
        F.col("p.name").alias("full_name"),
        F.col("p.known").alias("nick_name"),
        F.col("p.position").alias("position_label"),
        _to_int(F.col("p.positionId")).alias("player_number"),
        _null("boolean").alias("sub_flag"),
        _null("string").alias("gender"),
        _null("date").alias("date_of_birth"),
        _null("double").alias("height"),
        _null("double").alias("weight"),
        F.col("p.imageUrl").alias("image_url"),
    )
    player_stats = _with_stats(roster, "urc", F.col("p.id"), "p.stats").select(
        *PLAYER_STAT_COLUMNS[:6],
        F.posexplode("stats").alias("stat_pos", "raw", "value"),
    )
    return FeedFrames(games, sides, team_stats, players, player_stats, quarantine)


# ---------------------------------------------------------------- sage


def normalise_sage(current: FeedDocuments, manifest: DataFrame, whole_games: bool = True) -> FeedFrames:
    """sage: a manifest row and a valid ``<key>_team_stats.json``. ``teamA``
    is home. Scores are the ``Score`` entries, truncated to integers; the
    kickoff comes from the manifest. A missing or invalid player file only
    leaves that game without player rows and is reported in ``partial``."""
    teams = current.of_games("sage", "team_stats").select(
        "game_key", F.col("valid").alias("team_valid"), F.col("doc").alias("t")
    )
    player_files = current.of_games("sage", "player_stats").select(
        "game_key", F.col("valid").alias("player_valid"), F.col("doc").alias("pf")
    )
    games_in = _manifest_for(manifest, "sage").join(teams, "game_key", "left").join(player_files, "game_key", "left")
    games_in = _with_documents(games_in, "sage")
    reason = _reason([F.col("team_valid")])
    quarantine = games_in.filter(reason.isNotNull()).select(
        F.lit("sage").alias("provider"), "game_key", reason.alias("reason")
    )
    needed = ["team_valid"] if whole_games else ["team_valid", "player_valid"]
    loaded = (
        games_in.filter(_readable([F.col(c) for c in needed], whole_games))
        .select(
            "*",
            stable_id("game_key", "sage").alias("game_id"),
            F.col("game_start").alias("kickoff_time"),
            F.when(F.col("player_valid"), F.col("pf.data")).alias("pd"),
        )
    )
    partial = loaded.filter(~F.coalesce(F.col("player_valid"), F.lit(False))).select(
        F.lit("sage").alias("provider"),
        "game_key",
        F.when(F.col("player_valid").isNull(), "missing_player_file")
        .otherwise("invalid_player_file")
        .alias("reason"),
    )

    def score(side: str) -> Column:
        return to_double(F.col(f"t.data.extra.{side}")["Score"]).try_cast("long")

    games = loaded.select(
        F.lit("sage").alias("provider"),
        "game_key",
        "game_id",
        F.col("t.data.teams.teamA.guid").alias("home_src"),
        F.col("t.data.teams.teamB.guid").alias("away_src"),
        score("teamA").alias("team_score"),
        score("teamB").alias("opposition_score"),
        _null("string").alias("venue"),
        "kickoff_time",
        "competition_name",
        "competition_id",
        F.col("pd.season.guid").alias("league_src"),
        F.col("pd.season.guid").alias("season_src"),
        "season_start",
        "season_end",
        "league_name",
        _null("string").alias("round"),
        F.lit("Full Time").alias("raw_status"),
        "sport_id",
        "sport_name",
        "organization_id",
        "organization_name",
        _null("string").alias("source_season_id"),
        _null("string").alias("source_league_id"),
    )

    def side(s: str) -> Column:
        t = F.col(f"t.data.teams.{s}")
        return _side(t.guid, t["name"], t.shortName, score(s))

    sides = _sides(loaded, side("teamA"), side("teamB"), "sage")
    both = loaded.select(
        "game_key", "game_id", "kickoff_time", "season_start",
        F.posexplode(
            F.array(
                F.struct(
                    F.col("t.data.teams.teamA.guid").alias("team_src"),
                    F.col("t.data.extra.teamA").alias("stats"),
                    F.col("pd.playerStats.playerStatistics.teamA").alias("players"),
                ),
                F.struct(
                    F.col("t.data.teams.teamB.guid").alias("team_src"),
                    F.col("t.data.extra.teamB").alias("stats"),
                    F.col("pd.playerStats.playerStatistics.teamB").alias("players"),
                ),
            )
        ).alias("team_pos", "team"),
    )
    team_stats = both.select(
        F.lit("sage").alias("provider"),
        "game_id",
        F.col("team.team_src").alias("team_src"),
        F.posexplode("team.stats").alias("stat_pos", "raw", "value"),
    )
    roster = both.select(
        "game_key", "game_id", "kickoff_time", "season_start", "team_pos",
        F.col("team.team_src").alias("team_src"),
        F.posexplode("team.players").alias("player_pos", "p"),
    )
    players = roster.select(
        F.lit("sage").alias("provider"),
        "game_key",
        "game_id",
        "kickoff_time",
        "season_start",
        "team_src",
        "team_pos",
        "player_pos",
        F.col("p.player.guid").alias("player_src"),
        F.col("p.player.firstName").alias("first_name"),
        F.col("p.player.lastName").alias("last_name"),
        F.concat_ws(" ", F.col("p.player.firstName"), F.col("p.player.lastName")).alias("full_name"),
        _null("string").alias("nick_name"),
        F.col("p.position").alias("position_label"),
        _null("int").alias("player_number"),
        _null("boolean").alias("sub_flag"),
        _null("string").alias("gender"),
        _null("date").alias("date_of_birth"),
        _null("double").alias("height"),
        _null("double").alias("weight"),
        _null("string").alias("image_url"),
    )
    player_stats = _with_stats(roster, "sage", F.col("p.player.guid"), "p.stats").select(
        *PLAYER_STAT_COLUMNS[:6],
        F.posexplode("stats").alias("stat_pos", "s"),
    ).select(*PLAYER_STAT_COLUMNS[:7], F.col("s.label").alias("raw"), F.col("s.value").alias("value"))
    return FeedFrames(games, sides, team_stats, players, player_stats, quarantine, partial)


# ---------------------------------------------------------------- pulse


def normalise_pulse(current: FeedDocuments, manifest: DataFrame) -> FeedFrames:
    """pulse: a manifest row and ``pulse/YYYY/<key>.json``. Index 0 of
    ``match.teams`` and ``teamStats`` is home; the score is each side's
    ``Points`` stat; the kickoff is ``events[0].start.millis`` in UTC; league
    and season ids come from the manifest."""
    docs = current.of_games("pulse", "match").select("game_key", "valid", "doc")
    games_in = _with_documents(_manifest_for(manifest, "pulse").join(docs, "game_key", "left"), "pulse")
    reason = _reason([F.col("valid")])
    quarantine = games_in.filter(reason.isNotNull()).select(
        F.lit("pulse").alias("provider"), "game_key", reason.alias("reason")
    )
    doc = F.col("doc")
    venue = doc.match.venue
    loaded = games_in.filter(reason.isNull()).select(
        "*",
        stable_id("game_key", "pulse").alias("game_id"),
        millis_to_timestamp_ntz(_to_long(F.get(doc.match.events, 0).start.millis)).alias("kickoff_time"),
        F.arrays_zip(doc.match.teams.alias("info"), doc.teamStats.alias("stats")).alias("zipped"),
        F.nullif(F.concat_ws(" ", venue["name"], venue.city, venue.country), F.lit("")).alias("venue"),
    )

    def points(i: int) -> Column:
        return _to_long(F.get(doc.teamStats, i).stats["Points"])

    games = loaded.select(
        F.lit("pulse").alias("provider"),
        "game_key",
        "game_id",
        F.get(doc.match.teams, 0).id.alias("home_src"),
        F.get(doc.match.teams, 1).id.alias("away_src"),
        points(0).alias("team_score"),
        points(1).alias("opposition_score"),
        "venue",
        "kickoff_time",
        "competition_name",
        "competition_id",
        F.col("source_league_id").alias("league_src"),
        F.col("source_season_id").alias("season_src"),
        F.col("league_start").alias("season_start"),
        F.col("league_end").alias("season_end"),
        "league_name",
        doc["round"].alias("round"),
        F.lit("Complete").alias("raw_status"),
        "sport_id",
        "sport_name",
        "organization_id",
        "organization_name",
        "source_season_id",
        "source_league_id",
    )

    def side(i: int) -> Column:
        t = F.get(doc.match.teams, i)
        return _side(t.id, t["name"], t.abbreviation, points(i))

    sides = _sides(loaded, side(0), side(1), "pulse")
    both = loaded.select(
        "game_key", "game_id", "kickoff_time",
        F.col("season_start").alias("manifest_season_start"),
        F.posexplode("zipped").alias("team_pos", "team"),
    )
    team_stats = both.select(
        F.lit("pulse").alias("provider"),
        "game_id",
        F.col("team.info.id").alias("team_src"),
        F.posexplode("team.stats.stats").alias("stat_pos", "raw", "value"),
    )
    roster = both.select(
        "game_key", "game_id", "kickoff_time", "manifest_season_start", "team_pos",
        F.col("team.info.id").alias("team_src"),
        F.posexplode("team.stats.playerStats").alias("player_pos", "p"),
    )
    pl = F.col("p.player")
    players = roster.select(
        F.lit("pulse").alias("provider"),
        "game_key",
        "game_id",
        "kickoff_time",
        F.col("manifest_season_start").alias("season_start"),
        "team_src",
        "team_pos",
        "player_pos",
        pl.id.alias("player_src"),
        pl["name"].first.known.alias("first_name"),
        pl["name"].last.known.alias("last_name"),
        F.concat_ws(" ", pl["name"].first.known, pl["name"].last.known).alias("full_name"),
        pl.nickname.alias("nick_name"),
        F.col("p.positionLabel").alias("position_label"),
        _to_int(F.col("p.number")).alias("player_number"),
        F.coalesce(pl.isReplacement.try_cast("boolean"), F.lit(False)).alias("sub_flag"),
        pl.gender.alias("gender"),
        pl.dob.label.try_cast("date").alias("date_of_birth"),
        to_double(pl.height).alias("height"),
        to_double(pl.weight).alias("weight"),
        _null("string").alias("image_url"),
    )
    player_stats = _with_stats(roster, "pulse", pl.id, "p.stats").select(
        *PLAYER_STAT_COLUMNS[:6],
        F.posexplode("stats").alias("stat_pos", "raw", "value"),
    )
    return FeedFrames(games, sides, team_stats, players, player_stats, quarantine)


# ---------------------------------------------------------------- all


def _with_unlisted(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """The manifest with an otherwise empty row for each game it lacks."""
    kinds = [k for p, of_provider in PROVIDER_KINDS.items() if p != "mlr" for _, k in of_provider]
    files = files.filter((F.col("provider") != "mlr") & F.col("kind").isin(*kinds))
    landed = files.select("provider", game_key().alias("game_key")).filter("game_key IS NOT NULL").distinct()
    return manifest.unionByName(landed.join(manifest, ["provider", "game_key"], "left_anti"), allowMissingColumns=True)


def normalise(
    current: FeedDocuments,
    feed_manifest: DataFrame | None,
    providers: tuple[str, ...] = PROVIDERS,
    mlr: MlrSettings = MlrSettings(),
    whole_games: bool = True,
) -> FeedFrames:
    """Decode the current landing of every feed file and project the chosen
    providers onto the common frames.

    With ``whole_games`` false every valid document counts, also when another
    file of its game or its manifest entry is missing."""
    manifest = manifest_games(feed_manifest) if feed_manifest is not None else None
    if manifest is not None and not whole_games:
        manifest = _with_unlisted(manifest, current.files)

    def part_of(provider: str) -> FeedFrames:
        if provider == "mlr":
            part = normalise_mlr(current, mlr, whole_games)
        elif provider == "urc":
            part = normalise_urc(current, manifest)
        elif provider == "sage":
            part = normalise_sage(current, manifest, whole_games)
        elif provider == "pulse":
            part = normalise_pulse(current, manifest)
        else:
            raise ValueError(f"unknown provider {provider!r}")
        return FeedFrames(
            part.games.select(*GAME_COLUMNS),
            part.sides.select(*SIDE_COLUMNS),
            part.team_stats.select(*TEAM_STAT_COLUMNS),
            part.players.select(*PLAYER_COLUMNS),
            part.player_stats.select(*PLAYER_STAT_COLUMNS),
            part.quarantine.select(*QUARANTINE_COLUMNS),
            part.partial,
        )

    parts = dict(zip(providers, run_concurrently([lambda p=p: part_of(p) for p in providers])))
    frames = reduce(FeedFrames.union, parts.values())
    frames.parts = parts
    return frames
