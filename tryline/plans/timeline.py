"""Play-by-play: the live mlr event feed and the landed timeline files.

The live feed (``timeline_events``) is one row per arrival: events can be
resent, arrive late or arrive all at once after a replay. Every job here
first keeps one row per game and event (the earliest arrival), then orders a
game's events by match clock, wall clock and event id, so arrival order
never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tryline.functions.ids import stable_id, stable_id_sql
from tryline.functions.text import action_label, file_stem, parse_timestamp_ntz, to_double
from tryline.operators.ontology import map_status, provider_ontology
from tryline.operators.scan import ordered_scan
from tryline.sources.documents import latest_by
from tryline.sources.tables import Catalog

EVENT_ORDER = ["match_time_ms", "time_of_day", "event_id"]


def event_order(descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in EVENT_ORDER]


def unique_events(timeline_events: DataFrame) -> DataFrame:
    """One row per (game_key, event_id): the earliest arrival."""
    return latest_by(
        timeline_events, ["game_key", "event_id"], [F.col("received_at").asc(), F.col("arrival_id").asc()]
    )


def game_clock_origin(events: DataFrame) -> DataFrame:
    """Each game's smallest ``match_time_ms``, aggregated map-side first so a
    busy game never sends all its events to one task."""
    return events.groupBy("game_key").agg(F.min("match_time_ms").alias("origin_ms"))


def ordered_timeline(timeline_events: DataFrame) -> DataFrame:
    """Each game's events numbered from 1 in match order, without gaps."""
    ev = unique_events(timeline_events).select("game_key", "event_id", *EVENT_ORDER[:2])
    numbered = ordered_scan(ev, "game_key", EVENT_ORDER, seq="seq")
    return numbered.select("game_key", "event_id", "seq", "match_time_ms")


def event_gaps(timeline_events: DataFrame) -> DataFrame:
    """Game clock in seconds and the gap to the game's previous event."""
    ev = unique_events(timeline_events).select("game_key", "event_id", *EVENT_ORDER[:2])
    ev = ev.join(game_clock_origin(ev), "game_key").withColumn(
        "game_seconds", (F.col("match_time_ms") - F.col("origin_ms")) / 1000.0
    )
    ev = ordered_scan(ev, "game_key", EVENT_ORDER, lags={"prev": "game_seconds"})
    return ev.select(
        "game_key",
        "event_id",
        "game_seconds",
        F.coalesce(F.col("game_seconds") - F.col("prev"), F.lit(0.0)).alias("gap_seconds"),
    )


def latest_live_event(timeline_events: DataFrame) -> DataFrame:
    """The newest event of each game in match order."""
    cols = ["game_key", "event_id", "name", "match_time_ms", "home_team_score", "away_team_score", "time_of_day"]
    return latest_by(timeline_events.select(*cols), ["game_key"], event_order(descending=True)).drop("time_of_day")


def play_spells(timeline_events: DataFrame, gap_ms: int = 30_000) -> DataFrame:
    """Each game's spells of play: runs of events without a gap of more than
    ``gap_ms`` between neighbours, with the points scored since the spell
    before."""
    order = Window.partitionBy("game_key").orderBy(*EVENT_ORDER)
    events = unique_events(timeline_events)
    starts = F.coalesce(F.col("match_time_ms") - F.lag("match_time_ms").over(order) > gap_ms, F.lit(True))
    events = events.withColumn("starts", starts.cast("int"))
    events = events.withColumn("spell", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last = F.max_by(F.struct("home_team_score", "away_team_score"), F.struct(*EVENT_ORDER))
    spells = events.groupBy("game_key", "spell").agg(
        F.min("match_time_ms").alias("start_ms"), F.max("match_time_ms").alias("end_ms"), F.count("*").alias("events"), last.alias("score")
    )
    before = F.lag("score").over(Window.partitionBy("game_key").orderBy("spell"))
    points = [(F.col(f"score.{side}_team_score") - F.coalesce(before[f"{side}_team_score"], F.lit(0))).alias(f"{side}_points") for side in ("home", "away")]
    return spells.select("game_key", "start_ms", "end_ms", "events", *points)


def arrival_gaps(arrivals: DataFrame, limit_seconds: int = 120) -> DataFrame:
    """Arrivals of a game after which nothing came for more than the limit, or
    nothing yet, with the greatest match minute received by then.

    ``resumed_at`` is null for the last arrival of a game; whether that is a
    silence depends on how far the rest of the feed has come.
    """
    own = arrivals.groupBy("game_key", "received_at").agg(F.max("match_time").alias("match_time"))
    order = Window.partitionBy("game_key").orderBy("received_at")
    gaps = own.select(
        "game_key", F.col("received_at").alias("silent_since"),
        F.max("match_time").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("last_minute"),
        F.lead("received_at").over(order).alias("resumed_at"),
    )
    silent = F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("silent_since") + F.make_dt_interval(secs=F.lit(limit_seconds)))
    return gaps.filter(silent)


def silent_games(gaps: DataFrame, limit_seconds: int = 120, full_time: float = 80.0) -> DataFrame:
    """The silences among ``arrival_gaps`` of all games. Without a next arrival
    it takes another game's arrival beyond the limit."""
    newest = gaps.agg(F.max("silent_since").alias("newest"))  # every game's last arrival is there
    late = F.coalesce("resumed_at", "newest") > F.col("silent_since") + F.make_dt_interval(secs=F.lit(limit_seconds))
    return gaps.join(F.broadcast(newest)).filter(late & (F.col("last_minute") < full_time)).drop("newest")


def action_vocabulary(timeline_events: DataFrame) -> DataFrame:
    """Distinct live action labels with the number of events carrying each."""
    ev = unique_events(timeline_events)
    return ev.groupBy(action_label("name", "options").alias("label")).agg(F.count(F.lit(1)).alias("events"))


def option_vocabulary(timeline_events: DataFrame) -> DataFrame:
    """Distinct (event name, option key, option value) with event counts."""
    ev = unique_events(timeline_events).select("name", F.explode("options").alias("option_key", "option_value"))
    return ev.groupBy("name", "option_key", "option_value").agg(F.count(F.lit(1)).alias("events"))


LIVE_FACT_COLUMNS = [
    "athlete_id", "game_id", "team_id", "timestamp", "game_time", "action",
    "action_count", "team_score", "opposition_score",
]
LIVE_FACT_KEY = ["athlete_id", "game_id", "team_id", "timestamp"]


def live_event_rows(events: DataFrame, origins: DataFrame) -> DataFrame:
    """Play-by-play fact candidates of unique events, before the key dedup.

    ``origins`` gives each game's smallest ``match_time_ms`` over all its
    events (taken before events without a player are dropped)."""
    athlete = F.coalesce(F.col("player_one.playerId"), F.col("player_two.playerId"))
    return (
        events.join(origins, "game_key")
        .filter(athlete.isNotNull())
        .select(
            stable_id(athlete, "mlr").alias("athlete_id"),
            stable_id("game_key", "mlr").alias("game_id"),
            stable_id(F.col("team.teamId"), "mlr").alias("team_id"),
            parse_timestamp_ntz(F.col("time_of_day")).alias("timestamp"),
            ((F.col("match_time_ms") - F.col("origin_ms")) / 1000.0).alias("game_time"),
            action_label("name", "options").alias("action"),
            F.lit(1.0).alias("action_count"),
            F.col("home_team_score").alias("team_score"),
            F.col("away_team_score").alias("opposition_score"),
            "match_time_ms",
            "event_id",
        )
    )


def live_event_facts(timeline_events: DataFrame) -> DataFrame:
    """One play-by-play fact per live event, keyed for upsert; on a key clash
    the event with the larger ``match_time_ms``, then ``event_id``, wins."""
    ev = unique_events(timeline_events)
    rows = live_event_rows(ev, game_clock_origin(timeline_events))
    return latest_by(rows, LIVE_FACT_KEY, [F.col("match_time_ms").desc(), F.col("event_id").desc()]).select(
        *LIVE_FACT_COLUMNS
    )


# ------------------------------------------------------------------ files


def _timeline_events_from_files(catalog: Catalog) -> DataFrame:
    tl = catalog.documents.valid_of_games("mlr", "match_timeline")
    return tl.select("game_key", F.posexplode("doc").alias("event_pos", "e")).filter(F.col("e").isNotNull())


def _pbp_lookup(catalog: Catalog) -> DataFrame:
    return provider_ontology(catalog.action_ontology, "mlr", kind="pbp").select(
        F.col("raw").alias("event_name"), "action"
    )


def player_timeline_events(catalog: Catalog) -> DataFrame:
    """One counted row per participant (player one, player two) of each
    mapped event in the mlr timeline files, with the running score."""
    ev = _timeline_events_from_files(catalog).select("game_key", "event_pos", "e", F.col("e.name").alias("event_name"))
    ev = ev.join(_pbp_lookup(catalog), "event_name", "inner")
    parts = ev.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("participant"), F.col("e.playerOne.playerId").alias("player_src")),
                F.struct(F.lit(2).alias("participant"), F.col("e.playerTwo.playerId").alias("player_src")),
            )
        ),
    ).filter(F.col("player_src").isNotNull())
    rows = parts.select(
        stable_id("game_key", "mlr").alias("game_id"),
        F.col("e.eventId").alias("event_id"),
        stable_id("player_src", "mlr").alias("athlete_id"),
        stable_id(F.col("e.team.teamId"), "mlr").alias("team_id"),
        "participant",
        "action",
        F.lit(1.0).alias("action_count"),
        to_double(F.col("e.matchTime")).alias("game_time"),
        to_double(F.col("e.homeTeamScore")).try_cast("long").alias("team_score"),
        to_double(F.col("e.awayTeamScore")).try_cast("long").alias("opposition_score"),
        parse_timestamp_ntz(F.col("e.timeOfDay")).alias("event_time"),
        "event_pos",
        "game_key",
    )
    # By game key, as the files already lie by it.
    return latest_by(rows, ["game_key", "event_id", "participant"], [F.col("event_pos").desc()]).drop("event_pos", "game_key")


def _results(catalog: Catalog) -> DataFrame:
    res = catalog.documents.decoded("mlr", "results").filter("valid")
    return latest_by(res, ["game_key"], [F.col("landed_at").desc(), F.col("file_id").desc()])


def results_sides(catalog: Catalog) -> DataFrame:
    """Home and away team id, name and final score of each game with a valid
    results file, found by id whatever the order of the teams array."""
    r = F.col("doc")
    home = F.get(F.filter(r.teams, lambda t: t.teamId == r.homeTeamId), 0)
    away = F.get(F.filter(r.teams, lambda t: t.teamId == r.awayTeamId), 0)
    return _results(catalog).select(
        "game_key",
        r.homeTeamId.alias("home_team_id"),
        r.awayTeamId.alias("away_team_id"),
        home["name"].alias("home_name"),
        away["name"].alias("away_name"),
        to_double(home.score).try_cast("long").alias("home_score"),
        to_double(away.score).try_cast("long").alias("away_score"),
        r.status.alias("raw_status"),
        r.seriesName.alias("competition_name"),
    )


def team_timeline_events(catalog: Catalog) -> DataFrame:
    """One row per mapped timeline event with its team and the game's final
    score from the results file."""
    ev = _timeline_events_from_files(catalog).select("game_key", "event_pos", "e", F.col("e.name").alias("event_name"))
    ev = ev.join(_pbp_lookup(catalog), "event_name", "inner").join(results_sides(catalog), "game_key", "inner")
    rows = ev.select(
        stable_id("game_key", "mlr").alias("game_id"),
        F.col("e.eventId").alias("event_id"),
        stable_id(F.col("e.team.teamId"), "mlr").alias("team_id"),
        "action",
        to_double(F.col("e.matchTime")).alias("game_time"),
        F.col("home_score").alias("team_score"),
        F.col("away_score").alias("opposition_score"),
        "event_pos",
    )
    return latest_by(rows, ["game_id", "event_id"], [F.col("event_pos").desc()]).drop("event_pos")


SNAPSHOT_NAME = r"^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})[T_]([0-9]{2})[-:]([0-9]{2})[-:]([0-9]{2})$"


def snapshot_time(stem: Column) -> Column:
    """The snapshot time in a file name ``<game>_<yyyy-MM-dd>{T|_}<HH-mm-ss>``."""
    parts = [F.regexp_extract(stem, SNAPSHOT_NAME, i) for i in range(2, 6)]
    return parse_timestamp_ntz(F.concat(parts[0], F.lit(" "), parts[1], F.lit(":"), parts[2], F.lit(":"), parts[3]))


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Decoded snapshot files (path, landed_at, file_id, valid, doc) to one
    row per team metric, before the key dedup."""
    stem = file_stem(F.col("path"))
    teams = snapshots.filter("valid").select(
        "landed_at",
        "file_id",
        F.regexp_extract(stem, SNAPSHOT_NAME, 1).alias("game_key"),
        snapshot_time(stem).alias("timestamp"),
        F.posexplode("doc.teams").alias("team_pos", "t"),
    )
    return teams.select(
        stable_id("game_key", "mlr").alias("game_id"),
        stable_id(F.col("t.teamId"), "mlr").alias("team_id"),
        "timestamp",
        F.col("t.name").alias("team_name"),
        "landed_at",
        "file_id",
        "team_pos",
        F.posexplode("t.metrics").alias("metric_pos", "m"),
    ).select(
        "game_id",
        "team_id",
        "timestamp",
        F.col("m.name").alias("action"),
        to_double(F.col("m.value")).alias("action_total"),
        "team_name",
        F.col("m.metricId").alias("metric_id"),
        "landed_at",
        "file_id",
        "team_pos",
        "metric_pos",
    )


SNAPSHOT_KEY = ["game_id", "team_id", "timestamp", "action"]


def snapshot_order() -> list[Column]:
    return [F.col("landed_at").desc(), F.col("file_id").desc(), F.col("team_pos").desc(), F.col("metric_pos").desc()]


SNAPSHOT_COLUMNS = ["game_id", "team_id", "timestamp", "action", "action_total", "team_name", "metric_id"]


def snapshot_metrics(catalog: Catalog) -> DataFrame:
    """Cumulative team metrics per snapshot time from the snapshot files; the
    later landing wins when two snapshots of a game share a time."""
    rows = snapshot_rows(catalog.documents.decoded("mlr", "snapshot"))
    return latest_by(rows, SNAPSHOT_KEY, snapshot_order()).select(*SNAPSHOT_COLUMNS)


def snapshot_scores(snapshots: DataFrame) -> DataFrame:
    """Home and away score in the latest snapshot of each game."""
    stem = file_stem(F.col("path"))
    rows = snapshots.filter(F.col("valid") & stem.rlike(SNAPSHOT_NAME)).select(
        F.regexp_extract(stem, SNAPSHOT_NAME, 1).alias("game_key"),
        snapshot_time(stem).alias("timestamp"), "landed_at", "file_id", "doc.teams",
    )
    newest = [F.col("timestamp").desc_nulls_last(), F.col("landed_at").desc(), F.col("file_id").desc()]

    def score(home: bool) -> Column:
        side = F.get(F.filter("teams", lambda t: t.isHomeTeam.try_cast("boolean") == F.lit(home)), 0)
        return to_double(side.score).try_cast("long")

    return latest_by(rows, ["game_key"], newest).select(
        "game_key", score(True).alias("snapshot_home"), score(False).alias("snapshot_away")
    )


def reconcile_live_scores(catalog: Catalog) -> DataFrame:
    """The official score of each game beside the running score of its newest
    live event and of its latest snapshot; a missing score is null.

    ``disagrees`` tells whether any two known scores of one side differ.
    """
    official = results_sides(catalog).select(
        "game_key", F.col("home_score").alias("official_home"), F.col("away_score").alias("official_away")
    )
    live = latest_live_event(catalog.timeline_events).select(
        "game_key", F.col("home_team_score").alias("live_home"), F.col("away_team_score").alias("live_away")
    )
    snapshots = snapshot_scores(catalog.documents.decoded("mlr", "snapshot"))
    # Each source has one row per game, so the rows are merged by one grouping.
    sources = official.unionByName(live, allowMissingColumns=True).unionByName(snapshots, allowMissingColumns=True)
    scores = [c for c in sources.columns if c != "game_key"]
    games = sources.filter(F.col("game_key").isNotNull()).groupBy("game_key").agg(*[F.max(c).alias(c) for c in scores])

    def differ(side: str) -> Column:
        known = [F.col(c) for c in scores if c.endswith(side)]
        return F.coalesce(F.greatest(*known) != F.least(*known), F.lit(False))

    return games.select("*", (differ("_home") | differ("_away")).alias("disagrees"))


def enriched_events(catalog: Catalog) -> DataFrame:
    """Unique live events with the home, away and acting team names."""
    ev = unique_events(catalog.timeline_events).select("game_key", "event_id", F.col("team.name").alias("acting_team"))
    sides = results_sides(catalog).select("game_key", "home_name", "away_name")
    return ev.join(sides, "game_key", "left").select(
        "game_key",
        "event_id",
        F.col("home_name").alias("team_name"),
        F.col("away_name").alias("opponent_name"),
        "acting_team",
    )


def game_status_mapping(catalog: Catalog) -> DataFrame:
    """Canonical status of each mlr game with a valid results file; unknown
    raw statuses map to null."""
    res = results_sides(catalog).select("game_key", "raw_status")
    return map_status(res, catalog.status_map).select("game_key", "raw_status", "status", "abbreviation")


def known_raw_actions(catalog: Catalog) -> DataFrame:
    """Player metrics of mlr reports whose raw name the ontology knows, kept
    under the raw name, rounded half-even to 2 places."""
    rep = catalog.documents.decoded("mlr", "match_report").filter("valid")
    rep = latest_by(rep, ["game_key"], [F.col("landed_at").desc(), F.col("file_id").desc()])
    known = provider_ontology(catalog.action_ontology, "mlr").select(F.col("raw").alias("raw_action")).distinct()
    teams = rep.select("game_key", F.posexplode("doc.teams").alias("team_pos", "t"))
    players = teams.select("game_key", "team_pos", "t.teamId", F.posexplode("t.players").alias("player_pos", "p"))
    metrics = players.select(
        "game_key", "team_pos", "teamId", "player_pos", F.col("p.playerId").alias("playerId"),
        F.posexplode("p.metrics").alias("stat_pos", "m"),
    ).select("*", F.col("m.name").alias("raw_action"))
    rows = metrics.join(known, "raw_action", "left_semi").select(
        stable_id("game_key", "mlr").alias("game_id"),
        stable_id("teamId", "mlr").alias("team_id"),
        stable_id("playerId", "mlr").alias("athlete_id"),
        "raw_action",
        F.bround(to_double(F.col("m.value")), 2).alias("action_count"),
        "team_pos",
        "player_pos",
        "stat_pos",
    )
    return latest_by(
        rows,
        ["game_id", "team_id", "athlete_id", "raw_action"],
        [F.col("team_pos").desc(), F.col("player_pos").desc(), F.col("stat_pos").desc()],
    ).drop("team_pos", "player_pos", "stat_pos")


# SQL statements of the live-feed views above, over a table named
# ``timeline_events``; tests run them in DuckDB and compare.
_UNIQUE_EVENTS_SQL = """
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_key, event_id ORDER BY received_at, arrival_id) AS arrival_rank
        FROM timeline_events) WHERE arrival_rank = 1"""

ORDERED_TIMELINE_SQL = f"""
SELECT game_key, event_id,
       row_number() OVER (PARTITION BY game_key ORDER BY match_time_ms, time_of_day, event_id) AS seq,
       match_time_ms
FROM ({_UNIQUE_EVENTS_SQL})
"""

EVENT_GAPS_SQL = f"""
WITH ev AS (
    SELECT game_key, event_id, match_time_ms, time_of_day,
           (match_time_ms - min(match_time_ms) OVER (PARTITION BY game_key)) / 1000.0 AS game_seconds
    FROM ({_UNIQUE_EVENTS_SQL}))
SELECT game_key, event_id, game_seconds,
       coalesce(game_seconds - lag(game_seconds) OVER (
           PARTITION BY game_key ORDER BY match_time_ms, time_of_day, event_id), 0.0) AS gap_seconds
FROM ev
"""

LATEST_LIVE_EVENT_SQL = """
SELECT game_key, event_id, name, match_time_ms, home_team_score, away_team_score FROM (
    SELECT *, row_number() OVER (
        PARTITION BY game_key ORDER BY match_time_ms DESC, time_of_day DESC, event_id DESC) AS newest
    FROM timeline_events) WHERE newest = 1
"""

ACTION_VOCABULARY_SQL = f"""
SELECT replace(CASE WHEN name = 'Tackler Entry'
                    THEN name || coalesce(map_values(options)[1], '') ELSE name END, ' ', '') AS label,
       count(*) AS events
FROM ({_UNIQUE_EVENTS_SQL})
GROUP BY 1
"""

OPTION_VOCABULARY_SQL = f"""
SELECT name, e.key AS option_key, e.value AS option_value, count(*) AS events
FROM (SELECT name, unnest(map_entries(options)) AS e FROM ({_UNIQUE_EVENTS_SQL}) WHERE options IS NOT NULL)
GROUP BY 1, 2, 3
"""

LIVE_EVENT_FACTS_SQL = f"""
WITH origin AS (SELECT game_key, min(match_time_ms) AS origin_ms FROM timeline_events GROUP BY game_key),
facts AS (
    SELECT {stable_id_sql("coalesce(player_one.playerId, player_two.playerId)", "'mlr'")} AS athlete_id,
           {stable_id_sql("game_key", "'mlr'")} AS game_id,
           {stable_id_sql("team.teamId", "'mlr'")} AS team_id,
           TRY_CAST(time_of_day AS TIMESTAMP) AS timestamp,
           (match_time_ms - origin_ms) / 1000.0 AS game_time,
           replace(CASE WHEN name = 'Tackler Entry'
                        THEN name || coalesce(map_values(options)[1], '') ELSE name END, ' ', '') AS action,
           1.0 AS action_count, home_team_score AS team_score, away_team_score AS opposition_score,
           match_time_ms, event_id
    FROM ({_UNIQUE_EVENTS_SQL}) JOIN origin USING (game_key)
    WHERE coalesce(player_one.playerId, player_two.playerId) IS NOT NULL)
SELECT athlete_id, game_id, team_id, timestamp, game_time, action, action_count, team_score, opposition_score
FROM (SELECT *, row_number() OVER (
          PARTITION BY athlete_id, game_id, team_id, timestamp ORDER BY match_time_ms DESC, event_id DESC) AS best
      FROM facts) WHERE best = 1
"""

_TIMELINE_COLUMNS = [
    "arrival_id", "game_key", "event_id", "name", "match_time_ms", "match_time", "time_of_day",
    "home_team_score", "away_team_score", "options", "team", "player_one", "player_two", "received_at",
]
# Null percentage of every column of ``timeline_events`` (column_profiles).
TIMELINE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0 * count_if({c} IS NULL) / nullif(count(*), 0) AS null_pct FROM timeline_events"
    for c in _TIMELINE_COLUMNS
)

# SQL of ``game_status_mapping`` over ``feed_files`` and ``status_map``.
GAME_STATUS_MAPPING_SQL = """
WITH cur AS (
    SELECT * FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
res AS (
    SELECT split_part(path, '/', 3) AS game_key, body, landed_at, file_id FROM cur
    WHERE provider = 'mlr' AND kind = 'results' AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY split_part(path, '/', 3) ORDER BY landed_at DESC, file_id DESC) = 1)
SELECT game_key, json_extract_string(body, '$.status') AS raw_status, s.status, s.abbreviation
FROM res LEFT JOIN status_map s ON s.provider_status = json_extract_string(body, '$.status')
"""

# SQL of ``enriched_events`` over ``timeline_events`` and ``feed_files``.
ENRICHED_EVENTS_SQL = f"""
WITH cur AS (
    SELECT * FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
res AS (
    SELECT split_part(path, '/', 3) AS game_key, body FROM cur
    WHERE provider = 'mlr' AND kind = 'results' AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY split_part(path, '/', 3) ORDER BY landed_at DESC, file_id DESC) = 1),
sides AS (
    SELECT game_key, json_extract_string(body, '$.homeTeamId') AS home_id,
           json_extract_string(body, '$.awayTeamId') AS away_id,
           from_json(json_extract(body, '$.teams'), '[{{"teamId": "VARCHAR", "name": "VARCHAR"}}]') AS teams
    FROM res)
SELECT ev.game_key, ev.event_id,
       list_filter(s.teams, lambda t: t.teamId = s.home_id)[1].name AS team_name,
       list_filter(s.teams, lambda t: t.teamId = s.away_id)[1].name AS opponent_name,
       ev.team.name AS acting_team
FROM ({_UNIQUE_EVENTS_SQL}) ev LEFT JOIN sides s USING (game_key)
"""

# SQL of ``snapshot_metrics`` over ``feed_files``.
_SNAPSHOT_METRICS_TYPE = (
    '[{"teamId": "VARCHAR", "name": "VARCHAR", '
    '"metrics": [{"name": "VARCHAR", "metricId": "VARCHAR", "value": "VARCHAR"}]}]'
)
SNAPSHOT_METRICS_SQL = f"""
WITH cur AS (
    SELECT * FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
snaps AS (
    SELECT regexp_replace(split_part(path, '/', -1), '\\.json$', '') AS stem, landed_at, file_id,
           from_json(json_extract(body, '$.teams'), '{_SNAPSHOT_METRICS_TYPE}') AS teams
    FROM cur
    WHERE provider = 'mlr' AND kind = 'snapshot' AND json_valid(body) AND json_type(body) = 'OBJECT'),
named AS (
    SELECT regexp_extract(stem, '{SNAPSHOT_NAME}', 1) AS game_key,
           TRY_CAST(regexp_extract(stem, '{SNAPSHOT_NAME}', 2) || ' ' || regexp_extract(stem, '{SNAPSHOT_NAME}', 3)
                    || ':' || regexp_extract(stem, '{SNAPSHOT_NAME}', 4) || ':'
                    || regexp_extract(stem, '{SNAPSHOT_NAME}', 5) AS TIMESTAMP) AS timestamp,
           landed_at, file_id, teams
    FROM snaps),
t AS (SELECT game_key, timestamp, landed_at, file_id, unnest(teams) AS team,
             generate_subscripts(teams, 1) AS team_pos FROM named),
m AS (SELECT game_key, timestamp, landed_at, file_id, team_pos, team.teamId AS team_src, team.name AS team_name,
             unnest(team.metrics) AS metric, generate_subscripts(team.metrics, 1) AS metric_pos FROM t)
SELECT {stable_id_sql("game_key", "'mlr'")} AS game_id, {stable_id_sql("team_src", "'mlr'")} AS team_id,
       timestamp, metric.name AS action, TRY_CAST(metric.value AS DOUBLE) AS action_total, team_name,
       metric.metricId AS metric_id
FROM m
QUALIFY row_number() OVER (
    PARTITION BY game_id, team_id, timestamp, action
    ORDER BY landed_at DESC, file_id DESC, team_pos DESC, metric_pos DESC) = 1
"""

# SQL of ``known_raw_actions`` over ``feed_files`` and ``action_ontology``.
_REPORT_TYPE = (
    '[{"teamId": "VARCHAR", "players": [{"playerId": "VARCHAR", '
    '"metrics": [{"name": "VARCHAR", "value": "VARCHAR"}]}]}]'
)
KNOWN_RAW_ACTIONS_SQL = f"""
WITH cur AS (
    SELECT * FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
rep AS (
    SELECT split_part(path, '/', 3) AS game_key,
           from_json(json_extract(body, '$.teams'), '{_REPORT_TYPE}') AS teams
    FROM cur
    WHERE provider = 'mlr' AND kind = 'match_report' AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY split_part(path, '/', 3) ORDER BY landed_at DESC, file_id DESC) = 1),
t AS (SELECT game_key, unnest(teams) AS team, generate_subscripts(teams, 1) AS team_pos FROM rep),
p AS (SELECT game_key, team_pos, team.teamId AS team_src, unnest(team.players) AS player,
             generate_subscripts(team.players, 1) AS player_pos FROM t),
m AS (SELECT game_key, team_pos, team_src, player_pos, player.playerId AS player_src,
             unnest(player.metrics) AS metric, generate_subscripts(player.metrics, 1) AS stat_pos FROM p),
known AS (
    SELECT DISTINCT mlr AS raw_action FROM action_ontology
    WHERE mlr IS NOT NULL AND trim(mlr) <> '' AND action IS NOT NULL AND trim(action) <> '')
SELECT {stable_id_sql("game_key", "'mlr'")} AS game_id, {stable_id_sql("team_src", "'mlr'")} AS team_id,
       {stable_id_sql("player_src", "'mlr'")} AS athlete_id, metric.name AS raw_action,
       round_even(TRY_CAST(metric.value AS DOUBLE), 2) AS action_count
FROM m JOIN known ON metric.name = known.raw_action
QUALIFY row_number() OVER (
    PARTITION BY game_id, team_id, athlete_id, raw_action
    ORDER BY team_pos DESC, player_pos DESC, stat_pos DESC) = 1
"""

# SQL of ``team_timeline_events`` over ``feed_files`` and ``action_ontology``.
_TIMELINE_TYPE = '[{"eventId": "VARCHAR", "name": "VARCHAR", "matchTime": "VARCHAR", "team": {"teamId": "VARCHAR"}}]'
_RESULTS_TEAMS_TYPE = '[{"teamId": "VARCHAR", "score": "VARCHAR"}]'
TEAM_TIMELINE_EVENTS_SQL = f"""
WITH cur AS (
    SELECT * FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
tl AS (
    SELECT split_part(path, '/', 3) AS game_key, from_json(body, '{_TIMELINE_TYPE}') AS events
    FROM cur
    WHERE provider = 'mlr' AND kind = 'match_timeline' AND json_valid(body) AND json_type(body) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY split_part(path, '/', 3) ORDER BY landed_at DESC, file_id DESC) = 1),
res AS (
    SELECT split_part(path, '/', 3) AS game_key, json_extract_string(body, '$.homeTeamId') AS home_id,
           json_extract_string(body, '$.awayTeamId') AS away_id,
           from_json(json_extract(body, '$.teams'), '{_RESULTS_TEAMS_TYPE}') AS teams
    FROM cur
    WHERE provider = 'mlr' AND kind = 'results' AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY split_part(path, '/', 3) ORDER BY landed_at DESC, file_id DESC) = 1),
sides AS (
    SELECT game_key,
           CAST(trunc(TRY_CAST(list_filter(teams, lambda t: t.teamId = home_id)[1].score AS DOUBLE)) AS BIGINT) AS home_score,
           CAST(trunc(TRY_CAST(list_filter(teams, lambda t: t.teamId = away_id)[1].score AS DOUBLE)) AS BIGINT) AS away_score
    FROM res),
pbp AS (
    SELECT mlr AS raw, action FROM action_ontology
    WHERE type = 'pbp' AND mlr IS NOT NULL AND trim(mlr) <> '' AND action IS NOT NULL AND trim(action) <> ''
    QUALIFY row_number() OVER (PARTITION BY mlr ORDER BY ontology_id DESC) = 1),
e AS (SELECT game_key, unnest(events) AS ev, generate_subscripts(events, 1) AS pos FROM tl)
SELECT {stable_id_sql("game_key", "'mlr'")} AS game_id, ev.eventId AS event_id,
       {stable_id_sql("ev.team.teamId", "'mlr'")} AS team_id, pbp.action,
       TRY_CAST(ev.matchTime AS DOUBLE) AS game_time, home_score AS team_score, away_score AS opposition_score
FROM e JOIN pbp ON ev.name = pbp.raw JOIN sides USING (game_key)
WHERE ev IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, event_id ORDER BY pos DESC) = 1
"""

# SQL of ``player_timeline_events`` over ``feed_files`` and ``action_ontology``.
_PLAYER_TIMELINE_TYPE = (
    '[{"eventId": "VARCHAR", "name": "VARCHAR", "matchTime": "VARCHAR", "homeTeamScore": "VARCHAR", '
    '"awayTeamScore": "VARCHAR", "team": {"teamId": "VARCHAR"}, "playerOne": {"playerId": "VARCHAR"}, '
    '"playerTwo": {"playerId": "VARCHAR"}}]'
)
PLAYER_TIMELINE_EVENTS_SQL = f"""
WITH cur AS (
    SELECT * FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
tl AS (
    SELECT split_part(path, '/', 3) AS game_key, from_json(body, '{_PLAYER_TIMELINE_TYPE}') AS events
    FROM cur
    WHERE provider = 'mlr' AND kind = 'match_timeline' AND json_valid(body) AND json_type(body) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY split_part(path, '/', 3) ORDER BY landed_at DESC, file_id DESC) = 1),
pbp AS (
    SELECT mlr AS raw, action FROM action_ontology
    WHERE type = 'pbp' AND mlr IS NOT NULL AND trim(mlr) <> '' AND action IS NOT NULL AND trim(action) <> ''
    QUALIFY row_number() OVER (PARTITION BY mlr ORDER BY ontology_id DESC) = 1),
e AS (SELECT game_key, unnest(events) AS ev, generate_subscripts(events, 1) AS pos FROM tl),
parts AS (
    SELECT game_key, ev, pos, 1 AS participant, ev.playerOne.playerId AS player_src FROM e
    UNION ALL
    SELECT game_key, ev, pos, 2 AS participant, ev.playerTwo.playerId AS player_src FROM e)
SELECT {stable_id_sql("game_key", "'mlr'")} AS game_id, ev.eventId AS event_id,
       {stable_id_sql("player_src", "'mlr'")} AS athlete_id, {stable_id_sql("ev.team.teamId", "'mlr'")} AS team_id,
       participant, pbp.action, 1.0 AS action_count, TRY_CAST(ev.matchTime AS DOUBLE) AS game_time,
       CAST(trunc(TRY_CAST(ev.homeTeamScore AS DOUBLE)) AS BIGINT) AS team_score,
       CAST(trunc(TRY_CAST(ev.awayTeamScore AS DOUBLE)) AS BIGINT) AS opposition_score
FROM parts JOIN pbp ON ev.name = pbp.raw
WHERE ev IS NOT NULL AND player_src IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, event_id, participant ORDER BY pos DESC) = 1
"""

# SQL of ``reconcile_live_scores`` over ``feed_files`` and ``timeline_events``.
RECONCILE_LIVE_SCORES_SQL = f"""
WITH cur AS (
    SELECT *, regexp_replace(split_part(path, '/', -1), '\\.json$', '') AS stem FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
valid AS (SELECT * FROM cur WHERE provider = 'mlr' AND json_valid(body) AND json_type(body) = 'OBJECT'),
results AS (
    SELECT split_part(path, '/', 3) AS game_key, json_extract_string(body, '$.homeTeamId') AS home_id,
           json_extract_string(body, '$.awayTeamId') AS away_id,
           from_json(json_extract(body, '$.teams'), '{_RESULTS_TEAMS_TYPE}') AS teams
    FROM valid WHERE kind = 'results'
    QUALIFY row_number() OVER (PARTITION BY split_part(path, '/', 3) ORDER BY landed_at DESC, file_id DESC) = 1),
snapshots AS (
    SELECT regexp_extract(stem, '{SNAPSHOT_NAME}', 1) AS game_key,
           from_json(json_extract(body, '$.teams'), '[{{"isHomeTeam": "BOOLEAN", "score": "VARCHAR"}}]') AS teams
    FROM valid WHERE kind = 'snapshot' AND regexp_matches(stem, '{SNAPSHOT_NAME}')
    QUALIFY row_number() OVER (
        PARTITION BY regexp_extract(stem, '{SNAPSHOT_NAME}', 1)
        ORDER BY replace(replace(right(stem, 19), 'T', '_'), ':', '-') DESC, landed_at DESC, file_id DESC) = 1),
live AS ({LATEST_LIVE_EVENT_SQL}),
s AS (
    SELECT game_key,
           CAST(trunc(TRY_CAST(list_filter(r.teams, lambda t: t.teamId = r.home_id)[1].score AS DOUBLE)) AS BIGINT) AS official_home,
           CAST(trunc(TRY_CAST(list_filter(r.teams, lambda t: t.teamId = r.away_id)[1].score AS DOUBLE)) AS BIGINT) AS official_away,
           live.home_team_score AS live_home, live.away_team_score AS live_away,
           CAST(trunc(TRY_CAST(list_filter(n.teams, lambda t: t.isHomeTeam)[1].score AS DOUBLE)) AS BIGINT) AS snapshot_home,
           CAST(trunc(TRY_CAST(list_filter(n.teams, lambda t: NOT t.isHomeTeam)[1].score AS DOUBLE)) AS BIGINT) AS snapshot_away
    FROM results r FULL JOIN live USING (game_key) FULL JOIN snapshots n USING (game_key))
SELECT *, coalesce(official_home <> live_home, false) OR coalesce(official_home <> snapshot_home, false)
          OR coalesce(live_home <> snapshot_home, false) OR coalesce(official_away <> live_away, false)
          OR coalesce(official_away <> snapshot_away, false) OR coalesce(live_away <> snapshot_away, false) AS disagrees
FROM s WHERE game_key IS NOT NULL
"""
