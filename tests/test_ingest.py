"""Game rows and quarantine of the mlr and urc feeds against plain Python
JSON parsing of the landed files."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import uuid

import pyarrow.parquet as pq
import pytest

from tryline.plans.model import MatchModel
from tryline.settings import DEFAULT
from tryline.sources.tables import Catalog


# Unmapped raw stat names seen by the facts checks, per data set:
# (provider, raw) -> [team entries, player entries].
UNMAPPED: dict = {}


def sid(x, provider):
    return None if x is None else str(uuid.uuid5(uuid.NAMESPACE_DNS, f"{x}{provider}"))


def _ts(text):
    try:
        return dt.datetime.fromisoformat(text.strip()) if text else None
    except ValueError:
        return None


def _count(v):
    try:
        return int(float(str(v)))
    except (TypeError, ValueError):
        return None


def _doc(body):
    try:
        d = json.loads(body)
    except (TypeError, ValueError):
        return None
    return d if isinstance(d, dict) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(data_dir, request):
    root = os.path.join(data_dir, request.param)
    files = pq.read_table(f"{root}/feed_files.parquet").to_pylist()
    current = {}
    for f in files:
        best = current.get(f["path"])
        if best is None or (f["landed_at"], f["file_id"]) > (best["landed_at"], best["file_id"]):
            current[f["path"]] = f
    return root, current


def _game_cols(row):
    return (row["game_id"], row["team_id"], row["opposition_team_id"], row["team_score"], row["opposition_score"],
            row["venue"], row["kickoff_time"], row["competition_name"], row["league_id"], row["round"],
            row["game_status"])


def test_mlr_games_and_quarantine(spark, landed):
    root, current = landed
    statuses = {r["provider_status"]: r["status"] for r in pq.read_table(f"{root}/status_map.parquet").to_pylist()}
    pattern = re.compile(r"^mlr/([0-9]{4})/([^/]+)/([^/]+)\.json$")
    files = {}
    for path, f in current.items():
        m = pattern.match(path)
        if m and m.group(3) in ("results", "match_report", "match_timeline", "live_match_timeline"):
            files.setdefault(m.group(2), {})[m.group(3)] = f
    want, quarantine = set(), set()
    for key, kinds in files.items():
        reason = None
        for kind in ("results", "match_report"):
            if kind not in kinds:
                reason = reason or "missing_file"
        if reason is None and any(_doc(kinds[k]["body"]) is None for k in ("results", "match_report")):
            reason = "invalid_json"
        if reason:
            quarantine.add(("mlr", key, reason))
            continue
        r = _doc(kinds["results"]["body"])
        teams = r.get("teams") or []
        home = next((t for t in teams if t.get("teamId") == r.get("homeTeamId")), {})
        away = next((t for t in teams if t.get("teamId") == r.get("awayTeamId")), {})
        kickoff = _ts(f"{r.get('dateString')} {r.get('timeString')}") if r.get("dateString") else None
        want.add((sid(key, "mlr"), sid(r.get("homeTeamId"), "mlr"), sid(r.get("awayTeamId"), "mlr"),
                  _count(home.get("score")), _count(away.get("score")), r.get("venueName"), kickoff,
                  r.get("seriesName"), sid(r.get("seasonId"), "mlr"),
                  None if r.get("roundNumber") is None else str(r.get("roundNumber")),
                  statuses.get(r.get("status"))))
    model = MatchModel(Catalog(spark, root), ("mlr",), DEFAULT.mlr)
    got = {_game_cols(row) for row in model.games().collect()}
    assert got == want
    got_q = {tuple(r) for r in model.quarantine().select("provider", "game_key", "reason").collect()}
    assert got_q == quarantine


def test_urc_games_and_quarantine(spark, landed):
    root, current = landed
    manifest = {}
    for m in pq.read_table(f"{root}/feed_manifest.parquet").to_pylist():
        if m["provider"] == "urc":
            best = manifest.get(m["game_key"])
            if best is None or m["entry_id"] > best["entry_id"]:
                manifest[m["game_key"]] = m
    docs = {}
    for path, f in current.items():
        m = re.match(r"^urc/[0-9]{4}/(.+)\.json$", path)
        if m:
            best = docs.get(m.group(1))
            if best is None or (f["landed_at"], f["file_id"], f["path"]) > (best["landed_at"], best["file_id"], best["path"]):
                docs[m.group(1)] = f
    want, quarantine = set(), set()
    for key, entry in manifest.items():
        if key not in docs:
            quarantine.add(("urc", key, "missing_file"))
            continue
        d = _doc(docs[key]["body"])
        if d is None:
            quarantine.add(("urc", key, "invalid_json"))
            continue
        d = d.get("data", d)
        h, a = d.get("homeTeam") or {}, d.get("awayTeam") or {}
        want.add((sid(key, "urc"), sid(h.get("id"), "urc"), sid(a.get("id"), "urc"), _count(h.get("score")),
                  _count(a.get("score")), (d.get("venue") or {}).get("name"), _ts(d.get("date")),
                  entry["competition_name"], sid(d.get("season"), "urc"),
                  None if d.get("round") is None else str(d.get("round")), d.get("status")))
    model = MatchModel(Catalog(spark, root), ("urc",), DEFAULT.mlr)
    got = {_game_cols(row) for row in model.games().collect()}
    assert got == want
    got_q = {tuple(r) for r in model.quarantine().select("provider", "game_key", "reason").collect()}
    assert got_q == quarantine


def _manifest(root, provider):
    out = {}
    for m in pq.read_table(f"{root}/feed_manifest.parquet").to_pylist():
        if m["provider"] == provider:
            best = out.get(m["game_key"])
            if best is None or m["entry_id"] > best["entry_id"]:
                out[m["game_key"]] = m
    return out


def _by_key(current, pattern):
    docs = {}
    for path, f in current.items():
        m = re.match(pattern, path)
        if m:
            best = docs.get(m.group(1))
            if best is None or (f["landed_at"], f["file_id"], f["path"]) > (best["landed_at"], best["file_id"], best["path"]):
                docs[m.group(1)] = f
    return docs


def _unwrap(d):
    return d.get("data", d) if isinstance(d, dict) and isinstance(d.get("data"), dict) else d


def test_sage_games_and_quarantine(spark, landed):
    root, current = landed
    teams = _by_key(current, r"^sage/(.+)_team_stats\.json$")
    players = _by_key(current, r"^sage/(.+)_player_stats\.json$")
    want, quarantine = set(), set()
    for key, entry in _manifest(root, "sage").items():
        if key not in teams:
            quarantine.add(("sage", key, "missing_file"))
            continue
        d = _doc(teams[key]["body"])
        if d is None:
            quarantine.add(("sage", key, "invalid_json"))
            continue
        d = _unwrap(d)
        p = _unwrap(_doc(players[key]["body"])) if key in players else None
        season = ((p or {}).get("season") or {}).get("guid")
        ta = ((d.get("teams") or {}).get("teamA") or {})
        tb = ((d.get("teams") or {}).get("teamB") or {})
        extra = d.get("extra") or {}
        start = entry["game_start_date"]
        kickoff = _ts(re.sub("[“”‘’\"']", "", start).strip()) if start else None
        want.add((sid(key, "sage"), sid(ta.get("guid"), "sage"), sid(tb.get("guid"), "sage"),
                  _count((extra.get("teamA") or {}).get("Score")), _count((extra.get("teamB") or {}).get("Score")),
                  None, kickoff, entry["competition_name"], sid(season, "sage"), None, "Full Time"))
    model = MatchModel(Catalog(spark, root), ("sage",), DEFAULT.mlr)
    got = {_game_cols(row) for row in model.games().collect()}
    assert got == want
    got_q = {tuple(r) for r in model.quarantine().select("provider", "game_key", "reason").collect()}
    assert got_q == quarantine


def test_pulse_games_and_quarantine(spark, landed):
    root, current = landed
    docs = _by_key(current, r"^pulse/[0-9]{4}/(.+)\.json$")
    want, quarantine = set(), set()
    for key, entry in _manifest(root, "pulse").items():
        if key not in docs:
            quarantine.add(("pulse", key, "missing_file"))
            continue
        d = _doc(docs[key]["body"])
        if d is None:
            quarantine.add(("pulse", key, "invalid_json"))
            continue
        match = d.get("match") or {}
        teams = match.get("teams") or []
        stats = d.get("teamStats") or []

        def side(i):
            t = teams[i] if len(teams) > i else {}
            s = ((stats[i] if len(stats) > i else {}) or {}).get("stats") or {}
            return t.get("id"), _count(s.get("Points"))

        (h, hs), (a, as_) = side(0), side(1)
        events = match.get("events") or []
        millis = ((events[0] or {}).get("start") or {}).get("millis") if events else None
        kickoff = None if millis is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(millis))
        v = match.get("venue") or {}
        venue = " ".join(str(x) for x in (v.get("name"), v.get("city"), v.get("country")) if x is not None)
        want.add((sid(key, "pulse"), sid(h, "pulse"), sid(a, "pulse"), hs, as_, venue, kickoff,
                  entry["competition_name"], sid(entry["source_league_id"], "pulse"),
                  None if d.get("round") is None else str(d.get("round")), "Complete"))
    model = MatchModel(Catalog(spark, root), ("pulse",), DEFAULT.mlr)
    got = {_game_cols(row) for row in model.games().collect()}
    assert got == want
    got_q = {tuple(r) for r in model.quarantine().select("provider", "game_key", "reason").collect()}
    assert got_q == quarantine


def test_player_timeline_events_against_python(spark, landed):
    from tryline.plans import timeline

    root, current = landed
    mapping = {}
    for r in sorted(pq.read_table(f"{root}/action_ontology.parquet").to_pylist(), key=lambda r: r["ontology_id"]):
        raw, action = r["mlr"], r["action"]
        if r["type"] == "pbp" and raw and raw.strip() and action and action.strip():
            mapping[raw] = action
    pattern = re.compile(r"^mlr/[0-9]{4}/([^/]+)/match_timeline\.json$")
    files = {}
    for path, f in current.items():
        m = pattern.match(path)
        if m:
            best = files.get(m.group(1))
            if best is None or (f["landed_at"], f["file_id"]) > (best["landed_at"], best["file_id"]):
                files[m.group(1)] = f
    want = {}
    for key, f in files.items():
        try:
            events = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(events, list):
            continue
        for e in events:
            if not isinstance(e, dict) or e.get("name") not in mapping:
                continue
            for participant, who in ((1, e.get("playerOne")), (2, e.get("playerTwo"))):
                pid = (who or {}).get("playerId")
                if pid is None:
                    continue
                team = (e.get("team") or {}).get("teamId")
                t = e.get("matchTime")
                want[(sid(key, "mlr"), e.get("eventId"), participant)] = (
                    sid(pid, "mlr"), sid(team, "mlr"), mapping[e["name"]], 1.0,
                    None if t is None else float(t), _count(e.get("homeTeamScore")), _count(e.get("awayTeamScore")),
                )
    got = {
        (r["game_id"], r["event_id"], r["participant"]): (
            r["athlete_id"], r["team_id"], r["action"], r["action_count"], r["game_time"], r["team_score"],
            r["opposition_score"],
        )
        for r in timeline.player_timeline_events(Catalog(spark, root)).collect()
    }
    assert got == want


def _as_double(v):
    if v is None:
        return None
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def test_team_action_facts_against_python(spark, landed):
    root, current = landed
    mapping = {p: {} for p in ("mlr", "urc", "sage", "pulse")}
    for r in sorted(pq.read_table(f"{root}/action_ontology.parquet").to_pylist(), key=lambda r: r["ontology_id"]):
        for p in mapping:
            raw, action = r[p], r["action"]
            if raw and raw.strip() and action and action.strip():
                mapping[p][raw] = action
    model = MatchModel(Catalog(spark, root), ("mlr", "urc", "sage", "pulse"), DEFAULT.mlr)
    loaded = {r["game_id"] for r in model.games().collect()}

    def stats_of(provider, key, doc):
        """(team source id, [(raw, value)...]) per side, in document order."""
        if provider == "mlr":
            return [(t.get("teamId"), [(m.get("name"), m.get("value")) for m in t.get("metrics") or []])
                    for t in doc.get("teams") or []]
        if provider == "urc":
            return [(s.get("id"), list((s.get("stats") or {}).items()))
                    for s in (doc.get("homeTeam") or {}, doc.get("awayTeam") or {})]
        if provider == "sage":
            teams, extra = doc.get("teams") or {}, doc.get("extra") or {}
            return [((teams.get(s) or {}).get("guid"), list((extra.get(s) or {}).items())) for s in ("teamA", "teamB")]
        teams = (doc.get("match") or {}).get("teams") or []
        stats = doc.get("teamStats") or []
        return [((teams[i] if i < len(teams) else {}).get("id"), list(((stats[i] or {}).get("stats") or {}).items()))
                for i in range(len(stats))]

    patterns = {
        "mlr": r"^mlr/[0-9]{4}/([^/]+)/match_report\.json$",
        "urc": r"^urc/[0-9]{4}/(.+)\.json$",
        "sage": r"^sage/(.+)_team_stats\.json$",
        "pulse": r"^pulse/[0-9]{4}/(.+)\.json$",
    }
    want = {}
    for provider, pattern in patterns.items():
        for key, f in _by_key(current, pattern).items():
            if sid(key, provider) not in loaded:
                continue
            doc = _unwrap(_doc(f["body"]) or {})
            for team, stats in stats_of(provider, key, doc):
                for raw, value in stats:
                    if raw in mapping[provider]:
                        want[(sid(key, provider), sid(team, provider), mapping[provider][raw])] = _as_double(value)
                    else:
                        UNMAPPED.setdefault(root, {}).setdefault((provider, raw), [0, 0])[0] += 1
    got = {(r["game_id"], r["team_id"], r["action"]): r["action_count"] for r in model.team_actions().collect()}
    assert got == want


def test_player_action_facts_against_python(spark, landed):
    from decimal import ROUND_HALF_EVEN, Decimal

    root, current = landed
    mapping = {p: {} for p in ("mlr", "urc", "sage", "pulse")}
    for r in sorted(pq.read_table(f"{root}/action_ontology.parquet").to_pylist(), key=lambda r: r["ontology_id"]):
        for p in mapping:
            raw, action = r[p], r["action"]
            if raw and raw.strip() and action and action.strip():
                mapping[p][raw] = action
    model = MatchModel(Catalog(spark, root), ("mlr", "urc", "sage", "pulse"), DEFAULT.mlr)
    loaded = {r["game_id"] for r in model.games().collect()}

    def players_of(provider, key):
        """(team source id, player source id, [(raw, value)...]) in document order."""
        if provider == "mlr":
            doc = _doc(reports[key]["body"]) or {}
            return [(t.get("teamId"), p.get("playerId"), [(m.get("name"), m.get("value")) for m in p.get("metrics") or []])
                    for t in doc.get("teams") or [] for p in t.get("players") or []]
        if provider == "urc":
            doc = _unwrap(_doc(urc[key]["body"]) or {})
            return [(s.get("id"), p.get("id"), list((p.get("stats") or {}).items()))
                    for s in (doc.get("homeTeam") or {}, doc.get("awayTeam") or {}) for p in s.get("players") or []]
        if provider == "sage":
            teams = (_unwrap(_doc(sage_teams[key]["body"]) or {}).get("teams")) or {}
            if key not in sage_players:
                return []
            doc = _unwrap(_doc(sage_players[key]["body"]) or {})
            lists = ((doc.get("playerStats") or {}).get("playerStatistics")) or {}
            return [((teams.get(s) or {}).get("guid"), (p.get("player") or {}).get("guid"),
                     [(x.get("label"), x.get("value")) for x in p.get("stats") or []])
                    for s in ("teamA", "teamB") for p in lists.get(s) or []]
        doc = _doc(pulse[key]["body"]) or {}
        teams = (doc.get("match") or {}).get("teams") or []
        out = []
        for i, ts in enumerate(doc.get("teamStats") or []):
            team = (teams[i] if i < len(teams) else {}).get("id")
            for p in (ts or {}).get("playerStats") or []:
                out.append((team, (p.get("player") or {}).get("id"), list((p.get("stats") or {}).items())))
        return out

    reports = _by_key(current, r"^mlr/[0-9]{4}/([^/]+)/match_report\.json$")
    urc = _by_key(current, r"^urc/[0-9]{4}/(.+)\.json$")
    sage_teams = _by_key(current, r"^sage/(.+)_team_stats\.json$")
    sage_players = _by_key(current, r"^sage/(.+)_player_stats\.json$")
    pulse = _by_key(current, r"^pulse/[0-9]{4}/(.+)\.json$")
    keys = {"mlr": reports, "urc": urc, "sage": sage_teams, "pulse": pulse}
    want = {}
    for provider, files in keys.items():
        for key in files:
            if sid(key, provider) not in loaded:
                continue
            for team, player, stats in players_of(provider, key):
                for raw, value in stats:
                    if raw not in mapping[provider]:
                        UNMAPPED.setdefault(root, {}).setdefault((provider, raw), [0, 0])[1] += 1
                        continue
                    v = _as_double(value)
                    if provider == "mlr":
                        v = None if v is None else float(Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
                    elif v is None:
                        continue
                    k = (sid(key, provider), sid(team, provider), sid(player, provider), mapping[provider][raw])
                    want[k] = (v, provider)
    got = {(r["game_id"], r["team_id"], r["athlete_id"], r["action"]): (r["action_count"], r["data_source"])
           for r in model.player_actions().collect()}
    assert got == want


def test_unmapped_actions_against_python(spark, landed):
    """Runs after both facts checks, which count the unmapped names."""
    from tryline.operators.ontology import unmapped_actions
    from pyspark.sql import functions as F

    root, _ = landed
    counts = UNMAPPED.get(root)
    if counts is None:
        pytest.skip("the facts checks did not run for this data set")
    want = {k: t + p for k, (t, p) in counts.items()}
    model = MatchModel(Catalog(spark, root), ("mlr", "urc", "sage", "pulse"), DEFAULT.mlr)
    f = model.frames
    stats = f.team_stats.select("provider", "raw").unionByName(f.player_stats.select("provider", "raw"))
    got = {(r["provider"], r["raw"]): r["n"] for r in
           unmapped_actions(stats, model.actions).groupBy("provider", "raw").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
