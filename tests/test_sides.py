"""Head-to-head, form and appearances against brute-force Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tryline.operators.sides import head_to_head, head_to_head_any_venue, recent_form, team_appearances


def _games(spark):
    d = dt.datetime(2024, 1, 1)
    rows = [
        ("g1", "A", "B", 10, 5, d),
        ("g2", "A", "B", 3, 3, d + dt.timedelta(days=1)),
        ("g3", "B", "A", 7, 9, d + dt.timedelta(days=2)),
        ("g4", "A", "C", None, 2, d + dt.timedelta(days=3)),
        ("g5", "C", "A", 1, 0, d + dt.timedelta(days=4)),
        ("g6", "A", "B", 0, 1, d + dt.timedelta(days=5)),
        ("g7", "A", "D", 2, 1, d + dt.timedelta(days=6)),
        ("g8", "A", "D", 2, 1, None),
    ]
    schema = "game_id string, team_id string, opposition_team_id string, team_score long, opposition_score long, kickoff_time timestamp_ntz"
    return rows, spark.createDataFrame(rows, schema)


def test_head_to_head_brute_force(spark):
    rows, games = _games(spark)
    want = defaultdict(lambda: [0, 0, 0])
    for _, h, a, hs, as_, _ in rows:
        c = want[(h, a)]
        if hs is None or as_ is None:
            continue
        c[0 if hs > as_ else 1 if hs < as_ else 2] += 1
    got = {(r[0], r[1]): [r[2], r[3], r[4]] for r in head_to_head(games).collect()}
    assert got == {k: v for k, v in want.items()}


def test_recent_form_brute_force(spark):
    rows, games = _games(spark)
    per_team = defaultdict(list)
    for gid, h, a, hs, as_, k in rows:
        letter = "D" if hs is None or as_ is None or hs == as_ else ("W" if hs > as_ else "L")
        for team in (h, a):
            per_team[team].append((k, gid, letter))
    want = {}
    for team, games_ in per_team.items():
        games_.sort(key=lambda x: (x[0] is not None, x[0] or dt.datetime.min, x[1]), reverse=True)
        want[team] = "".join(x[2] for x in games_[:5])
    got = {r["team_id"]: r["form"] for r in recent_form(games, 5).collect()}
    assert got == want


def test_team_appearances_both_sides(spark):
    rows, games = _games(spark)
    got = team_appearances(games).count()
    assert got == 2 * len(rows)


def test_own_side_form_and_meetings_at_any_venue(spark):
    _, games = _games(spark)
    form = {r["team_id"]: r["form"] for r in recent_form(games, 3, own_side=True).collect()}
    assert form == {"A": "WLL", "B": "WLD", "C": "WD", "D": "LL"}
    met = {(r[0], r[1]): tuple(r[2:]) for r in head_to_head_any_venue(games).collect()}
    assert met[("A", "B")] == (2, 1, 1) and met[("B", "A")] == (1, 2, 1)
    assert met[("A", "C")] == (0, 1, 0) and met[("D", "A")] == (0, 2, 0)
