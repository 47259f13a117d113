"""Team ratings against a direct solution."""

from __future__ import annotations

import numpy as np

from tryline.plans.strength import team_ratings


def direct(games):
    teams = sorted({t for h, a, _ in games for t in (h, a)})
    rows = np.zeros((len(games) + len(teams), len(teams) + 1))
    for k, (home, away, _) in enumerate(games):
        rows[k, teams.index(home)] += 1
        rows[k, teams.index(away)] -= 1
        rows[k, -1] = 1
    rows[len(games) :, :-1] = np.eye(len(teams))
    found = np.linalg.lstsq(rows, np.array([m for _, _, m in games] + [0.0] * len(teams)), rcond=None)[0]
    return dict(zip(teams, found)), found[-1]


def test_equals_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    groups = {
        "one league": [(f"t{a}", f"t{b}", float(rng.normal(4 + a - b, 12))) for a, b in rng.integers(0, 12, (90, 2)) if a != b],
        # Two leagues that never meet, a chain of teams and repeated meetings.
        "apart": [("a", "b", 7.0), ("b", "a", -3.0), ("a", "b", 7.0)] + [(f"c{k}", f"c{k + 1}", 5.0 * (-1) ** k) for k in range(9)],
        "one game": [("x", "y", 0.0)],
    }
    rows = [(g, *game) for g, games in groups.items() for game in games] + [("apart", None, "b", 1.0)]
    got = team_ratings(spark.createDataFrame(rows, "`group` string, home string, away string, margin double")).collect()
    assert len(got) == len({(g, t) for g, games in groups.items() for h, a, _ in games for t in (h, a)})
    for row in got:
        ratings, advantage = direct(groups[row["group"]])
        assert abs(row["rating"] - ratings[row["team"]]) < 1e-4 and abs(row["advantage"] - advantage) < 1e-4
        assert row["games"] == sum(row["team"] in game[:2] for game in groups[row["group"]])
