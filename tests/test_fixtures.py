"""Fixture cards agree with the jobs they are assembled from."""

from __future__ import annotations

import os

from tryline.operators.sides import head_to_head, recent_form
from tryline.plans import fixtures
from tryline.plans.model import MatchModel
from tryline.settings import DEFAULT
from tryline.sources.tables import Catalog


def test_cards_match_their_parts(spark, data_dir):
    cat = Catalog(spark, os.path.join(data_dir, "sf0.01"))
    model = MatchModel(cat, ("mlr", "urc", "sage", "pulse"), DEFAULT.mlr)
    cards = fixtures.fixture_cards(model, cat.game_odds).collect()
    assert cards and len(cards[0]) == 28
    assert len({c["game_id"] for c in cards}) == len(cards)

    games = model.games()
    odds = {r["game_id"]: r for r in fixtures.latest_game_odds(cat.game_odds).collect()}
    loaded = {r["game_id"]: r for r in games.collect()}
    h2h = {(r["team_id"], r["opposition_team_id"]): (r["home_wins"], r["away_wins"], r["draws"])
           for r in head_to_head(games).collect()}
    form = {r["team_id"]: r["form"] for r in recent_form(games, 5).collect()}
    for c in cards:
        g, o = loaded[c["game_id"]], odds[c["game_id"]]
        assert (c["team_id"], c["opposition_team_id"]) == (g["team_id"], g["opposition_team_id"])
        assert (c["h2h_home_wins"], c["h2h_away_wins"], c["h2h_draws"]) == h2h.get(
            (g["team_id"], g["opposition_team_id"]), (0, 0, 0))
        assert c["home_form"] == form.get(g["team_id"]) and c["away_form"] == form.get(g["opposition_team_id"])
        assert (c["home_prob"], c["draw_odd"], c["odds_updated_at"]) == (o["home_prob"], o["draw_odd"], o["updated_at"])
        assert c["status"] == "not_started"
    # Every card's game is loaded; odds of games that are not loaded are set aside.
    _, rejected = fixtures.fixture_context_with_rejects(model, cat.game_odds)
    assert len(cards) + rejected.count() == len(odds)
