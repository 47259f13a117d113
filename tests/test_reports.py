"""Reports over all valid documents and all stored tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tryline import jobs
from tryline.plans import images, quality
from tryline.plans.model import TABLE_KEYS, MatchModel, StoredModel
from tryline.sinks.store import KeyedStore
from tryline.sources.tables import Catalog


@pytest.fixture(scope="module")
def without_results(sf_small, tmp_path_factory):
    """The landed tables without the results files, so no mlr game loads."""
    root = tmp_path_factory.mktemp("without-results")
    for table in ("feed_files", "feed_manifest", "action_ontology", "position_ontology", "status_map", "timeline_events"):
        rows = pq.read_table(os.path.join(sf_small, f"{table}.parquet"))
        if table == "feed_files":
            rows = rows.filter(pc.invert(pc.match_substring(rows["path"], "/results.json")))
        pq.write_table(rows, root / f"{table}.parquet")
    return str(root)


def _reports(root):
    current = {}
    for f in pq.read_table(f"{root}/feed_files.parquet").to_pylist():
        if f["path"].startswith("mlr/") and f["path"].endswith("/match_report.json"):
            known = current.get(f["path"])
            if known is None or (f["landed_at"], f["file_id"]) > (known["landed_at"], known["file_id"]):
                current[f["path"]] = f
    for f in current.values():
        try:
            yield json.loads(f["body"])
        except (TypeError, ValueError):
            continue


def test_reports_of_games_without_results_count(spark, without_results):
    ontology = pq.read_table(f"{without_results}/action_ontology.parquet").to_pylist()
    mapped = {r["mlr"] for r in ontology if r["mlr"] and (r["action"] or "").strip()}
    want, teams, players = Counter(), set(), set()
    for doc in _reports(without_results):
        for team in doc.get("teams") or []:
            teams.add(team.get("teamId"))
            players |= {p.get("playerId") for p in team.get("players") or []}
            for owner in [team, *(team.get("players") or [])]:
                want.update(m["name"] for m in owner.get("metrics") or [] if m["name"] not in mapped)
    assert want
    got = {r["raw"]: r["occurrences"] for r in jobs.unmapped_actions(spark, without_results).collect() if r["provider"] == "mlr"}
    assert got == want
    ids = [r for r in jobs.stable_ids(spark, without_results).collect() if r["provider"] == "mlr"]
    assert {r["source_id"] for r in ids if r["kind"] == "team"} == teams - {None}
    assert {r["source_id"] for r in ids if r["kind"] == "athlete"} == players - {None}


def test_every_stored_table_is_profiled(spark, sf_small, tmp_path):
    model = MatchModel(Catalog(spark, sf_small))
    profiles = quality.provider_profiles(model)
    assert {r["table_name"] for r in profiles.select("table_name").distinct().collect()} == set(TABLE_KEYS)
    quality.write_reports(profiles, str(tmp_path / "reports"))
    assert {p.split("=")[1] for p in os.listdir(tmp_path / "reports") if "=" in p} == set(TABLE_KEYS)


def test_stored_model_reads_earlier_loads(spark, sf_small, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), buckets=2)
    catalog = Catalog(spark, sf_small)
    urc = MatchModel(catalog, ("urc",))
    stored = StoredModel(MatchModel(catalog, ("pulse",)), store)
    before = stored.games().count()
    urc.write(store)
    pulse = MatchModel(catalog, ("pulse",))
    assert before == pulse.games().count()
    assert {r[0] for r in stored.games().collect()} == {r[0] for r in urc.games().collect()}
    assert stored.player_actions().count() == urc.player_actions().count()


def test_public_image_urls_reach_teams_and_athletes(spark):
    teams = spark.createDataFrame(
        [("t1", "one", "src", "src", None), ("t2", "two", "src", None, None)],
        "team_id string, name string, image_url string, on_dark_image_url string, on_light_image_url string",
    )
    athletes = spark.createDataFrame([("a1", "src"), ("a2", "old")], "athlete_id string, image_url string")
    plan = spark.createDataFrame(
        [
            ("team", "t1", "default", "public/t1"),
            ("team", "t1", "default", None),
            ("team", "t1", "dark", "public/t1_dark"),
            ("team", "t9", "default", "public/t9"),
            ("player", "a1", "default", "public/a1"),
            ("player", "a2", "default", None),
        ],
        "entity_kind string, entity_id string, variant string, public_url string",
    )
    new_teams, new_athletes = images.with_public_urls(teams, athletes, plan)
    assert {tuple(r) for r in new_teams.collect()} == {
        ("t1", "one", "public/t1", "public/t1_dark", None),
        ("t2", "two", "src", None, None),
    }
    assert {tuple(r) for r in new_athletes.collect()} == {("a1", "public/a1"), ("a2", "old")}
