"""Readers of landed files: documents, lookups, manifests and feed folders.
All files here are made up for the tests."""

from __future__ import annotations

import json

from tryline.sources import schemas
from tryline.sources.documents import FeedDocuments, complete_json
from tryline.sources.files import feed_files_from_folder, read_documents, read_lookup, read_manifest


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_feed_folder_has_feed_files_shape(spark, tmp_path):
    results = {"homeTeamId": "h", "awayTeamId": "a", "teams": [{"teamId": "a", "name": "Away", "score": "3"}]}
    _write(tmp_path / "mlr/2024/g1/results.json", json.dumps(results))
    _write(tmp_path / "mlr/2024/g1/live_match_timeline.json", "[]")
    _write(tmp_path / "mlr/snapshots/2024/g1_2024-05-01T12-00-00.json", "{}")
    _write(tmp_path / "urc/2024/u1.json", '{"data": {"id": "u1"}}')
    _write(tmp_path / "sage/s1_player_stats.json", "{")
    _write(tmp_path / "notes.txt", "not a feed file")
    df = feed_files_from_folder(spark, str(tmp_path))
    got = {r["path"]: (r["provider"], r["kind"]) for r in df.collect()}
    assert got == {
        "mlr/2024/g1/results.json": ("mlr", "results"),
        "mlr/2024/g1/live_match_timeline.json": ("mlr", "live_match_timeline"),
        "mlr/snapshots/2024/g1_2024-05-01T12-00-00.json": ("mlr", "snapshot"),
        "urc/2024/u1.json": ("urc", "match"),
        "sage/s1_player_stats.json": ("sage", "player_stats"),
    }
    # The folder feeds the same decoding as the landed table.
    docs = FeedDocuments(df).decoded("mlr", "results").collect()
    assert [(r["game_key"], r["valid"], r["doc"]["teams"][0]["score"]) for r in docs] == [("g1", True, "3")]
    bad = FeedDocuments(df).decoded("sage", "player_stats").collect()
    assert [(r["game_key"], r["valid"]) for r in bad] == [("s1", False)]


def test_read_documents_unwraps_envelope(spark, tmp_path):
    _write(tmp_path / "a.json", json.dumps({"data": {"id": "x1", "round": "3"}}))
    _write(tmp_path / "b.json", json.dumps({"id": "x2", "round": "4"}))
    df = read_documents(spark, str(tmp_path), "id string, round string")
    got = sorted((r["doc"]["id"], r["doc"]["round"]) for r in df.collect())
    assert got == [("x1", "3"), ("x2", "4")]


def test_read_lookup_blanks_are_null(spark, tmp_path):
    _write(tmp_path / "ontology.csv", 'action,mlr,urc\nTackle,Tackles,\n"Line Break", ,LB\n')
    df = read_lookup(spark, str(tmp_path / "ontology.csv"), "action string, mlr string, urc string")
    assert sorted(tuple(r) for r in df.collect()) == [("Line Break", None, "LB"), ("Tackle", "Tackles", None)]


def test_read_manifest_both_shapes(spark, tmp_path):
    _write(tmp_path / "list.yaml", "games:\n  - game_key: g1\n    season: 2024\n  - game_key: g2\n")
    _write(tmp_path / "map.yaml", "g3:\n  results: mlr/2024/g3/results.json\n")
    df = read_manifest(spark, str(tmp_path))
    got = sorted((r["game_key"], r["position"], dict(r["fields"])) for r in df.collect())
    assert got == [("g1", 0, {"season": "2024"}), ("g2", 1, {}), ("g3", 0, {"results": "mlr/2024/g3/results.json"})]


def test_declared_schemas_parse():
    for ddl in (schemas.MLR_RESULTS, schemas.MLR_REPORT, schemas.URC_MATCH, schemas.PULSE_MATCH):
        assert "string" in ddl


def test_landing_folder_gives_same_games_as_table(spark, tmp_path, sf_small):
    import os

    from tryline.plans.model import MatchModel
    from tryline.settings import DEFAULT
    from tryline.sources.documents import latest_feed_files
    from tryline.sources.tables import Catalog

    table = Catalog(spark, sf_small)
    current = latest_feed_files(table.feed_files).collect()
    for row in current:
        path = tmp_path / "landing" / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(row["body"], encoding="utf-8")

    class FolderCatalog(Catalog):
        def table(self, name):
            if name == "feed_files":
                return feed_files_from_folder(spark, os.path.join(str(tmp_path), "landing"))
            return super().table(name)

    providers = ("mlr", "urc", "sage", "pulse")
    want = MatchModel(table, providers, DEFAULT.mlr).games()
    got = MatchModel(FolderCatalog(spark, sf_small), providers, DEFAULT.mlr).games()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_a_document_is_one_complete_value(spark):
    bodies = {'{"a": 1}': True, '\n{"teams": "none"} ': True, '{"a": 1} more': False, '{"a": 1}{"a": 2}': False, '{"a": 1},{"a": 2}': False, '{"a": ': False, "": False, "[1]": False}
    df = spark.createDataFrame([(b,) for b in [*bodies, None]], "body string")
    assert dict(df.select("body", complete_json("body")).collect()) == {**bodies, None: False}
    lists = {"[1, 2]": True, "[1] 2": False, "[1][2]": False, "{}": False}
    df = spark.createDataFrame([(b,) for b in lists], "body string")
    assert dict(df.select("body", complete_json("body", True)).collect()) == lists
