"""Column functions checked against independent Python computations."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import functions as F

from tryline.functions.ids import stable_id
from tryline.functions.scoring import normal_cdf, outcome, tier_points
from tryline.functions.text import action_label, parse_numbers, parse_start, to_double


def test_stable_id_matches_uuid5(spark):
    values = ["abc", "7", "Ünïcødé ñame", "x" * 500, "", "a b", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", stable_id("v", F.lit("mlr")).alias("id")).collect())
    for v in values:
        if v is None:
            assert got[v] is None
        else:
            assert got[v] == str(uuid.uuid5(uuid.NAMESPACE_DNS, v + "mlr"))


def test_stable_id_takes_one_digest(spark):
    ids = spark.range(1).select(stable_id(F.expr("nullif(id, 0)"), "mlr"))
    code = spark._jvm.PythonSQLUtils.explainString(ids._jdf.queryExecution(), "codegen")
    assert code.count("sha1Hex") == 1


def test_normal_cdf_matches_erf(spark):
    xs = [-8.0, -3.1, -1.0, -0.2, 0.0, 0.3, 1.7, 4.0, 9.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for x, p in df.select("x", normal_cdf("x").alias("p")).collect():
        assert abs(p - 0.5 * (1 + math.erf(x / math.sqrt(2)))) < 1e-7


def test_outcome_letters(spark):
    df = spark.createDataFrame([(3, 1), (1, 3), (2, 2), (None, 1)], "a int, b int")
    got = [r[0] for r in df.select(outcome("a", "b")).collect()]
    assert got == ["W", "L", "D", "D"]


def _points(n, impact, cuts, pts):
    """Brute-force tier points: walk the cut-offs in the impact's order."""
    if impact not in ("Positive", "Negative"):
        return None
    order = [4, 3, 2, 1, 0] if impact == "Positive" else [0, 1, 2, 3, 4]
    for i in order:
        if cuts[i] is not None and n >= cuts[i]:
            return pts[i]
    return pts[0] if impact == "Positive" else pts[4]


def test_tier_points_brute_force(spark):
    cols = ["pr_0_10", "pr_10_25", "pr_25_50", "pr_50_90", "pr_90_100"]
    pts = [1.0, 2.0, 3.0, 4.0, 5.0]
    cases = []
    for impact in ["Positive", "Negative", "Neutral"]:
        for cuts in [(0.0, 1.0, 2.0, 4.0, 8.0), (None, 1.0, None, 4.0, None), (None,) * 5, (8.0, 4.0, 2.0, 1.0, 0.0)]:
            for n in [0.0, 0.5, 1.0, 3.0, 4.0, 9.0]:
                cases.append((n, impact, *cuts, *pts))
    schema = "n double, impact string, " + ", ".join(f"{c} double" for c in cols) + ", " + ", ".join(
        f"pr_{i} double" for i in range(1, 6)
    )
    df = spark.createDataFrame(cases, schema)
    for row in df.select("*", tier_points("n", "impact").alias("p")).collect():
        cuts = [row[c] for c in cols]
        assert row["p"] == _points(row["n"], row["impact"], cuts, pts)


def test_action_label(spark):
    rows = [
        ("Tackler Entry", {"entryType": "Dominant"}),
        ("Tackler Entry", None),
        ("Tackler Entry", {}),
        ("Line Break", {"zone": "2"}),
    ]
    df = spark.createDataFrame(rows, "name string, options map<string,string>")
    got = [r[0] for r in df.select(action_label("name", "options")).collect()]
    assert got == ["TacklerEntryDominant", "TacklerEntry", "TacklerEntry", "LineBreak"]


def test_parse_numbers_keeps_exponents(spark):
    df = spark.createDataFrame([("[ 1.5  -2e-3\n 8.2e-06 ]\r",), ("0.25\r",)], "t string")
    got = [r[0] for r in df.select(parse_numbers("t")).collect()]
    assert got == [[1.5, -0.002, 8.2e-06], [0.25]]


def test_only_numbers_and_full_start_times_parse(spark):
    values = ["10", " -2.5e1 ", "3.", "10d", "0x1p3", "NaN", "Infinity", "-", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(to_double("v")).collect()] == [10.0, -25.0, 3.0, None, None, None, None, None, None, None]
    starts = ["2024-05-01 18:30:00", "2024", "2024-05-01", "2024-13-01 00:00:00", None]
    df = spark.createDataFrame([(v,) for v in starts], "v string")
    assert [str(r[0]) for r in df.select(parse_start("v")).collect()] == ["2024-05-01 18:30:00", "None", "None", "None", "None"]
