"""Team ratings in points, from all results at once.

Within a group of results, the ratings ``r`` of the teams and one home
advantage ``h`` minimise the sum of ``(margin - h - r_home + r_away)^2`` over
the games plus the sum of ``r^2`` over the teams. The equations have one row
per team and an entry per pair of teams that met. They are solved by conjugate
gradients: each step is a join of the pairs with the teams' current values, so
no task or driver holds a whole league. All groups are solved side by side.
Each step moves all pairs, so these hold a number for each team of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.session import stage

#: Largest remaining error of a group's ratings taken together: the smallest
#: eigenvalue of the equations is 1, so what is left of the right-hand side
#: bounds the error of the solution.
TOLERANCE = 1e-5
MAX_STEPS = 500

#: The ratings are ``u - h * v``; both solve the same equations, ``u`` for the
#: margins and ``v`` for the surplus of home games.
SYSTEMS = ("u", "v")


def _stepped(state: DataFrame, scalars: DataFrame, pairs: DataFrame) -> DataFrame:
    """One step of conjugate gradients for all groups and both systems."""
    state = state.join(scalars, "group")
    new = []
    for s in SYSTEMS:
        p = F.col(f"z_{s}") + F.col(f"beta_{s}") * F.col(f"p_{s}")
        q = F.col(f"w_{s}") + F.col(f"beta_{s}") * F.col(f"q_{s}")
        new += [(F.col(f"x_{s}") + F.col(f"alpha_{s}") * p).alias(f"x_{s}"), (F.col(f"r_{s}") - F.col(f"alpha_{s}") * q).alias(f"r_{s}"), p.alias(f"p_{s}"), q.alias(f"q_{s}")]
    return _applied(state.select("group", "team", "met", "surplus", *new), pairs)


def _applied(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``z``, the residual over the diagonal, and ``w``, the equations
    applied to it."""
    state = state.withColumns({f"z_{s}": F.col(f"r_{s}") / (F.col("met") + 1) for s in SYSTEMS})
    others = state.select(F.col("team").alias("other"), *(F.col(f"z_{s}").alias(f"o_{s}") for s in SYSTEMS))
    # Merged, as a broadcast would pass all ratings through the driver in every step.
    sums = pairs.join(others.hint("merge"), "other").groupBy("team").agg(*(F.sum(F.col("times") * F.col(f"o_{s}")).alias(f"o_{s}") for s in SYSTEMS))
    joined = state.join(sums.hint("merge"), "team", "left")
    w = {f"w_{s}": (F.col("met") + 1) * F.col(f"z_{s}") - F.coalesce(f"o_{s}", F.lit(0.0)) for s in SYSTEMS}
    return joined.withColumns(w).drop(*(f"o_{s}" for s in SYSTEMS))


def team_ratings(results: DataFrame) -> DataFrame:
    """Ratings of the teams of each group of results.

    ``results`` has ``group``, ``home``, ``away`` and ``margin`` (home minus
    away points). Returns ``group``, ``team``, ``rating`` (average 0),
    ``advantage`` (of playing at home) and ``games``. Rows with a null are
    ignored.
    """
    results = stage(results.select("group", "home", "away", F.col("margin").cast("double").alias("margin")).dropna(), "results")
    sides = results.select("group", F.col("home").alias("team"), F.col("away").alias("other"), "margin", F.lit(1.0).alias("side")).union(
        results.select("group", "away", "home", -F.col("margin"), F.lit(-1.0))
    )
    met = F.count_if(F.col("team") != F.col("other"))
    teams = sides.groupBy("group", "team").agg(
        met.alias("met"), F.count_if((F.col("side") > 0) | (F.col("team") != F.col("other"))).alias("games"),
        F.sum("side").alias("surplus"), F.sum("margin").alias("r_u"), F.sum("side").alias("r_v"),
    )
    teams = stage(teams.withColumn("number", F.monotonically_increasing_id()), "teams")
    met_often = sides.filter("team != other").groupBy("group", "team", "other").agg(F.count("*").alias("times"))
    numbers = teams.select("group", "team", "number")
    others = numbers.toDF("group", "other", "other_number")
    pairs = met_often.join(numbers, ["group", "team"]).join(others, ["group", "other"])
    pairs = stage(pairs.select(F.col("number").alias("team"), F.col("other_number").alias("other"), "times"), "pairs")
    start = teams.drop("team", "games").withColumnRenamed("number", "team")
    state = stage(_applied(start.withColumns({f"{c}_{s}": F.lit(0.0) for c in "xpq" for s in SYSTEMS}), pairs), "ratings")

    before: dict = {}
    for _ in range(MAX_STEPS):
        products = [F.sum(F.col(f"{left}_{s}") * F.col(f"{right}_{s}")).alias(f"{left}{right}_{s}") for s in SYSTEMS for left, right in ("rr", "rz", "wz")]
        rows, steps = state.groupBy("group").agg(*products).collect(), []  # a few numbers for each group
        if all(r[f"rr_{s}"] <= TOLERANCE**2 for r in rows for s in SYSTEMS):
            break
        for r in rows:
            step = [r["group"]]
            for s in SYSTEMS:
                gamma, delta = r[f"rz_{s}"], r[f"wz_{s}"]
                old_gamma, old_alpha = before.get((r["group"], s), (0.0, 0.0))
                beta = gamma / old_gamma if old_gamma else 0.0
                curve = delta - (beta * gamma / old_alpha if old_alpha else 0.0)
                done = r[f"rr_{s}"] <= (TOLERANCE / 100) ** 2 or curve <= 0
                alpha = 0.0 if done else gamma / curve
                before[r["group"], s] = (0.0, 0.0) if done else (gamma, alpha)
                step += [alpha, 0.0 if done else beta]
            steps.append(tuple(step))
        names = ", ".join(f"alpha_{s} double, beta_{s} double" for s in SYSTEMS)
        kind = results.schema["group"].dataType.simpleString()
        state = stage(_stepped(state, results.sparkSession.createDataFrame(steps, f"`group` {kind}, {names}"), pairs), "ratings")
    else:
        raise RuntimeError(f"team ratings did not settle in {MAX_STEPS} steps")

    totals = results.groupBy("group").agg(F.sum("margin").alias("margins"), F.count("*").alias("played"))
    moved = state.groupBy("group").agg(*(F.sum(F.col("surplus") * F.col(f"x_{s}")).alias(f"moved_{s}") for s in SYSTEMS))
    advantage = (F.col("margins") - F.col("moved_u")) / (F.col("played") - F.col("moved_v"))
    home = totals.join(moved, "group").select("group", advantage.alias("advantage"))
    state = state.select(F.col("team").alias("number"), "x_u", "x_v").join(teams, "number")
    return state.join(home, "group").select("group", "team", (F.col("x_u") - F.col("advantage") * F.col("x_v")).alias("rating"), "advantage", "games")


def counted_results(games: DataFrame, finished: DataFrame) -> DataFrame:
    """Home, away and margin of the finished games, with provider and kickoff.
    ``games`` has ``data_source``; ``finished`` lists the ``game_id`` that count."""
    return games.join(finished.select("game_id"), "game_id", "left_semi").select(
        "data_source", "kickoff_time", F.col("team_id").alias("home"), F.col("opposition_team_id").alias("away"),
        (F.col("team_score") - F.col("opposition_score")).alias("margin"),
    )


def team_strength(results: DataFrame) -> DataFrame:
    """Every provider's teams on a scale with average 100."""
    rated = team_ratings(results.withColumnRenamed("data_source", "group"))
    return rated.select(
        F.col("team").alias("team_id"), F.col("group").alias("data_source"), (100 + F.col("rating")).alias("rating"),
        (100 + F.col("rating") + F.col("advantage")).alias("home_rating"), F.col("games").cast("long").alias("games"),
    )


def forecast_games(games: DataFrame, results: DataFrame) -> DataFrame:
    """Ratings of both teams of each game from the results known before its
    calendar month, all months solved side by side. Games without a kickoff
    time are left out."""
    month = F.date_format("kickoff_time", "yyyy-MM")
    games = games.filter("kickoff_time IS NOT NULL").withColumn("group", F.concat_ws(" ", month, "data_source"))
    months = games.select("group", "data_source", month.alias("month")).distinct()
    dated = results.filter("kickoff_time IS NOT NULL").withColumn("played_in", month)
    known = months.join(dated, "data_source").filter("played_in < month")
    counts = known.groupBy("group").agg(F.count("*").alias("known_games"))
    rated = stage(team_ratings(known), "known-ratings")
    home = rated.select("group", F.col("team").alias("team_id"), F.col("rating").alias("home_r"))
    away = rated.select("group", F.col("team").alias("opposition_team_id"), F.col("rating").alias("away_r"))
    advantage = rated.groupBy("group").agg(F.any_value("advantage").alias("advantage"))
    joined = games.join(counts, "group", "left").join(advantage, "group", "left").join(home, ["group", "team_id"], "left").join(away, ["group", "opposition_team_id"], "left")
    return joined.select(
        "game_id",
        F.when(F.col("known_games") > 0, 100 + F.coalesce("home_r", F.lit(0.0)) + F.col("advantage")).alias("home_rating"),
        F.when(F.col("known_games") > 0, 100 + F.coalesce("away_r", F.lit(0.0))).alias("away_rating"),
        F.coalesce("known_games", F.lit(0)).cast("long").alias("known_games"),
        (F.col("team_score") - F.col("opposition_score")).cast("long").alias("margin"),
    )
