"""tryline: rugby match data on Spark.

Normalises several providers' nested match feeds into one keyed relational
model, keeps that model with deterministic ids and upserts, and derives
player ratings, fixture cards, expected points, in-game win probability and
data-quality profiles. Every job is a DataFrame plan; the live paths run on
Structured Streaming.
"""

__version__ = "0.1.0"
