"""Column expressions used across the jobs. All are built from native Spark
functions so they stay inside whole-stage code generation."""

from tryline.functions.ids import stable_id
from tryline.functions.text import (
    action_label,
    clean_quoted,
    file_stem,
    parse_numbers,
    to_double,
)
from tryline.functions.scoring import normal_cdf, outcome, tier_points

__all__ = [
    "stable_id",
    "action_label",
    "clean_quoted",
    "file_stem",
    "parse_numbers",
    "to_double",
    "normal_cdf",
    "outcome",
    "tier_points",
]
