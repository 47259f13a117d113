"""Deployment settings the landed data does not carry."""

from __future__ import annotations

from dataclasses import dataclass, field

from tryline.plans.feeds import MlrSettings


@dataclass(frozen=True)
class Settings:
    """mlr competition metadata, the rating look-back and report parameters."""

    mlr: MlrSettings = field(
        default_factory=lambda: MlrSettings(
            competition_id="6814af20-4d0d-4bcc-8eb5-ce65552dd598",
            sport_id="aa55dc38-5142-4d4a-930b-5fe07e0eb6f3",
            sport_name="rugby union",
            organization_id=None,
            organization_name=None,
        )
    )
    as_of: str = "2025-12-31 23:59:59"
    look_back_days: int = 30
    form_games: int = 5
    squad_year: int = 2024
    squad_size: int = 23
    squad_min_games: int = 30
    histogram_bins: int = 20
    prior: float = 0.4
    image_base_url: str = "https://assets.example.test"
    #: Folder in which jobs keep their tables and streams their progress from
    #: run to run; without one each run starts from nothing in a new folder.
    store: str | None = None


DEFAULT = Settings()
