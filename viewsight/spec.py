"""Configuration of the usage pipeline and of the RFM model.

Two frozen specs hold every business constant so that a job can be re-aimed
(another category map, another plausibility bound, other score bands) without
touching the transformations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Content categories in the order used for Taste labels and the monthly
# profile columns (alphabetical).
CATEGORIES: tuple[str, ...] = ("Child", "Movie", "Relax", "Sport", "TV")

# Column order of the stored daily usage table.
DAILY_CATEGORY_ORDER: tuple[str, ...] = ("Relax", "Movie", "Child", "Sport", "TV")

# App name -> content category. Matching is exact and case-sensitive.
APP_CATEGORIES: dict[str, str] = {
    "CHANNEL": "TV",
    "KPLUS": "TV",
    "VOD": "Movie",
    "FIMS": "Movie",
    "BHD": "Movie",
    "RELAX": "Relax",
    "CHILD": "Child",
    "SPORT": "Sport",
}

# Label given to app names outside the map; such rows never reach a total.
UNMAPPED_LABEL = "Error"

# Substrings that mark a text field as missing (case-sensitive).
MISSING_MARKERS: tuple[str, ...] = ("None", "NULL")

SECONDS_PER_DAY = 86_400


def duration_column(category: str) -> str:
    """Name of the wide column holding a category's seconds."""
    return f"{category}_Duration"


@dataclass(frozen=True)
class UsageSpec:
    """How raw viewing records become daily category totals."""

    categories: tuple[str, ...] = CATEGORIES
    daily_order: tuple[str, ...] = DAILY_CATEGORY_ORDER
    app_categories: dict[str, str] = field(default_factory=lambda: dict(APP_CATEGORIES))
    unmapped_label: str = UNMAPPED_LABEL
    missing_markers: tuple[str, ...] = MISSING_MARKERS
    min_daily_seconds: int = 0
    max_daily_seconds: int = SECONDS_PER_DAY

    def duration_columns(self) -> list[str]:
        """Profile order: Child, Movie, Relax, Sport, TV."""
        return [duration_column(c) for c in self.categories]

    def daily_columns(self) -> list[str]:
        """Stored daily order: Relax, Movie, Child, Sport, TV."""
        return [duration_column(c) for c in self.daily_order]

    def apps_of(self, category: str) -> list[str]:
        return sorted(a for a, c in self.app_categories.items() if c == category)


@dataclass(frozen=True)
class Band:
    """A closed range [low, high] scored `score`; None means open-ended."""

    score: int
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class RfmSpec:
    """Score bands of the recency / frequency / monetary model.

    Recency and frequency bands are in days. Monetary bands are shares of the
    period's length in seconds (N days x 86,400), so the thresholds follow the
    month. Segment thresholds apply to the integer sum R + F + M.
    """

    recency_bands: tuple[Band, ...] = (Band(3, 0, 5), Band(2, 6, 14), Band(1, 15, None))
    frequency_bands: tuple[Band, ...] = (Band(3, 15, None), Band(2, 6, 14), Band(1, None, 5))
    monetary_shares: tuple[tuple[int, float], ...] = ((3, 0.6), (2, 0.3))
    monetary_default: int = 1
    # (segment, minimum score sum), first match wins; the last is the fallback.
    segments: tuple[tuple[str, int], ...] = (("High", 6), ("Mid", 5), ("Low", 0))
    segment_order: tuple[str, ...] = ("Low", "Mid", "High")


DEFAULT_USAGE = UsageSpec()
DEFAULT_RFM = RfmSpec()
