"""Business rules used by the reports, configurable per run."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from typing import Any

from tallyhouse.functions.codes import (
    BRANDS_EXCLUDED_FROM_COHORTS,
    BRANDS_EXCLUDED_FROM_TOTALS,
    LAUNCH_HIT_GMV,
    QUALITY_REASON,
    SIZE_BANDS,
)


@dataclass(frozen=True)
class Policy:
    """Exclusions, thresholds and the start date applied to reports.

    Attributes:
        brands_outside_totals: brands excluded from sales totals.
        brands_outside_cohorts: brands excluded when identifying first purchases.
        quality_reason: the ticket reason code for defective goods.
        size_bands: maps each scorecard column to the minimum quarterly GMV of its band.
        launch_hit_gmv: the quarterly GMV above which a launch counts as a hit.
        first_day: overrides the start date of reports that have one; by default each uses its own.
    """

    brands_outside_totals: Collection[int] = BRANDS_EXCLUDED_FROM_TOTALS
    brands_outside_cohorts: Collection[int] = BRANDS_EXCLUDED_FROM_COHORTS
    quality_reason: int = QUALITY_REASON
    size_bands: Mapping[str, int] = field(default_factory=SIZE_BANDS.copy)
    launch_hit_gmv: int = LAUNCH_HIT_GMV
    first_day: date | None = None

    @classmethod
    def of(cls, config: Mapping[str, Any]) -> "Policy":
        """Create a policy from a config mapping. Raise ``ValueError`` for unknown keys."""
        if unknown_keys := sorted(set(config) - {f.name for f in fields(cls)}):
            raise ValueError(f"a policy has no {', '.join(unknown_keys)}")
        return cls(**config)

    def start(self, default: date) -> date:
        """Return the configured report start date, or ``default`` if none is set."""
        return self.first_day or default
