"""Risk model definition: scoring factors, weights and business thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from math import isclose


@dataclass(frozen=True)
class Factor:
    """A risk score input: a record-level measure, averaged or summed per supplier."""

    name: str
    measure: str
    contribution: str
    weight: float
    higher_is_better: bool = False
    summed: bool = False


# The seven factors and their percentage weights, in summation order.
FACTORS = (
    Factor("avg_sole_source", "sole_source", "score_sole_source", 30),
    Factor("avg_geo_risk", "geopolitical_risk_score", "score_geo", 20),
    Factor("avg_lead_time", "lead_time_days", "score_lead_time", 15),
    Factor(
        "avg_on_time",
        "on_time_delivery_pct",
        "score_delivery",
        15,
        higher_is_better=True,
    ),
    Factor("avg_quality_reject", "quality_reject_pct", "score_quality", 10),
    Factor("avg_audit_days", "last_audit_days_ago", "score_audit", 5),
    Factor(
        "total_disruptions", "disruption_incidents", "score_disruptions", 5, summed=True
    ),
)

# Minimum score for each tier above LOW.
CRITICAL_SCORE = 60
HIGH_SCORE = 40
MEDIUM_SCORE = 25

# Audit age and annual spend thresholds that raise a flag when exceeded.
AUDIT_OVERDUE_DAYS = 365
AUDIT_DUE_SOON_DAYS = 180
HIGH_SPEND_USD = 5_000_000

# Default run date. Jobs never read the system clock, so reruns are deterministic.
SNAPSHOT_DATE = date(2026, 1, 1)


def override_weights(weights: Mapping[str, float]) -> tuple[Factor, ...]:
    """Return the default factors with weights overridden by name. The final weights must sum to 100."""
    unknown = set(weights) - {factor.name for factor in FACTORS}
    if unknown:
        raise ValueError(f"unknown factors: {', '.join(sorted(unknown))}")
    factors = tuple(replace(f, weight=weights.get(f.name, f.weight)) for f in FACTORS)
    if any(f.weight < 0 for f in factors) or not isclose(
        sum(f.weight for f in factors), 100
    ):
        raise ValueError("factor weights must not be negative and must add up to 100")
    return factors
