"""Business classifications. The first matching rule applies, and null conditions never match."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwatch import model

# Dashboards filter on these exact labels. Each tuple is ordered from most to least severe.
RISK_TIERS = ("🔴 CRITICAL", "🟠 HIGH", "🟡 MEDIUM", "🟢 LOW")
DEPENDENCY_ALERTS = (
    "CRITICAL DEPENDENCY",
    "HIGH DEPENDENCY",
    "MODERATE DEPENDENCY",
    "LOW DEPENDENCY",
)
TRAFFIC_LIGHTS = ("RED", "YELLOW", "GREEN")
SOURCING_FLAGS = (
    "🔴 SINGLE SOURCE — CRITICAL",
    "🟠 PARTIAL SOLE SOURCE",
    "🟢 MULTI-SOURCED",
)
COMPLIANCE_FLAGS = (
    "🔴 NON-COMPLIANT — IMMEDIATE REVIEW",
    "🟠 AUDIT OVERDUE (>1 year)",
    "🟡 AUDIT DUE SOON (>6 months)",
    "🟢 COMPLIANT",
)
STRATEGIC_FLAGS = (
    "⚠️  HIGH-SPEND HIGH-RISK — STRATEGIC PRIORITY",
    "🟠 HIGH RISK — MODERATE SPEND",
    "💰 HIGH SPEND — MONITOR RISK",
    "✅ ACCEPTABLE",
)

CRITICAL, HIGH, MEDIUM, LOW = RISK_TIERS
NON_COMPLIANT, AUDIT_OVERDUE, AUDIT_DUE_SOON, COMPLIANT = COMPLIANCE_FLAGS

_SCORE_THRESHOLDS = (model.CRITICAL_SCORE, model.HIGH_SCORE, model.MEDIUM_SCORE)


def _classify(labels: Sequence[str | int], conditions: Sequence[Column]) -> Column:
    """Return the label of the first true condition, using the last label as the default."""
    case_expr = F.when(conditions[0], labels[0])
    for condition, label in zip(conditions[1:], labels[1:-1], strict=True):
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(labels[-1])


def risk_tier(score: Column) -> Column:
    """Map a score to its risk tier. Null scores default to LOW."""
    return _classify(
        RISK_TIERS, [score >= threshold for threshold in _SCORE_THRESHOLDS]
    )


def tier_level(score: Column) -> Column:
    """Map a score to an ordinal risk tier, from 0 (LOW) to 3 (CRITICAL)."""
    return _classify(
        (3, 2, 1, 0), [score >= threshold for threshold in _SCORE_THRESHOLDS]
    )


def dependency_alert(mean_score: Column) -> Column:
    """Map a country's mean risk score to a dependency alert level."""
    return _classify(
        DEPENDENCY_ALERTS, [mean_score >= threshold for threshold in _SCORE_THRESHOLDS]
    )


def traffic_light(mean_score: Column) -> Column:
    """Map a mean score to a traffic-light status. MEDIUM and LOW both map to GREEN."""
    return _classify(
        TRAFFIC_LIGHTS, [mean_score >= threshold for threshold in _SCORE_THRESHOLDS[:2]]
    )


def sourcing_risk_flag(supplier_count: Column, sole_source_count: Column) -> Column:
    """Classify a material as single-source, partially sole-source or multi-sourced."""
    return _classify(SOURCING_FLAGS, [supplier_count == 1, sole_source_count > 0])


def compliance_flag(certification: Column, audit_age_days: Column) -> Column:
    """Classify by certification first, then audit age. Only the string 'None' means uncertified."""
    conditions = [
        certification == "None",
        audit_age_days > model.AUDIT_OVERDUE_DAYS,
        audit_age_days > model.AUDIT_DUE_SOON_DAYS,
    ]
    return _classify(COMPLIANCE_FLAGS, conditions)


def strategic_flag(score: Column, spend: Column) -> Column:
    """Assign a supplier to a quadrant of the risk/spend matrix."""
    is_high_risk = score >= model.HIGH_SCORE
    is_high_spend = spend > model.HIGH_SPEND_USD
    return _classify(
        STRATEGIC_FLAGS, [is_high_risk & is_high_spend, is_high_risk, is_high_spend]
    )
