"""Build and publish groups of datasets, and compute control totals to verify the output."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.plans.reports import analyst, bi, dashboard
from tierwatch.sources.warehouse import Warehouse

SCORE_SUMMARY = "Risk_Scores_Summary"
_DETAIL = "Full_Supply_Chain_Data"

# Candidate names for the spend and score columns, which vary across the published datasets.
_SPEND_COLUMNS = (
    "annual_spend_usd",
    "at_risk_spend_usd",
    "total_annual_spend",
    "total_annual_spend_usd",
    "total_spend",
    "total_spend_usd",
)
_SCORE_COLUMNS = ("composite_score", "avg_risk_score")


def publish_with_bi_datasets(
    warehouse: Warehouse,
    records: DataFrame,
    scored: DataFrame,
    extra_datasets: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Overwrite the BI datasets, using the names dashboards expect, along with `extra_datasets`.

    The material view reads the written detail dataset, so records are joined to scores only once.
    """
    detail = bi.supply_chain_detail(records, scored)

    def build_material_view() -> DataFrame:
        return bi.material_risk_view(warehouse.replace(_DETAIL, detail))

    published = warehouse.replace_all(
        {
            "Material_Risk_View": build_material_view,
            SCORE_SUMMARY: bi.risk_scores_summary(scored),
            "Country_Risk_Rollup": bi.country_risk_rollup(scored),
            **extra_datasets,
        }
    )
    return {_DETAIL: warehouse.read(_DETAIL, detail.schema), **published}


def build_dashboard_datasets(scored: DataFrame) -> dict[str, DataFrame]:
    """Build the scorecard and the four chart datasets, keyed by table name."""
    return {
        "supplier_scorecard": dashboard.supplier_scorecard(scored),
        "supplier_score_series": dashboard.supplier_score_series(scored),
        "country_risk_summary": dashboard.country_risk_summary(scored),
        "tier_distribution": dashboard.tier_distribution(scored),
        "spend_vs_risk": dashboard.spend_vs_risk(scored),
    }


def build_analyst_reports(
    records: DataFrame, scored: DataFrame
) -> dict[str, DataFrame]:
    """Build the six analyst reports, keyed by table name."""
    return {
        "supplier_dashboard": analyst.supplier_dashboard(scored),
        "country_dependency": analyst.country_dependency(records, scored),
        "sole_source_materials": analyst.sole_source_materials(records, scored),
        "high_risk_watchlist": analyst.high_risk_watchlist(records, scored),
        "compliance_gaps": analyst.compliance_gaps(records, scored),
        "spend_risk_concentration": analyst.spend_risk_concentration(records, scored),
    }


def control_totals(datasets: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per dataset with its row count and the sums of its spend and score columns."""
    totals = [
        df.agg(
            F.lit(name).alias(name_col),
            F.count("*").alias("row_count"),
            _total(df, _SPEND_COLUMNS, "decimal(38,2)").alias("spend_total"),
            _total(df, _SCORE_COLUMNS, "double").alias("score_total"),
        )
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.union, totals)


def _total(df: DataFrame, candidate_cols: tuple[str, ...], sum_type: str) -> Column:
    value = next(
        (F.col(name) for name in candidate_cols if name in df.columns), F.lit(None)
    )
    return F.sum(value.cast(sum_type)).cast("double")
