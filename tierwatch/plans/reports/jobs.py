"""Jobs that produce and publish the reports, the dashboard datasets and the BI datasets.

Each job computes supplier scores unless `scores_dir` points to a directory containing `risk_scores`
from an earlier run. Stored scores are used as is, regardless of the weights that produced them.
"""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierwatch.model import HIGH_SCORE, SNAPSHOT_DATE
from tierwatch.plans.ingest.refresh import write_input_tables
from tierwatch.plans.inputs import (
    read_records,
    read_scored,
    read_scores,
    read_suppliers,
    write_scores,
)
from tierwatch.plans.offers import stage_scored_records
from tierwatch.plans.reports import analyst, bi, dashboard, publishing
from tierwatch.plans.scoring.jobs import score_suppliers
from tierwatch.plans.scoring.scores import score, select_score_columns
from tierwatch.sources.schemas import RECORDS, RISK_SCORES, SUPPLIERS
from tierwatch.sources.warehouse import open_warehouse

# Alternative weights that prioritize geopolitical risk over sole sourcing.
GEOPOLITICAL_WEIGHTS = {
    "avg_sole_source": 20,
    "avg_geo_risk": 40,
    "avg_lead_time": 10,
    "avg_on_time": 10,
    "avg_quality_reject": 10,
    "avg_audit_days": 5,
    "total_disruptions": 5,
}

LONG_LEAD_TIME_EXPOSURE = """
    WITH slow AS (
        SELECT supplier_id, count(*) AS records, sum(annual_spend_usd) AS spend
        FROM supply_chain_records
        WHERE lead_time_days >= :min_days
        GROUP BY supplier_id
    )
    SELECT supplier_master.region, risk_tier, sum(records) AS record_count,
           count(*) AS supplier_count, CAST(sum(spend) AS DOUBLE) AS total_spend_usd
    FROM slow
    JOIN supplier_master USING (supplier_id)
    JOIN risk_scores USING (supplier_id)
    GROUP BY supplier_master.region, risk_tier
"""


def run_risk_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Run the full batch pipeline: write the inputs, score all suppliers and publish the datasets.

    Writes both inputs, `risk_scores`, the scorecard, the four dashboard datasets and the four BI
    datasets, all from one set of scores. Every step overwrites its tables, so an interrupted run
    is safe to retry. Returns the published score summary.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    input_tables = write_input_tables(
        warehouse, read_suppliers(spark, data_dir), read_records(spark, data_dir)
    )
    records = input_tables[RECORDS.name]
    scored = score(input_tables[SUPPLIERS.name], records, run_date)
    extra_datasets = {
        RISK_SCORES.name: select_score_columns(scored),
        **publishing.build_dashboard_datasets(scored),
    }
    published = publishing.publish_with_bi_datasets(
        warehouse, records, scored, extra_datasets
    )
    return bi.risk_scores_summary(published[publishing.SCORE_SUMMARY])


def export_bi_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
    file_format: str = "parquet",
    scores_dir: str | None = None,
) -> DataFrame:
    """Publish the four BI datasets and return control totals computed from the written files.

    `file_format` is parquet, orc, json or csv.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir).section(
        file_format=file_format
    )
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir, run_date, scores_dir)
    published = publishing.publish_with_bi_datasets(warehouse, records, scored, {})
    return publishing.control_totals(published, "dataset")


def publish_report_library(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the scores and the six analyst reports built from them, and return control totals."""
    warehouse = open_warehouse(spark, output_dir, data_dir)
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir, run_date)
    measures = scored.drop(*RISK_SCORES.columns[1:])
    scores_with_measures = write_scores(warehouse, scored).join(measures, "supplier_id")
    reports = publishing.build_analyst_reports(
        stage_scored_records(records, scores_with_measures), scores_with_measures
    )
    return publishing.control_totals(warehouse.replace_all(reports), "report")


def publish_from_stored_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Publish the six reports and four BI datasets from stored scores, without rescoring.

    Returns control totals computed from the written files. Scores in `scores_dir` are not modified.
    If it is omitted, scores using `GEOPOLITICAL_WEIGHTS` are first written to the output directory.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    if scores_dir is None:
        scores_dir = warehouse.root
        score_suppliers(spark, data_dir, scores_dir, weights=GEOPOLITICAL_WEIGHTS)
    scored = read_scored(spark, data_dir, scores_dir=scores_dir)
    records = stage_scored_records(read_records(spark, data_dir), scored)
    reports = publishing.build_analyst_reports(records, scored)
    published = publishing.publish_with_bi_datasets(warehouse, records, scored, reports)
    return publishing.control_totals(published, "dataset")


def sql_over_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: dict[str, Any] | None = None,
    run_date: date = SNAPSHOT_DATE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Run any SQL query over `supplier_master`, `supply_chain_records` and `risk_scores`.

    `parameters` fills the statement's `:name` markers. The three tables stay registered as
    temporary views. Without a statement, shows the spend by region and tier with a lead time of at
    least `min_days`, 90 unless given.
    """
    if statement is None:
        statement = LONG_LEAD_TIME_EXPOSURE
        parameters = {"min_days": 90, **(parameters or {})}
    read_suppliers(spark, data_dir).createOrReplaceTempView(SUPPLIERS.name)
    read_records(spark, data_dir).createOrReplaceTempView(RECORDS.name)
    scores = read_scores(spark, data_dir, run_date, scores_dir)
    select_score_columns(scores).createOrReplaceTempView(RISK_SCORES.name)
    return spark.sql(statement, parameters)


def supplier_dashboard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Build the main report with operating measures, score and tier per supplier."""
    scored = read_scored(spark, data_dir, run_date, scores_dir)
    return analyst.supplier_dashboard(scored)


def country_dependency(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Report country concentration: supplier and material counts, spend share, risk and alerts."""
    scored = read_scored(spark, data_dir, scores_dir=scores_dir)
    return analyst.country_dependency(read_records(spark, data_dir), scored)


def sole_source_materials(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Flag every material as single-sourced, partly sole-sourced or multi-sourced."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    return analyst.sole_source_materials(read_records(spark, data_dir), scores)


def high_risk_watchlist(
    spark: SparkSession,
    data_dir: str,
    min_score: float = HIGH_SCORE,
    scores_dir: str | None = None,
) -> DataFrame:
    """List the high-risk suppliers, with spend and performance split by compliance status."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    return analyst.high_risk_watchlist(read_records(spark, data_dir), scores, min_score)


def compliance_gaps(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Report spend by certification and audit age, flagging uncertified or overdue rows."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    return analyst.compliance_gaps(read_records(spark, data_dir), scores)


def spend_risk_concentration(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Report each supplier's spend share, risk-weighted spend and spend/risk quadrant."""
    scored = read_scored(spark, data_dir, scores_dir=scores_dir)
    return analyst.spend_risk_concentration(read_records(spark, data_dir), scored)


def supplier_scorecard(
    spark: SparkSession,
    data_dir: str,
    captions: bool = False,
    scores_dir: str | None = None,
) -> DataFrame:
    """Rank all suppliers by risk. `captions` renames the columns to their display names."""
    scored = read_scored(spark, data_dir, scores_dir=scores_dir)
    return dashboard.supplier_scorecard(scored, captions)


def supplier_score_series(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Build the bar chart dataset: each supplier's score and tier, lowest score first."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    return dashboard.supplier_score_series(scores)


def country_risk_summary(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Build the country chart dataset: mean score, score bucket, traffic light and risk band."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    return dashboard.country_risk_summary(scores)


def tier_distribution(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Build the pie chart dataset: the count and percentage of suppliers in each tier."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    return dashboard.tier_distribution(scores)


def spend_vs_risk(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Build the scatter plot dataset: spend in millions against score."""
    scored = read_scored(spark, data_dir, scores_dir=scores_dir)
    return dashboard.spend_vs_risk(scored)


def average_risk_kpi(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Compute the headline KPI: the mean risk score across all suppliers."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    return dashboard.average_risk(scores)


def supply_chain_detail(
    spark: SparkSession,
    data_dir: str,
    with_id: bool = False,
    scores_dir: str | None = None,
) -> DataFrame:
    """Build the BI detail dataset: supply records with supplier details, score and tier."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    return bi.supply_chain_detail(read_records(spark, data_dir), scores, with_id)


def risk_scores_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Build the BI score dataset: each supplier's score and tier, highest score first."""
    scores = read_scores(spark, data_dir, run_date, scores_dir)
    return bi.risk_scores_summary(scores)


def country_risk_rollup(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Build the BI map dataset: mean score, supplier count and spend per country and region."""
    scored = read_scored(spark, data_dir, scores_dir=scores_dir)
    return bi.country_risk_rollup(scored)


def material_risk_view(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Build the BI material dataset: mean score, distinct supplier name count and spend."""
    scores = read_scores(spark, data_dir, scores_dir=scores_dir)
    records = read_records(spark, data_dir)
    return bi.material_risk_view(bi.supply_chain_detail(records, scores), records)
