"""Jobs that compute statistics and fit models on suppliers, records and order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.functions.dates import month_start
from tierwatch.model import SNAPSHOT_DATE
from tierwatch.plans.inputs import read_records, read_scored, read_suppliers
from tierwatch.plans.learning import diagnostics, forecast, lateness, profiles
from tierwatch.plans.learning.lateness import LatenessModel
from tierwatch.plans.operations.deliveries import monthly_delivery_trend
from tierwatch.plans.scoring.factors import compute_supplier_factors
from tierwatch.plans.scoring.scores import score
from tierwatch.sources.schemas import INCIDENTS, PURCHASE_LINES
from tierwatch.sources.tables import read_table
from tierwatch.sources.warehouse import Warehouse, open_warehouse

LATENESS_MODEL = "late_delivery_model"


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the seven risk factors to detect double counting in the score."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return diagnostics.factor_correlations(compute_supplier_factors(suppliers, records))


def fit_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress disruptions on the other measures to validate the manually chosen weights."""
    return diagnostics.fit_factor_weights(read_records(spark, data_dir))


def tier_backtest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    holdout_months: int = 6,
) -> DataFrame:
    """Backtest the risk tiers as of `holdout_months` ago against later disruptions and delays."""
    cutoff = month_start(run_date, -holdout_months)
    historical_records = read_records(spark, data_dir).filter(
        F.col("record_date") < cutoff
    )
    lines, incidents = (
        read_table(spark, data_dir, table) for table in (PURCHASE_LINES, INCIDENTS)
    )
    scored = score(read_suppliers(spark, data_dir), historical_records)
    return diagnostics.tier_outcomes(scored, lines, incidents, cutoff, run_date)


def supplier_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster suppliers by risk profile to support a mitigation plan per segment."""
    return profiles.segment_suppliers(read_scored(spark, data_dir), segments)


def unusual_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suppliers whose risk factors are multivariate outliers, regardless of score."""
    return profiles.detect_supplier_outliers(read_scored(spark, data_dir))


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
    holdout_months: int = 6,
) -> DataFrame:
    """Train a model on past receipts to predict each order line's late delivery probability.

    Trains on data available `holdout_months` before the run date and saves the model to the
    `late_delivery_model` directory. Returns predictions and actual outcomes for the lines ordered
    on or after that cutoff.
    """
    cutoff = month_start(run_date, -holdout_months)
    lines = read_table(spark, data_dir, PURCHASE_LINES)
    model_store = open_warehouse(spark, output_dir, data_dir).section(LATENESS_MODEL)
    LatenessModel.train(lines, cutoff).save(model_store)
    return LatenessModel.load(model_store).predict(
        lines.filter(F.col("ordered_on") >= cutoff)
    )


def open_order_risk(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate the number and value of each supplier's open order lines that will arrive late.

    Loads the model saved by `late_delivery_model` if `model_dir` is set. Otherwise, trains one on
    all lines received before the run date.
    """
    lines = read_table(spark, data_dir, PURCHASE_LINES)
    if model_dir:
        model = LatenessModel.load(Warehouse(spark, model_dir))
    else:
        model = LatenessModel.train(lines, run_date)
    return lateness.open_order_risk(model, lines, run_date)


def lead_time_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    holdout_months: int = 3,
    horizon: int = 3,
    damping: float = forecast.DAMPING,
) -> DataFrame:
    """Forecast each supplier's mean lead time for `horizon` months.

    The forecast starts `holdout_months` before the run date so it can be evaluated against actuals.
    Set it to 0 to forecast from the run date. Each month's trend increment is `damping` times the
    previous one.
    """
    monthly = monthly_delivery_trend(read_table(spark, data_dir, PURCHASE_LINES))
    first_month = month_start(run_date, -holdout_months)
    return forecast.forecast_lead_times(monthly, first_month, horizon, damping=damping)
