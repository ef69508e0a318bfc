"""Late delivery probability model for order lines.

The prior is the supplier's historical late rate, smoothed towards the global rate when history is
sparse. A logistic regression then adjusts the log odds for seasonality, promised lead time and rush
orders (a promised lead time shorter than usual for the supplier and material). All features are
available at order time.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date
from math import tau

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.numbers import sum_or_zero
from tierwatch.functions.rows import named
from tierwatch.operators.joins import skew_join
from tierwatch.plans.operations.lines import is_late, deduplicate_lines, received_on
from tierwatch.sources.schemas import COUNT, DOUBLE, TEXT, define_table
from tierwatch.sources.scratch import stage, stage_with_metrics
from tierwatch.sources.tables import read_table, create_local_df
from tierwatch.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_PRIOR_LINES = 10
_RATE_MARGIN = 1e-6
_RIDGE_LINES = 5

# Lead times drift, so recent orders get more weight when estimating the typical lead time.
_TERMS_HALF_LIFE_DAYS = 180

# Lines due shortly before the cutoff are right-censored: mostly the on-time ones have arrived. A
# regression term controls for this bias and decays with this half-life going back from the cutoff.
_UNSETTLED_HALF_LIFE_DAYS = 7

_PARAMETERS = define_table("parameters", term=TEXT, value=DOUBLE)
_DELIVERY_HISTORY = define_table(
    "track_records", supplier_id=TEXT, lines=COUNT, late_lines=COUNT
)
_USUAL_TERMS = define_table(
    "usual_terms", supplier_id=TEXT, material=TEXT, usual_days=DOUBLE
)


@dataclass(frozen=True)
class LatenessModel:
    """Fitted model: global late rate, regression coefficients and two historical lookup tables."""

    base_rate: float
    coefficients: dict[str, float]
    track_records: DataFrame
    usual_terms: DataFrame

    @classmethod
    def train(cls, lines: DataFrame, cutoff: date) -> "LatenessModel":
        """Train on the lines that were both ordered and received before `cutoff`."""
        history = lines.filter(
            (F.col("ordered_on") < cutoff) & (received_on() < cutoff)
        )
        training, metrics = stage_with_metrics(
            _prepare_order_lines(history, "ordered_on"),
            rate=F.avg(F.col("was_late").cast("int")),
        )
        by_supplier = training.groupBy("supplier_id")
        by_supplier_material = training.groupBy("supplier_id", "material")
        weight = F.pow(
            0.5, F.datediff(F.lit(cutoff), "ordered_on") / _TERMS_HALF_LIFE_DAYS
        )
        avg_lead_days = F.try_divide(
            F.sum(weight * F.col("allowed_days")), F.sum(weight)
        )
        model = cls(
            base_rate=0.5 if metrics["rate"] is None else metrics["rate"],
            coefficients={},
            track_records=stage(
                by_supplier.agg(
                    *named(lines=F.count("*"), late_lines=F.count_if("was_late"))
                )
            ),
            usual_terms=stage(
                by_supplier_material.agg(avg_lead_days.alias("usual_days"))
            ),
        )
        # Exclude each line's own outcome from its supplier's history to avoid target leakage.
        leave_one_out = model._with_history(training).withColumns(
            {
                "lines": F.col("lines") - 1,
                "late_lines": F.col("late_lines") - F.col("was_late").cast("int"),
            }
        )
        return replace(
            model,
            coefficients=_fit_coefficients(model._with_prior(leave_one_out), cutoff),
        )

    def predict(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Return late probability, outcome and `columns` for lines with order and promise dates."""
        terms = {"intercept": F.lit(1.0), **_feature_columns()}
        correction = sum(
            terms[name] * value for name, value in self.coefficients.items()
        )
        probability = 1 / (1 + F.exp(-(terms["track_record"] + correction)))
        orders = self._with_prior(
            self._with_history(_prepare_order_lines(lines, *columns))
        )
        return orders.select(
            "line_id", probability.alias("late_probability"), "was_late", *columns
        )

    def save(self, model_store: Warehouse) -> None:
        values = {"base_rate": self.base_rate, **self.coefficients}
        rows = [{"term": term, "value": value} for term, value in values.items()]
        model_store.replace_all(
            {
                _PARAMETERS.name: create_local_df(
                    model_store.spark, rows, _PARAMETERS.schema
                ),
                _DELIVERY_HISTORY.name: self.track_records,
                _USUAL_TERMS.name: self.usual_terms,
            }
        )

    @classmethod
    def load(cls, model_store: Warehouse) -> "LatenessModel":
        parameters, delivery_history, typical_lead_times = (
            read_table(model_store.spark, model_store.root, table)
            for table in (_PARAMETERS, _DELIVERY_HISTORY, _USUAL_TERMS)
        )
        values = dict(sorted(parameters.collect()))
        return cls(
            values.pop("base_rate"), values, delivery_history, typical_lead_times
        )

    def _with_history(self, orders: DataFrame) -> DataFrame:
        orders = skew_join(orders, self.track_records, "supplier_id", "left")
        return skew_join(orders, self.usual_terms, ["supplier_id", "material"], "left")

    def _with_prior(self, orders: DataFrame) -> DataFrame:
        """Add `prior`, the log odds of the supplier's smoothed historical late rate."""
        smoothed_late_count = F.zeroifnull("late_lines") + _PRIOR_LINES * self.base_rate
        rate = smoothed_late_count / (F.zeroifnull("lines") + _PRIOR_LINES)
        return orders.withColumn(
            "prior", F.log((rate + _RATE_MARGIN) / (1 - rate + _RATE_MARGIN))
        )


def open_order_risk(
    model: LatenessModel, lines: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate each supplier's open lines not yet due, with the expected late count and value."""
    not_received = F.isnull("received_at") | (received_on() >= run_date)
    is_open = (
        (F.col("ordered_on") < run_date)
        & (F.col("promised_on") >= run_date)
        & not_received
    )
    probability = F.col("late_probability")
    return (
        model.predict(lines.filter(is_open), "supplier_id", "amount_usd")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("open_lines"),
            sum_or_zero("amount_usd").cast("double").alias("open_usd"),
            F.sum(probability).alias("expected_late_lines"),
            sum_or_zero(probability * F.col("amount_usd")).alias("expected_late_usd"),
        )
    )


def _prepare_order_lines(lines: DataFrame, *columns: str) -> DataFrame:
    promised_lead_days = F.greatest(F.datediff("promised_on", "ordered_on"), F.lit(0))
    return deduplicate_lines(
        lines.dropna(subset=["ordered_on", "promised_on"]),
        *dict.fromkeys(["supplier_id", "material", "promised_on", *columns]),
        *named(allowed_days=promised_lead_days, was_late=is_late()),
    )


def _feature_columns() -> dict[str, Column]:
    month_angle = F.month("promised_on") * (tau / 12)
    lead_time_ratio = F.coalesce(F.try_divide("allowed_days", "usual_days"), F.lit(1.0))
    features = {
        "track_record": F.col("prior"),
        "season_sine": F.sin(month_angle),
        "season_cosine": F.cos(month_angle),
        "time_allowed": F.log1p("allowed_days"),
        "tight_promise": (lead_time_ratio < 0.85).cast("double"),
        "rushed_promise": (lead_time_ratio < 0.75).cast("double"),
    }
    return {name: _round_to_tenths(value) for name, value in features.items()}


def _round_to_tenths(value: Column) -> Column:
    return F.rint(value * 10) / 10


def _fit_coefficients(examples: DataFrame, cutoff: date) -> dict[str, float]:
    """Return the logistic regression coefficients, or an empty dict if either class is missing.

    Lines with identical features are aggregated into one weighted row, so the input is scanned once
    and the solver iterates over a table whose size does not grow with the input.
    """
    days_before_cutoff = F.greatest(F.datediff(F.lit(cutoff), "promised_on"), F.lit(0))
    censoring_term = _round_to_tenths(
        F.pow(0.5, days_before_cutoff / _UNSETTLED_HALF_LIFE_DAYS)
    )
    features = {**_feature_columns(), "unsettled": censoring_term}
    aggregated, class_counts = stage_with_metrics(
        examples.groupBy(*named(**features)).agg(
            *named(examples=F.count("*"), late=F.count_if("was_late"))
        ),
        late=F.sum("late"),
        punctual=F.sum(F.col("examples") - F.col("late")),
    )
    if not all(class_counts.values()):
        _log.warning(
            "no late or no punctual line to learn from; using suppliers' records alone"
        )
        return {}
    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="track_record",
        weightCol="examples",
        regParam=_RIDGE_LINES / sum(class_counts.values()),
        tol=1e-3,
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        aggregated
    )
    model = regression.fit(
        vectors.withColumn("label", F.col("late") / F.col("examples"))
    )
    coefficients = dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True)
    )
    # Predictions are for final outcomes, where the censoring term is 0.
    del coefficients["unsettled"]
    return {"intercept": model.intercept, **coefficients}
