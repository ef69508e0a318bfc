"""Test the physical plans Spark generates when every input is treated as large."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tierwatch import catalog

JOBS = catalog.jobs()


@pytest.fixture
def plans_of(spark_at_scale, awkward_dir, monkeypatch, capsys):
    """Capture the physical plans of a job's result, writes and collects as a single string."""

    def wrap_with_explain(write):
        def explain_and_write(writer, *args, **options):
            writer._df.explain("formatted")
            write(writer, *args, **options)

        return explain_and_write

    def explain_and_collect(df):
        df.explain("formatted")
        return original_collect(df)

    def capture_plans(name):
        JOBS[name](spark_at_scale, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    original_collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", explain_and_collect)
    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_with_explain(getattr(DataFrameWriter, method))
        )
    return capture_plans


def columns_read(plans, table):
    """Return the set of columns read by each scan of a table."""
    read_schemas = re.findall(rf"/{table}\]\n(?:.+\n)*?ReadSchema: (.+)", plans)
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


@pytest.mark.parametrize(
    "name",
    [
        "supplier_scorecard",
        "spend_pareto",
        "country_dependency",
        "spend_risk_concentration",
        "backup_suppliers",
        "rescore_with_country_ratings",
        "disrupted_order_value",
        "load_supply_records",
    ],
)
def test_no_cross_join_single_partition_or_python_udf(plans_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython", plans_of(name)
    )


@pytest.mark.parametrize("name", ["supplier_dashboard", "score_history_backfill"])
def test_records_are_scanned_once_with_unused_columns_pruned(plans_of, name):
    (columns,) = columns_read(plans_of(name), "supply_chain_records")
    assert not columns & {"id", "material", "regulatory_compliance"}


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("spend_risk_concentration", 1),
        ("country_dependency", 2),
        ("export_bi_bundle", 2),
    ],
)
def test_reports_scan_records_for_scoring_and_at_most_once_more(plans_of, name, scans):
    assert len(columns_read(plans_of(name), "supply_chain_records")) == scans


@pytest.mark.parametrize(
    "name", ["publish_from_stored_scores", "publish_report_library"]
)
def test_reports_published_together_share_one_records_join(plans_of, name):
    scans = columns_read(plans_of(name), "supply_chain_records")
    assert (
        sum(bool(columns & {"material", "regulatory_compliance"}) for columns in scans)
        == 1
    )


def test_date_filters_are_pushed_down_and_remarks_are_pruned(plans_of):
    plans = plans_of("derive_supply_records") + plans_of("disruption_downtime")
    assert "GreaterThanOrEqual(ordered_on,2025-01-01)" in plans
    assert columns_read(plans, "disruption_events") == [
        {"incident_id", "supplier_id", "material", "started_at"},
        {"incident_id", "supplier_id", "started_at", "ended_at"},
    ]


def test_top_n_limit_is_applied_before_shuffle(plans_of):
    assert "row_number(), 10, Partial" in plans_of("riskiest_per_country")
