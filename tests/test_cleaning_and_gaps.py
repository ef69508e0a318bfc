"""Test record cleaning and supply gap detection against hand-computed results."""

from datetime import date, datetime

from tests.datasets import record, supplier
from tests.support import assert_matches_sql, record_results, rows, read_stored_rows
from tierwatch.operators.joins import SaltedFacts
from tierwatch.plans.operations.jobs import material_supply_gaps
from tierwatch.plans.quality.jobs import clean_supply_records


def test_normalizes_keys_and_keeps_latest_record_per_supplier_material(
    spark, data, output_dir
):
    records = [
        record(1, " a", "Salt "),
        *[record(2, "A", "SALT", record_date=date(2025, 1, 1))] * 5,
        record(3, "A", "salt", record_date=None),
        record(4, "Bb", "salt"),
        record(5, "bb", "wax"),
        record(6, "BB", "Wax"),
        record(7, "BB", "WAX "),
        record(8, "A", "  "),
    ]
    data_dir = data(
        supplier_master=map(supplier, ["A", "BB", "Bb"]), supply_chain_records=records
    )

    assert sorted(rows(clean_supply_records(spark, data_dir, output_dir))) == [
        (1, "A", "salt", "kept", 1),
        (2, "A", "salt", "superseded", 1),
        (3, "A", "salt", "superseded", 1),
        (4, "Bb", "salt", "kept", 4),
        (5, None, "WAX ", "no_supplier", None),
        (6, "BB", "WAX ", "superseded", 7),
        (7, "BB", "WAX ", "kept", 7),
        (8, "A", None, "no_material", None),
    ]
    assert read_stored_rows(output_dir, "supply_chain_records") == [
        record(1, "A"),
        records[7],
        records[10],
    ]
    rejected = read_stored_rows(output_dir, "rejected_supply_records")
    assert [
        (row["supplier_id"], row["material"], row["status"]) for row in rejected[::2]
    ] == [
        ("A", "SALT", "superseded"),
        ("bb", "wax", "no_supplier"),
        ("A", "  ", "no_material"),
    ]


def test_valid_records_bypass_shuffle_joins(spark_at_scale, data, monkeypatch):
    records = [record(record_id, "A", f"salt {record_id}") for record_id in range(200)]
    records += [
        record(200, "a", "wax"),
        record(201, "A", "salt 7 "),
        record(202, "ghost"),
    ]
    data_dir = data(supplier_master=[supplier("A")], supply_chain_records=records)
    joined_dfs = record_results(monkeypatch, SaltedFacts, "join")

    cleaned = clean_supply_records(spark_at_scale, data_dir)

    assert_matches_sql(cleaned, "clean_supply_records", data_dir)
    assert max(df.count() for df in joined_dfs if "annual_spend_usd" in df.columns) <= 5


def test_supply_gap_covers_period_when_all_suppliers_are_disrupted(spark, data):
    def day(day_of_month):
        return day_of_month and datetime(2025, 12, day_of_month)

    supply_pairs = [
        ("A", "salt"),
        ("B", "salt"),
        ("ghost", "salt"),
        ("A", "wax"),
        ("C", "wax"),
    ]
    outages = [
        ("A", None, 1, 5),
        ("A", "salt", 5, 9),
        ("A", "salt", 2, 3),
        ("B", "salt", 4, 7),
    ]
    outages += [
        ("B", "wax", 7, 9),
        ("B", None, 9, 10),
        ("B", None, 29, None),
        ("A", None, 30, None),
    ]
    data_dir = data(
        supplier_master=map(supplier, "ABC"),
        supply_chain_records=[record(i, *pair) for i, pair in enumerate(supply_pairs)],
        disruption_events=[
            {
                "supplier_id": key,
                "material": material,
                "started_at": day(start),
                "ended_at": day(end),
            }
            for key, material, start, end in outages
        ],
    )
    assert sorted(rows(material_supply_gaps(spark, data_dir))) == [
        ("salt", day(4), day(7), 72, 2),
        ("salt", day(30), datetime(2026, 1, 1), 48, 2),
    ]
