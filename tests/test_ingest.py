"""Test ingestion of raw extracts. The malformed lines and payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tests.datasets import record
from tests.support import (
    collect_by_key,
    create_df,
    rows,
    read_stored_rows,
    read_stored_tables,
)
from tierwatch.plans.ingest import jobs
from tierwatch.sources.schemas import RECORDS
from tierwatch.sources.tables import conform_to_schema


def lines(*raw_lines):
    return [
        {"line_id": n, "file_name": "a.csv", "raw_line": line}
        for n, line in enumerate(raw_lines)
    ]


def messages(*payloads, first_id=0):
    return [
        {"message_id": message_id, "sent_at": datetime(2025, 12, 1), "payload": payload}
        for message_id, payload in enumerate(payloads, first_id)
    ]


def with_material(entries):
    return f'{{"material": "salt", {entries}}}'


def test_supplier_lines_are_parsed_as_strict_csv(spark, data, output_dir):
    long_name = 'a"b,' * 30_000
    cases = [
        ("A,Alder,North,", "missing_value", None),
        ('"A","Al, ""der""",N,R', "loaded", 'Al, "der"'),
        ("A,Again,N,R", "duplicate_key", None),
        ("a , back\\slash ,N,R", "loaded", " back\\slash "),
        ('B,"ends in \\",N,R', "loaded", "ends in \\"),
        ('C,"""",N,R', "loaded", '"'),
        ("D,two\nlines,N,R\n", "loaded", "two\nlines"),
        ('E,"' + long_name.replace('"', '""') + '",N,R', "loaded", long_name),
        ('F,"",N,R', "missing_value", None),
        (",,,", "missing_value", None),
        ('G, "padded",N,R', "malformed", None),
        ('G,N,R,"closed"\n', "malformed", None),
        ('G,"cut off,N,R', "malformed", None),
        ("G,few,N", "malformed", None),
        ("G,many,N,R,", "malformed", None),
        (" ", "malformed", None),
    ]
    skipped_lines = [None, "", "supplier_id,supplier_name,country,region"]
    data_dir = data(supplier_files=lines(*(case[0] for case in cases), *skipped_lines))

    result_df = jobs.load_suppliers(spark, data_dir, output_dir)

    actual = collect_by_key(result_df, "line_id", "status", "supplier_name")
    assert actual == {line_id: case[1:] for line_id, case in enumerate(cases)}
    assert len(read_stored_rows(output_dir, "supplier_master")) == 6
    quarantined_rows = read_stored_rows(output_dir, "rejected_supplier_lines")
    assert {(row["raw_line"], row["status"]) for row in quarantined_rows} == {
        case[:2] for case in cases if case[1] != "loaded"
    }


def test_messages_are_rejected_with_first_validation_error(spark, data, output_dir):
    malformed = [
        None,
        "",
        "null",
        '"text"',
        '[{"material": "salt"}]',
        '{"material": "salt"',
        '{"material": "salt"} and more',
        '{"material": "salt"}, {"material": "wax"}',
        '{"material": "salt"}], "other": [1',
        '{"material": "salt"}], "seal": 1}',
        '1], "body": [{"material": "salt"}',
        '{"material": "salt",}',
        "{'material': 'salt'}",
        with_material('"lead_time_days": 012'),
        with_material('"annual_spend_usd": NaN'),
        with_material('"note": "bad \\q escape"'),
    ]
    bad_values = [
        '"supplier_id": 7',
        '"supplier_id": {"a": 1}',
        '"supplier_id": {"a": 1, "a": 2}',
        '"lead_time_days": "12"',
        '"lead_time_days": 12.0',
        '"lead_time_days": 1e1',
        '"lead_time_days": true',
        '"lead_time_days": 2147483648',
        '"sole_source": "true"',
        '"annual_spend_usd": "1.50"',
        '"annual_spend_usd": 1e999',
        '"on_time_delivery_pct": 999.995',
        '"record_date": "2025-02-30"',
        '"record_date": "0000-01-01"',
        '"record_date": "2025-2-3"',
        '"record_date": "2025-02-03 10:00"',
        '"record_date": 20250203',
    ]
    expected = {
        **dict.fromkeys(malformed, "malformed"),
        **dict.fromkeys(
            [*map(with_material, bad_values), '{"sole_source": []}'], "bad_value"
        ),
        **dict.fromkeys(
            ["{}", '{"Material": "salt"}', '{"material": null}'], "missing_material"
        ),
    }

    result_df = jobs.load_supply_records(
        spark, data(record_messages=messages(*expected) * 2), output_dir
    )

    quarantined_rows = read_stored_rows(output_dir, "rejected_record_messages")
    assert {row["payload"]: row["status"] for row in quarantined_rows} == expected
    assert [row[2:] for row in rows(result_df)] == [(None,) * 12] * len(expected)


def test_message_values_are_cast_to_declared_types(spark, data):
    cases = [
        ('"extra": {"sole_source": 1, "x": 1, "x": 2}', "sole_source", 0),
        ('"sole_source": null', "sole_source", None),
        ('"sole_source": true', "sole_source", 1),
        (
            '"lead_time_days": "x", "lead_time_days": -2147483648',
            "lead_time_days",
            -(2**31),
        ),
        ('"lead_time_days": 5, "lead_time_days": null', "lead_time_days", None),
        ('"lead\\u005ftime_days": 4', "lead_time_days", 4),
        ('"annual_spend_usd": -1.005', "annual_spend_usd", Decimal("-1.01")),
        ('"annual_spend_usd": 12345e-3', "annual_spend_usd", Decimal("12.35")),
        ('"annual_spend_usd": 7', "annual_spend_usd", Decimal(7)),
        (
            f'"annual_spend_usd": {"9" * 16}.994',
            "annual_spend_usd",
            Decimal(f"{'9' * 16}.99"),
        ),
        (
            f'"annual_spend_usd": {"9" * 18}e-2',
            "annual_spend_usd",
            Decimal(f"{'9' * 16}.99"),
        ),
        (f'"quality_reject_pct": 0.004{"9" * 40}', "quality_reject_pct", Decimal(0)),
        ('"regulatory_compliance": "None"', "regulatory_compliance", "None"),
        ('"supplier_id": " \\u00e9\\n\\"😀"', "supplier_id", ' é\n"😀'),
        ('"record_date": "2024-02-29"', "record_date", date(2024, 2, 29)),
    ]
    payloads = [f" {with_material(entries)}\n" for entries, _, _ in cases]

    data_dir = data(record_messages=messages(*payloads))
    loaded_rows = sorted(jobs.load_supply_records(spark, data_dir).collect())

    actual = [
        (row.status, row[case[1]]) for row, case in zip(loaded_rows, cases, strict=True)
    ]
    assert actual == [("loaded", case[2]) for case in cases]


def test_record_ids_are_stable_across_incremental_loads(spark, data, output_dir):
    payload = with_material('"supplier_id": "A"')
    data_dir = data(
        supply_chain_records=[record(-4, "A"), record(500, "A")],
        record_messages=messages(payload, "broken", payload, first_id=10) * 2,
    )
    first_run = collect_by_key(
        jobs.assign_record_ids(spark, data_dir, output_dir), "message_id", "id"
    )

    data(record_messages=messages(payload, first_id=3) + messages(payload, first_id=10))
    second_run = rows(
        jobs.assign_record_ids(spark, data_dir, output_dir), "message_id", "id"
    )

    assert first_run == {10: 501, 12: 502}
    assert sorted(second_run) == [(3, 503), (10, 501), (12, 502)]


def test_loaded_messages_get_unique_positive_ids(spark_at_scale, awkward_dir, data):
    data_dir = data(
        supply_chain_records=[],
        record_messages=read_stored_rows(awkward_dir, "record_messages"),
    )
    loaded_df = jobs.load_supply_records(spark_at_scale, data_dir).filter(
        "status = 'loaded'"
    )

    with_ids_df = jobs.assign_record_ids(spark_at_scale, data_dir)

    columns = ["message_id", "supplier_id", "material"]
    assert collect_by_key(with_ids_df, *columns) == collect_by_key(loaded_df, *columns)
    assert sorted(rows(with_ids_df, "id")) == [
        (index + 1,) for index in range(loaded_df.count())
    ]


def test_score_raw_extracts_is_idempotent(spark, awkward_dir, output_dir):
    jobs.score_raw_extracts(spark, awkward_dir, output_dir)
    first_run_tables = read_stored_tables(output_dir)
    jobs.score_raw_extracts(spark, awkward_dir, output_dir)
    assert read_stored_tables(output_dir) == first_run_tables
    assert len(first_run_tables) == 5 and all(first_run_tables.values())


def test_full_refresh_discards_old_scores(
    spark, awkward_dir, worked_example_dir, output_dir
):
    jobs.score_raw_extracts(spark, awkward_dir, output_dir)
    jobs.replace_tables(spark, worked_example_dir, output_dir)
    assert read_stored_rows(output_dir, "risk_scores") == []
    for table in ("supplier_master", "supply_chain_records"):
        assert read_stored_rows(output_dir, table) == read_stored_rows(
            worked_example_dir, table
        )


def test_external_export_is_conformed_to_schema(spark, tmp_path):
    export_df = create_df(
        spark,
        "Material string, annual_spend_usd double, sole_source boolean, supplier_name string",
        [("salt", 10.005, True, "x"), ("wax", float("nan"), None, "y")],
    )
    for file_format in ("parquet", "csv"):
        export_dir = tmp_path / file_format
        export_df.write.save(
            f"{export_dir}/supply_chain_records.{file_format}", file_format, header=True
        )
        conformed_df = jobs.conform_records(spark, str(export_dir))
        columns = [
            "material",
            "annual_spend_usd",
            "sole_source",
            "disruption_incidents",
            "id",
        ]
        assert sorted(rows(conformed_df, *columns)) == [
            ("salt", Decimal("10.01"), 1, 0, None),
            ("wax", None, None, 0, None),
        ]


def test_conform_to_schema_returns_null_for_lossy_or_invalid_integer_casts(spark):
    schema = "id string, lead_time_days string, sole_source double, disruption_incidents boolean"
    export_rows = [
        ("9007199254740993", "12.0", 1.0, None),
        ("2.5", "12.9", 0.9, True),
        ("3", "true", float("nan"), False),
        ("4", "3e10", 0.0, None),
    ]
    conformed_df = conform_to_schema(
        create_df(spark, schema, export_rows), RECORDS, flags=["sole_source"]
    )
    assert rows(
        conformed_df, "id", "lead_time_days", "sole_source", "disruption_incidents"
    ) == [
        (9007199254740993, 12, 1, None),
        (None, None, None, None),
        (3, None, None, None),
        (4, None, 0, None),
    ]
