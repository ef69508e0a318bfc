"""Small input tables for tests. All names and values are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tierwatch.sources.schemas import INPUT_TABLES, RECORDS, SUPPLIERS

HOUR = timedelta(hours=1)


def supplier(supplier_id, name=None, country="Northland", region="North"):
    values = (supplier_id, name or f"Firm {supplier_id}", country, region)
    return dict(zip(SUPPLIERS.columns, values, strict=True))


def record(record_id, supplier_id, material="salt", **overrides):
    """Build a supply record from default values and the given overrides."""
    defaults = {
        "annual_spend_usd": Decimal(1000),
        "lead_time_days": 30,
        "on_time_delivery_pct": Decimal("80.10"),
        "quality_reject_pct": Decimal("1.10"),
        "sole_source": 0,
        "geopolitical_risk_score": 5,
        "regulatory_compliance": "FDA",
        "last_audit_days_ago": 100,
        "disruption_incidents": 0,
        "record_date": date(2025, 6, 1),
    }
    keys = {"id": record_id, "supplier_id": supplier_id, "material": material}
    return {**keys, **defaults, **overrides}


def empty_tables():
    return {table.name: [] for table in INPUT_TABLES}


def worked_example():
    """Build tables for six suppliers whose scores can be calculated by hand.

    A is worst on every factor and B best; C, D and E fall exactly on the tier thresholds. F has no
    records, and the last record references an unknown supplier.
    """
    suppliers = [
        supplier("A", "Alder", "Northland", "North"),
        supplier("B", "Birch", "Southland", "South"),
        supplier("C", "Cedar", "Northland", "North"),
        supplier("D", "Dogwood", "Eastland", "East"),
        supplier("E", "Elm", "Westland", "West"),
        supplier("F", "Fir", "Westland", "West"),
    ]
    rows = [
        (1, "A", "acid", 2_000_000, 100, 65, 5, 1, 9, "None", 366, 2),
        (2, "A", "base", 2_000_000, 100, 65, 5, 1, 9, "FDA", 366, 1),
        (3, "A", "salt", 2_000_000, 100, 65, 5, 1, 9, "FDA", 366, 1),
        (4, "B", "wax", Decimal("5000000.01"), 20, 95, 1, 0, 1, "Both", 180, 0),
        (5, "C", "base", 5_000_000, 20, 95, 5, 1, 9, "EMA", 180, 0),
        (6, "D", "salt", Decimal("999999.99"), 20, 95, 5, 1, 1, "FDA", 180, 0),
        (7, "E", "salt", 500_000, 20, 95, 1, 0, 9, "Both", 181, 1),
        (8, "E", "wax", 500_000, 20, 95, 1, 0, 9, "Both", 365, 1),
        (9, "Z", "acid", 2_000_000, 50, 80, 2, 0, 5, "FDA", 100, 0),
    ]
    records = [
        dict(zip(RECORDS.columns, (*row, date(2025, 6, 1)), strict=True))
        for row in rows
    ]
    return {SUPPLIERS.name: suppliers, RECORDS.name: records}


def edge_case_tables(seed=7):
    """Generate all input tables with many ties, nulls, duplicates, boundary values and hot keys."""
    generator = _EdgeCaseGenerator(Random(seed))
    return {table.name: getattr(generator, table.name)() for table in INPUT_TABLES}


class _EdgeCaseGenerator:
    def __init__(self, random):
        self.random = random
        self.known = ["HOT", "", "É1", "😀", *(f"S{i:02d}" for i in range(56))]

    def pick(self, *values, nulls=0.05):
        return None if self.random.random() < nulls else self.random.choice(values)

    def skewed(self, hot_key, other_keys, nulls=0.05):
        """Sample a skewed key that equals `hot_key` in about a third of the rows."""
        return (
            hot_key
            if self.random.random() < 1 / 3
            else self.pick(*other_keys, nulls=nulls)
        )

    def supplier_id(self, among=54):
        return self.skewed("HOT", [*self.known[:among], "s01", "S01 ", "GHOST"])

    def material(self, among=45):
        return self.skewed("water", ["", "M1 ", *(f"M{i}" for i in range(among))])

    def amount(self, *values):
        value = self.pick(*values)
        return value and Decimal(value)

    def day(self, start_date, end_date, step=1):
        offset_days = self.pick(*range(0, (end_date - start_date).days + 1, step))
        return None if offset_days is None else start_date + timedelta(offset_days)

    def moment(self, start_date, end_date, step=1):
        day = self.day(start_date, end_date, step)
        hour = self.random.choice((0, 0, 2, 12))
        return day and datetime(day.year, day.month, day.day, hour)

    def redelivered(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 15
        self.random.shuffle(rows)
        return rows

    def supplier_values(self):
        return {
            "supplier_name": self.pick(
                "Acme", "ACME ", "Ａｃｍｅ", 'B "&" Co,\nLtd', "", "Ünï"
            ),
            "country": self.skewed(
                "Northland", ["northland", "Eastland", "Ödland", ""], nulls=0.1
            ),
            "region": self.pick("North", "East", nulls=0.1),
        }

    def record_values(self):
        return {
            "supplier_id": self.supplier_id(),
            "material": self.material(self.random.choice((4, 4, 45, 150))),
            "annual_spend_usd": self.amount(
                "0", "-1200.50", "0.50", "2500000", "1234.56", "-0.25"
            ),
            "lead_time_days": self.pick(-1, 30, 30, 31, 33, 35, 89, 90, 400),
            "on_time_delivery_pct": self.amount("80.10", "100", "102", "55.55"),
            "quality_reject_pct": self.amount("0", "-0.25", "3.33", "9"),
            "sole_source": self.pick(0, 0, 1, 1, 2),
            "geopolitical_risk_score": self.pick(0, 1, 5, 10, 11),
            "regulatory_compliance": self.pick(
                "FDA", "EMA", "Both", "None", "none", ""
            ),
            "last_audit_days_ago": self.pick(-3, 180, 181, 365, 366, nulls=0.5),
            "disruption_incidents": self.pick(0, 0, 1, 4, nulls=0.3),
            "record_date": self.day(date(2024, 12, 1), date(2026, 1, 20), step=15),
        }

    def change_header(self, change_id):
        return {
            "change_id": change_id,
            "change_kind": self.pick("upsert", "upsert", "delete", "DELETE", nulls=0),
            "changed_at": datetime(2026, 1, 1) + timedelta(self.random.randrange(25)),
        }

    def supplier_master(self):
        return [{"supplier_id": key, **self.supplier_values()} for key in self.known]

    def supply_chain_records(self):
        return self.redelivered(
            [{"id": n - 5, **self.record_values()} for n in range(480)]
        )

    def supplier_changes(self):
        keys = [*self.known[:25], "NEW1", "NEW2", "GHOST"]
        states = [self.supplier_values() for _ in range(3)]
        return self.redelivered(
            [
                {
                    **self.change_header(change_id),
                    "supplier_id": self.skewed("HOT", keys, nulls=0),
                    **self.random.choice(states),
                }
                for change_id in range(120)
            ]
        )

    def record_changes(self):
        return self.redelivered(
            [
                {
                    **self.change_header(change_id),
                    "id": self.skewed(7, range(420, 500), nulls=0),
                    **self.record_values(),
                }
                for change_id in range(240)
            ]
        )

    def supplier_files(self):
        # Deliberately mix malformed CSV lines in with the valid ones.
        tails = [
            "Acme,N,R",
            '"A, ""B""",N,R',
            " pad ,N\\,R",
            '"",N,R',
            "a,b",
            'a"b,N,R',
            "a,b,c,d",
        ]
        lines = [
            f"{self.supplier_id()},{self.random.choice(tails)}" for _ in range(150)
        ]
        lines += [None, "", "supplier_id,supplier_name,country,region"]
        return [
            {
                "line_id": line_id,
                "file_name": f"list{line_id % 3}.csv",
                "raw_line": line,
            }
            for line_id, line in enumerate(lines)
        ]

    def record_messages(self):
        def make_payload():
            values = {
                **self.record_values(),
                "sole_source": self.pick(True, False, 0, 1),
            }
            values.pop(self.random.choice(list(values)))
            if self.random.random() < 0.1:
                values[self.random.choice(list(values))] = self.pick(
                    "7", 1.5, [], 10**17, True
                )
            text = json.dumps(
                values, default=lambda v: float(v) if type(v) is Decimal else str(v)
            )
            # Deliberately truncate or replace some payloads.
            return self.pick(*[text] * 12, text[:-9], "[]", text + "}")

        times = [datetime(2025, 12, 1) + timedelta(minutes=45 * i) for i in range(200)]
        return self.redelivered(
            [
                {"message_id": n, "sent_at": ts, "payload": make_payload()}
                for n, ts in enumerate(times)
            ]
        )

    def purchase_lines(self):
        def make_line(line_id):
            ordered_at = self.moment(date(2024, 11, 2), date(2026, 1, 1), step=5)
            start = ordered_at or datetime(2025, 3, 1)
            due_days, actual_days = (
                self.pick(-1, 0, 5, 5, 30, 91, nulls=0.1) for _ in range(2)
            )
            return {
                "line_id": line_id,
                "supplier_id": self.supplier_id(among=6),
                "material": self.material(self.random.choice((1, 1, 1, 90))),
                "ordered_on": ordered_at and ordered_at.date(),
                "promised_on": (
                    None if due_days is None else start.date() + timedelta(due_days)
                ),
                "received_at": (
                    None if actual_days is None else start + timedelta(actual_days)
                ),
                "quantity": self.pick(0, -5, 3, 800),
                "rejected_quantity": self.pick(0, 1, 1, 2_000_000_000),
                "amount_usd": self.amount("0", "-10.01", "1234.56", "2375000"),
            }

        return self.redelivered([make_line(line_id) for line_id in range(700)])

    def supplier_audits(self):
        return self.redelivered(
            [
                {
                    "audit_id": audit_id,
                    "supplier_id": self.supplier_id(among=20),
                    "audited_on": self.day(
                        date(2024, 7, 10), date(2026, 6, 30), step=180
                    ),
                    "authority": self.pick("FDA", "EMA", "fda", "Internal"),
                    "outcome": self.pick("pass", "pass", "fail", "Pass"),
                }
                for audit_id in range(200)
            ]
        )

    def disruption_events(self):
        def make_incident(incident_id):
            start = self.moment(date(2025, 1, 5), date(2026, 1, 4), step=7)
            hours = self.pick(-30, 0, 0.000001, 12, 168, 168, 500, nulls=0.02)
            end = (
                None
                if hours is None
                else (start or datetime(2025, 5, 1)) + hours * HOUR
            )
            return {
                "incident_id": incident_id,
                "supplier_id": self.supplier_id(among=6),
                "material": self.pick(self.material(among=1), nulls=0.3),
                "started_at": start,
                "ended_at": end,
                "cause": self.pick("strike", "flood"),
            }

        return self.redelivered(
            [make_incident(incident_id) for incident_id in range(180)]
        )

    def material_inputs(self):
        products = [f"P{i}" for i in range(30)]
        chain = list(zip(products[:19], products[1:20], strict=True))
        cycles = [
            ("P25", "P26"),
            ("P26", "P25"),
            ("LOOP", "LOOP"),
            ("P9", "P5"),
            ("M3", "P20"),
        ]
        inputs = [
            (self.skewed("P19", products, nulls=0), self.material(170))
            for _ in range(110)
        ]
        edges = [*chain, *cycles, *inputs, ("BARE", None)]
        return self.redelivered([{"product": a, "input_material": b} for a, b in edges])

    def country_ratings(self):
        return self.redelivered(
            [
                {
                    "rating_id": rating_id,
                    "country": self.pick(
                        "Northland", "Northland", "Ödland", "Nowhere", nulls=0
                    ),
                    "valid_from": date(2024, 12, 1)
                    + timedelta(75 * self.random.randint(-2, 6)),
                    "risk_level": self.pick(1, 4, 10, nulls=0.2),
                }
                for rating_id in range(30)
            ]
        )
