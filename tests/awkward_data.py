"""Synthetic low-cardinality input tables with frequent ties, duplicates and nulls.

Malformed lines and messages are intentional.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.support import at, feb_date

# The last two sort differently by code point than by UTF-16 code unit.
NAMES = ["Ana", "Ana", "Ana", "Ana ", None, "\uff5e", "\U0001f600"]
CUSTOMERS = ["WALK-IN"] * 5 + ["C1", "C2", "C3", "C4", "C5", "c1", "C1 ", "", "UNKNOWN"]
PRODUCTS = ["P1", "P1", "P2", "P3", "P4", "P5", "P6", "p1", "", None]
STORES = ["S1"] * 8 + ["S2", "S2", " S1", "\u200b", "", "\t", "\u00a0\u3000", None]
TIERS = ["Gold", "Gold", "Silver", "gold", "UNKNOWN", None]
AMOUNTS = [0.0, 0.1, 0.2, 1.005, 0.004, 19.99, 100.0, 100.01, 500.0, 500.0, -3.5, None]
QUANTITIES = [1] * 6 + [2, 3, 0, -1, None]
DAYS = [feb_date(day) for day in (15, 15, 16, 21, 22, 28)] + [None]
TIMES = [
    at(day, microseconds=offset)
    for day in (1, 10, 15, 20, 27)
    for offset in (-1, 0, 0, 1)
]
LOAD_TIMES = [at(2), at(16), at(22, microseconds=-1), at(22), at(28), at(28, hours=23)]
MULTI_YEAR_TIMES = [
    datetime(year, month, 1, tzinfo=UTC) for year in (2024, 2025) for month in (1, 3, 4)
]


def generate_edge_case_inputs(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def choice_or_null(values):
        return None if rng.random() < 0.06 else choice(values)

    def make_sale_id():
        return choice_or_null(["T0"] * 30 + [f"T{i}" for i in range(60)] + ["", "t1"])

    def make_pos_event():
        event_type = choice_or_null(["purchase", "purchase", "return", "RETURN"])
        prefix = (
            make_sale_id(),
            choice(STORES),
            choice_or_null(CUSTOMERS + ["C9"]),
            choice(PRODUCTS),
            choice(DAYS),
        )
        return (
            *prefix,
            choice(QUANTITIES),
            choice(AMOUNTS),
            choice(AMOUNTS),
            event_type,
            "USD",
            choice_or_null(TIMES),
        )

    def make_order():
        prefix = (
            make_sale_id(),
            choice_or_null(CUSTOMERS),
            choice(PRODUCTS),
            choice(DAYS),
            choice(QUANTITIES),
        )
        return (
            *prefix,
            choice(AMOUNTS),
            choice(STORES),
            choice(AMOUNTS),
            "card",
            choice_or_null(TIMES),
        )

    def make_customer_attributes():
        email = choice(
            [None] * 25 + ["", " ", "a@x.example", " A@X.example", "é@x.example"]
        )
        return (
            choice(NAMES),
            'Lee, "Jr."',
            email,
            choice(TIERS),
            None,
            choice(["X", "X", "X", None]),
        )

    def make_customer():
        return (
            choice_or_null(CUSTOMERS),
            *make_customer_attributes(),
            choice_or_null(TIMES),
        )

    def make_inventory_row():
        prefix = (choice(PRODUCTS[3:]), choice(STORES[7:]), choice(NAMES))
        return *prefix, choice(QUANTITIES), choice(AMOUNTS), choice_or_null(TIMES[-4:])

    def make_customer_version():
        start = choice(MULTI_YEAR_TIMES + TIMES[:8])
        end = choice([None] * 4 + MULTI_YEAR_TIMES + TIMES)
        return (
            rng.randrange(25),
            choice(CUSTOMERS),
            *make_customer_attributes(),
            start,
            end,
            rng.random() < 0.3,
        )

    def make_fact_sale():
        sale_date = choice(
            [date(2026, 1, 1), date(2026, 1, 15), date(2025, 12, 31), *DAYS]
        )
        sale_id = choice([make_sale_id() or "OLD", f"OLD{rng.randrange(40)}"])
        prefix = (
            sale_id,
            choice_or_null([-1] * 9 + list(range(30))),
            choice(PRODUCTS),
            sale_date,
            choice(QUANTITIES),
        )
        return (
            *prefix,
            choice(AMOUNTS),
            choice(AMOUNTS),
            choice_or_null(["pos", "ecommerce"]),
            choice_or_null(TIMES),
        )

    def make_sale_transaction():
        sale_date = choice_or_null(
            [
                ts.date() - timedelta(days_back)
                for ts in MULTI_YEAR_TIMES
                for days_back in (0, 1)
            ]
        )
        prefix = (
            make_sale_id(),
            choice_or_null(CUSTOMERS),
            choice(PRODUCTS),
            sale_date,
            choice(QUANTITIES),
        )
        return (
            *prefix,
            choice(AMOUNTS),
            choice_or_null([False, False, True]),
            choice_or_null(LOAD_TIMES[:2]),
        )

    def make_quarantine_fix(fix_id):
        record_id, *values, _, event_time = make_pos_event()
        values = [
            value if rng.random() < 0.5 else None for value in (*values, event_time)
        ]
        return (
            fix_id,
            choice_or_null(["pos", "ecommerce"]),
            record_id,
            *values,
            choice(LOAD_TIMES[:2]),
        )

    def maybe_corrupt(line):
        return choice(
            [line] * 15 + ["", " \t", line[: len(line) // 2], line + ",x", "null"]
        )

    def make_json_line(keys, values):
        record = {
            key: value
            for key, value in zip(keys.split(), values)
            if rng.random() < 0.98
        }
        record |= choice(
            [{}] * 12 + [{"Amount": None}, {"quantity": "2"}, {"product_id": [1]}]
        )
        return maybe_corrupt(json.dumps(record, default=str))

    def make_pos_line():
        keys = """transaction_id store_id customer_id product_id transaction_date quantity
            unit_price amount event_type currency timestamp"""
        return make_json_line(keys, make_pos_event())

    def make_order_line():
        keys = """order_id customer_id product_id order_date quantity unit_price store_id
            total_amount payment_type timestamp"""
        return make_json_line(keys, make_order())

    def make_loyalty_line():
        values = (
            choice([1, None]),
            choice([1, 2.5]),
            True,
            choice(DAYS),
            choice(TIMES),
            choice([1, "1"]),
        )
        return make_json_line(
            "points Points used day time mixed nothing", (*values, None)
        )

    def make_csv_line(*values):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return maybe_corrupt(buffer.getvalue())

    def generate_with_duplicates(row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    customer_header = (
        "customer_id,first_name,last_name,email,loyalty_status,city,country,updated_at"
    )
    inventory_header = "product_id,store_id,product_name,quantity,price,last_updated"
    files = {
        "pos/a.json": generate_with_duplicates(make_pos_line, 80),
        "pos/deep/b.csv": generate_with_duplicates(make_pos_line, 40),
        "pos/at_limit.json": ['{"amount": "lots"}'] * 100 + ["{}"],
        "pos/over_limit.json": ["{"] * 101 + generate_with_duplicates(make_pos_line, 8),
        "pos/a.JSON": generate_with_duplicates(make_pos_line, 2),
        "pos.json": generate_with_duplicates(make_pos_line, 2),
        "ecommerce/a.json": generate_with_duplicates(make_order_line, 60),
        "ecommerce/blank.json": ["", " "],
        "loyalty/a.json": generate_with_duplicates(make_loyalty_line, 30),
        "loyalty/broken.json": ['{"lost": 1}'] + ["[]"] * 101,
        "crm/crm_customers_1.csv": [
            customer_header,
            *generate_with_duplicates(lambda: make_csv_line(*make_customer()), 40),
        ],
        "crm/crm_customers_2.csv": [
            f'loyalty_points,{customer_header},Email,email,,"shoe size"',
            *generate_with_duplicates(
                lambda: make_csv_line(
                    choice([5, 5, None, "x"]), *make_customer(), "a", "b", "c", 9
                ),
                40,
            ),
        ],
        "crm/crm_customers_/3.csv": ["", "a,b"],
        "erp/stock_1.csv": [
            inventory_header,
            *generate_with_duplicates(lambda: make_csv_line(*make_inventory_row()), 40),
        ],
        "erp/stock_2.csv": ["price,product_id,colour", "1,P1,red", *["short"] * 101],
        "erp/stock_3.csv": [inventory_header],
    }
    landing_times = [at(31, seconds=offset) for offset in (-1, *range(60))]
    messages = [
        (i, choice(TIMES) + timedelta(hours=48), payload)
        for i, payload in enumerate(generate_with_duplicates(make_pos_line, 150))
    ]
    return {
        "pos_events": generate_with_duplicates(
            lambda: (*make_pos_event(), choice(LOAD_TIMES)), 300
        ),
        "ecommerce_orders": generate_with_duplicates(
            lambda: (*make_order(), choice(LOAD_TIMES)), 100
        ),
        "crm_customers": generate_with_duplicates(
            lambda: (*(row := make_customer()), row[4], choice(LOAD_TIMES)), 150
        ),
        "erp_inventory": generate_with_duplicates(
            lambda: (*make_inventory_row(), choice(LOAD_TIMES)), 150
        ),
        "quarantine_fixes": [make_quarantine_fix(fix_id) for fix_id in range(90)],
        "landing_lines": [
            (path, 3 + 2 * line_index, line, choice(landing_times))
            for path, lines in files.items()
            for line_index, line in enumerate(lines)
        ][::-1],
        "pos_messages": messages + rng.choices(messages, k=40),
        "prior_customers": generate_with_duplicates(make_customer_version, 45),
        "prior_facts": generate_with_duplicates(make_fact_sale, 200),
        "sale_transactions": generate_with_duplicates(make_sale_transaction, 300),
        "customer_profiles": generate_with_duplicates(
            lambda: (
                choice_or_null(CUSTOMERS),
                choice_or_null("XYZ"),
                choice(TIERS),
                choice_or_null([True, True, False]),
            ),
            16,
        ),
    }
