"""Synthetic warehouse tables with realistic data quality issues. The malformed JSON is intentional."""

import json
from decimal import Decimal
from random import Random

from salesfolio.sources.schemas import SECTION_COLUMNS
from tests.warehouses import FISCAL_YEAR_DAYS, customer, noon, quote, sale

_LABELS = [
    None,
    "",
    " A & B ",
    "a & b &",
    'say "hi"\\',
    "two\nlines\t",
    " Élan ",
    "ｚ",
    "\U0001f529",
    "Zed",
]
_PRICES = [
    "0.005",
    "-0.005",
    "0.0049",
    "1.115",
    "10",
    "10",
    "10",
    "-10",
    "0",
    "25.5",
    "99.9999",
    "700",
]
_ITEMS = [f"item{number:02d}" for number in range(130)] + [
    "item01 ",
    "ITEM01",
    "a&b",
    "x" * 26,
    "",
    "\U0001f529",
]
_JSON_EDGE_CASES = [
    None,
    "",
    "[]",
    "null",
    '{"cy": 1}',
    '[{"cy": 1}, {"cy"',
    '[{"cy": 1}] x',
    '[{"cy": 1}],[2]',
    "[{'cy': 1}]",
]


def _inject_nulls(rng: Random, row: dict, *required_cols: str) -> dict:
    return {
        name: None if name not in required_cols and rng.random() < 0.05 else value
        for name, value in row.items()
    }


def _generate_customers(rng: Random) -> list[dict]:
    rows = [
        customer(key, f"C{key // 2:04d}{key % 2:03d}", f"L{(key + 1) // 2}")
        for key in range(1, 17)
    ]
    rows += [customer(key, f"D{key:04d}000", f"L{key}") for key in range(17, 24)]
    rows += [
        customer(24, "C0000001", "unlisted", customer_id="OTHER"),
        customer(25, "D0017000", "L18", customer_id="D0019"),
        customer(26, "D0020000", "L20"),
        customer(27, "LONGER-THAN-TEN", "L27"),
        customer(28, "E0028000", ""),
        customer(29, "E0029000", ""),
        customer(30, "E0030000", None),
        customer(31, "E0031000", None),
        customer(40, "IDLE0000", "É40"),
        customer(41, "NEW00000", "L41"),
    ]
    for row in rows:
        row["ship_to_name"] = rng.choice(_LABELS)
        row["date_created"] = rng.choice([None, noon(900).date()])
        row["freightcode_key"] = rng.choice([None, -1, 51])
        row["location_key"] = rng.choice([None, 31, 32])
    return rows


def _random_days_ago(rng: Random) -> int:
    """Return a days-ago offset biased toward the current year and the current and prior-year month to date."""
    return rng.randint(
        *rng.choice(
            [
                (-3, 20),
                (FISCAL_YEAR_DAYS - 3, FISCAL_YEAR_DAYS + 20),
                (0, 110),
                (0, 800),
            ]
        )
    )


def _generate_sales(rng: Random) -> list[dict]:
    rows = []
    for _ in range(4000):
        days_ago = _random_days_ago(rng)
        line = sale(
            rng.choice([rng.choice(_PRICES), f"{rng.uniform(5, 20):.4f}"]),
            days_ago,
            order_no=f"O{rng.randrange(600)}",
            item_id=rng.choice([rng.choice(_ITEMS[:4]), rng.choice(_ITEMS)]),
            qty_shipped=rng.choice([1, 1, 2, 3, 7, 0, -1]),
            customer_key=rng.choice([1, rng.randint(-1, 33), rng.randint(1, 31)]),
            item_key=rng.randint(-1, 60),
            product_group_key=rng.choice([1, rng.randint(0, 20)]),
            carrier_key=rng.choice([21, rng.randint(20, 29)]),
            supplier_key=rng.randint(0, 90),
            loaded_at=noon(max(days_ago - rng.choice([0, 0, 1, 2, 3, 40, 400]), -1)),
        )
        rows.append(_inject_nulls(rng, line, "invoice_line_id", "loaded_at"))
    duplicates = rng.sample(rows, 60)
    redelivered = [row | {"loaded_at": noon(0)} for row in rng.sample(rows, 30)]
    corrected = [row | {"extended_price": Decimal(3)} for row in rng.sample(rows, 30)]
    edge_cases = [
        sale(5, 0, customer_key=41),
        sale(5, invoice_date_key="no such day"),
        sale(5, order_no="O1234567890"),
        *(sale("99999999.9999", order_no="HUGE") for _ in range(2)),
    ]
    return rows + duplicates + redelivered + corrected + edge_cases


def _orders(rng: Random) -> list[dict]:
    rows = []
    for _ in range(900):
        flags = rng.choice(
            [
                ("Y", "0"),
                ("Y", "0"),
                ("N", "1"),
                ("N", "1"),
                ("N", "0"),
                ("y", "0"),
                ("Y ", ""),
            ]
        )
        line = quote(
            rng.choice([1, 2, "7.25"]),
            _random_days_ago(rng),
            order_no=f"O{rng.randrange(450, 750)}",
            line_no=rng.randint(1, 2),
            customer_id=rng.choice(["C0000", "C0000", "C0001", "D0017", "NOONE"]),
            customer_key=rng.choice([1, rng.randint(-1, 31)]),
            location_key=rng.choice([31, 31, 32, -1]),
            pid_key=rng.choice([41, 41, 42, -1]),
            quote_flag=flags[0],
            project_quote_flag=flags[1],
            loaded_at=noon(rng.choice([-1, 30, 500])),
        )
        rows.append(_inject_nulls(rng, line, "order_no", "line_no", "loaded_at"))
    revised = [
        row | {"order_date_key": rng.choice(rows)["order_date_key"]}
        for row in rng.sample(rows, 200)
    ]
    return rows + revised + rng.sample(rows, 40)


def _generate_lookups() -> list[dict]:
    codes = ["FIX", "FIX", "TLS", "0", "SVC", "OBS"]
    names = [" Nuts & Bolts ", "Second", "Aardvark", "None", None, "Old"]
    order_types = ["NS", "RM", "CC", "QP", "DC", "ns", "CC ", None]
    return [
        *(
            {"lookup_key": 11 + n, "kind": "category", "cat": cat, "cat_desc": names[n]}
            for n, cat in enumerate(codes)
        ),
        *(
            {"lookup_key": 21 + n, "kind": "carrier", "order_type": code}
            for n, code in enumerate(order_types)
        ),
        {"lookup_key": 31, "kind": "location", "city": " Northport", "st": "NP"},
        {"lookup_key": 32, "kind": "location", "city": None, "st": "SP"},
        {"lookup_key": 41, "kind": "employee", "emp_name": "Robin & Co "},
        {"lookup_key": 42, "kind": "employee", "emp_name": "Robin & Co "},
        {"lookup_key": 51, "kind": "freight", "freight_desc": " Collect"},
        {"lookup_key": 61, "kind": "terms", "terms_desc": "Net 30"},
    ]


def _delivered(rng: Random, customers: list[dict]) -> list[dict]:
    def generate_element() -> dict:
        amount_fields = ("cy", "py", "slscy", "slspy", "slsvar", "credit", "pastdue")
        fields = {
            name: rng.choice([1.005, -1.005, 12, 0.1, None]) for name in amount_fields
        }
        fields |= {
            name: rng.choice(_LABELS)
            for name in ("vendor", "item", "itemdesc", "creditterms")
        }
        fields |= {
            "tf": rng.choice(["fy", "fm"]),
            "cat": rng.choice(["all", "FIX"]),
            "qtycy": 3,
            "more": [1],
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def generate_section() -> str | None:
        valid_json = json.dumps(
            [generate_element() for _ in range(rng.randint(1, 3))],
            indent=rng.choice([None, 1]),
        )
        return rng.choice([valid_json, valid_json, rng.choice(_JSON_EDGE_CASES)])

    rows = []
    for account in rng.choices(customers, k=40):
        key_fields = {
            "origin": rng.choice(["HRM", "HRM", "OLD"]),
            "p21_customer_id": account["customer_id"],
        }
        key_fields |= {
            name: account[name] for name in ("ship_to_id", "legacy_customer")
        }
        rows.append(
            _inject_nulls(rng, key_fields, "origin")
            | {name: generate_section() for name in SECTION_COLUMNS}
        )
    return rows + rows[:5]


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate skewed tables: one account has a third of the rows and exceeds the top-N vendor and item limits."""
    rng = Random(seed)
    customers = _generate_customers(rng)
    credit_rows = [
        {
            "ship_to_id": rng.choice(
                [
                    None,
                    "UNKNOWN",
                    "C0000001",
                    *(row["ship_to_id"] for row in customers[:20]),
                ]
            ),
            "terms_key": rng.choice([None, -1, 61]),
            "custcredit_key": rng.choice([None, *range(12)]),
            "amount_paid": rng.choice([None, Decimal("-5.25"), Decimal(100)]),
            "credit_limit": rng.choice([None, Decimal(500), Decimal(9000)]),
        }
        for _ in range(40)
    ]
    manual_entries = [
        None,
        None,
        "",
        "  ",
        "l1",
        " L2 ",
        "é40",
        "É40",
        "L1",
        "ask sales",
    ]
    return {
        "fact_sales": _generate_sales(rng),
        "fact_orders": _orders(rng),
        "fact_credit": credit_rows + credit_rows[:6],
        "dim_customer": customers,
        "report_list": [
            {"customer": entry}
            for entry in [*(f"L{n}" for n in range(1, 42) if n != 5), *manual_entries]
        ],
        "dim_item": [
            {"item_key": key, "item_id": item_id, "item_desc": rng.choice(_LABELS)}
            for key, item_id in enumerate(_ITEMS[2:] + _ITEMS[:10:2])
        ],
        "dim_invloc": [
            {
                "item_key": rng.randrange(150),
                "supplier_key": rng.choice([None, -1, rng.randint(1, 85)]),
            }
            for _ in range(300)
        ],
        "dim_productgroup": [
            {
                "product_group_key": key,
                "product_group_id": f"G{key % 15}",
                "product_group_desc": rng.choice(_LABELS),
                "cat": ["TLS", "FIX", None, "0", "SVC", "UNLISTED", "FIX"][key % 7],
            }
            for key in range(1, 20)
        ],
        "dim_supplier": [
            {
                "supplier_key": key,
                "vendor_id": {1: "V1", 2: "", 3: "12\n", 4: "٣"}.get(
                    key, str(key % 75)
                ),
                "vendor_name": rng.choice(_LABELS),
                "legacy_vendor_nbr": rng.choice(
                    [str(key), str(key), str(key + 1), None]
                ),
            }
            for key in range(1, 86)
        ],
        "dim_lookup": _generate_lookups(),
        "harmonized_dataset": _delivered(rng, customers),
    }
