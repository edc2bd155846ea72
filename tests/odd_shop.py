"""A small edge-case shop dataset with only the real data's guarantees: non-null ids, and identical rows per id.

All people, addresses and corrupted text are synthetic. Values are sampled from short lists of
edge cases to cover combinations of ties, collisions and nulls.
"""

import random
from datetime import datetime
from decimal import Decimal

VALID_TIMES = [
    "2022-12-31 23:59:59.9999999 UTC",
    "2023-01-01 00:00:00 UTC",
    "2023-01-01 00:00:00",
    "2023-01-31 00:00:00.000 UTC",
    "2023-01-31 00:00:00.000001 UTC",
    "2023-03-12 01:55:00.9 UTC",
    "2023-03-12 02:00:00.9 UTC",
    "2023-03-12 02:05:00.9 UTC",
    "2023-03-12 02:05:01.1 UTC",
    "2023-11-05 01:30:00 UTC",
    "2024-02-29 12:00:00 UTC",
    "2024-03-10 02:30:00 UTC",
    "2024-08-15 08:00:00 UTC",
]
INVALID_TIMES = [
    "",
    "null",
    "2023-02-29 10:00:00 UTC",
    "2023-05-05 24:00:00 UTC",
    "2023-05-05 10:00:60",
    "2023-05-05 10:00:00+02:00",
    "2023-05-05T10:00:00",
    "2023-05-05",
    "2023-5-5 10:00:00",
    "2023-05-05 10:00:00.",
    "2023-05-05 10:00:00 UTC\n",
    " 2023-05-05 10:00:00",
    "2023-05-05 10:00:00 utc",
    "0000-01-01 00:00:00",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "NULL",
    "NA",
    "\\N",
    "007",
    "  padded  ",
    "a,b",
    '"',
    '""',
    '"quoted"',
    '5" tall, "wide"',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "\t",
    "two\nlines",
    "\n",
    "\n\nblank\n\n",
    "dos\r\nline",
    "ends in return\r",
    "#hash",
    "nul\x00byte",
    "Soirée 綿 🧵",
]

_LONGEST_NAME = "é" * 255
_CITIES = [
    None,
    "",
    "null",
    "null",
    "NULL",
    " Null ",
    "[null]",
    "Nullarbor",
    "Unknown",
    "Avon",
    "Avon",
    "avon",
    "Ébène",
]
_PLACES = [
    None,
    "",
    "Zeta",
    "Zeta",
    "Éa",
    "alba",
    "Annulled",
    "Unknown",
    "Ｚ",
    "🧵",
    'Say "hi",\tok',
]
_POSTAL_CODES = [None, "01067", "01067", "1067", "30016", "30016", "30016 ", "99999"]
_STATES = [None, "", "North", "North", "north", "South"]
_COUNTRIES = [
    None,
    *["United States"] * 7,
    "united states",
    "Spain",
    "Brasil",
    "Brazil",
    "Germany",
    "France",
]
_SOURCES = [
    None,
    "",
    "Email",
    "Email",
    "email",
    "Email ",
    "Search",
    "Adwords",
    _LONGEST_NAME + "é",
]
_BRANDS = [
    *[None] * 6,
    *(
        "",
        " ",
        "Unbranded",
        "Norvale",
        "Norvale",
        "NORVALE ",
        " norvale",
        "Norvalé",
        "Norvales",
        "Norval",
        "Norva",
    ),
    *(
        "Norvale Kids",
        "O'Tam",
        "o tam",
        "🧵🧵🧵🧵🧵🧵",
        "🧵🧵🧵🧵🧵綿",
        _LONGEST_NAME,
        _LONGEST_NAME + "é",
    ),
]
_NAMES = [
    *(
        None,
        "",
        "--",
        "Unnamed",
        "Norvale Kids soft wool tee",
        "tee, WOOL soft: kids norvale",
    ),
    *(
        "Norvale soft wool tee",
        "Norvalesque coat",
        "Coat by O-TAM",
        'Tank 31" (Norvale)\nS\\M',
        "Soirée gown 🧵",
    ),
]
_CATEGORIES = [None, "", "Tops", "Tops", "tops ", "Coats", "Soirée", "SOIRÉE"]
_DEPARTMENTS = [None, "Men", "Women", "Women"]
_PRICES = [
    None,
    *map(Decimal, ("0.00", "0.01", "9.99", "9.99", "25.00", "120.50", "-3.33")),
]
_COSTS = [
    None,
    None,
    *map(Decimal, ("0.0000", "4.1234", "4.1234", "12.5000", "60.0001")),
]
_STATUSES = [
    None,
    "Complete",
    "Complete",
    "Shipped",
    "Cancelled",
    "cancelled",
    "Returned ",
]
_EVENT_TYPES = [
    None,
    "",
    "home",
    "product",
    "product",
    "product",
    "cart",
    "cart",
    "cart ",
    "a>b",
    "Purchase",
    "purchase",
]
_URIS = [
    None,
    "",
    "/",
    "/cart",
    "/product/1",
    "/product/1?from=a?b",
    "/product/2",
    "?bare",
]
_MALFORMED_LINES = [
    "id,cost,category,name,brand,retail_price,department,sku,distribution_center_id",
    "",
    "3,1.5,Tops,Tee,Norvale,9.99",
    "3,1.5,Tops,Tee,Norvale,9.99,Men,A1,1,",
    ",1.5,Tops,Tee,Norvale,9.99,Men,A1,1",
    "#3,1.5,Tops,Tee,Norvale,9.99,Men,A1,1",
    " 3,1.5,Tops,Tee,Norvale,9.99,Men,A1,1",
    "3,1e2,Tops,Tee,Norvale,9.99,Men,A1,1",
    "3,1.5,Tops,Tee,Norvale,9.999,Men,A1,1",
    "3,1.5,Tops,Tee,Norvale,12345678901,Men,A1,1",
    "99999999999999999999,1.5,Tops,Tee,Norvale,9.99,Men,A1,1",
    '3,1.5,Tops,"cut off,Norvale,9.99,Men,A1,1',
    '3,1.5,Tops,"Tee" x,Norvale,9.99,Men,A1,1',
]
_VALID_LINE_SUFFIXES = [
    ",1.5,Tops,Tee,Norvale,9.99,Men,A1,1",
    ',"2","Hats, Gloves","Cap 7"", red",null,"",Unisex, B2 ,',
    ",,,,,,,,",
    ',0.00010,Belts,"two\nlines\\",New\\Brand,-4.5,"""",C3,2',
    f",1,Tops,Tee,{_LONGEST_NAME}é,2,Men,D4,3",
]


def generate_edge_case_shop(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table. Foreign keys include one hot key, nulls and orphaned values."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_foreign_key(parent_count: int) -> int | None:
        return choice(
            [
                1,
                1,
                1,
                None,
                parent_count + 5,
                *(rng.randint(1, parent_count) for _ in range(9)),
            ]
        )

    def generate_timestamp() -> str | None:
        return choice(
            [None, choice(INVALID_TIMES), *(choice(VALID_TIMES) for _ in range(7))]
        )

    def generate_location() -> dict:
        return {
            "city": choice(_CITIES),
            "state": choice(_STATES),
            "postal_code": choice(_POSTAL_CODES),
        }

    def generate_product() -> dict:
        return {
            "cost": choice(_COSTS),
            "category": choice(_CATEGORIES),
            "name": choice(_NAMES),
            "brand": choice(_BRANDS),
            "retail_price": choice(_PRICES),
            "department": choice(_DEPARTMENTS),
            "sku": choice(EDGE_CASE_STRINGS),
            "distribution_center_id": generate_foreign_key(3),
        }

    def generate_user() -> dict:
        return {
            "first_name": choice([None, "Zoë", "ZOË ", "Zoe"]),
            "last_name": choice(["", "Tam", " tam", "Tam"]),
            "email": choice(
                [
                    None,
                    "",
                    "  ",
                    *(
                        f"{name}{n}@shop.example"
                        for name in ("zoë", " ZOË")
                        for n in range(14)
                    ),
                ]
            ),
            "age": choice([None, 19, 45, 999]),
            "street_address": choice(["1 Elm Road", "1 elm road", "2 Elm Road"]),
            "country": choice(_COUNTRIES),
            "traffic_source": choice(_SOURCES),
            "created_at": generate_timestamp(),
            **generate_location(),
        }

    def generate_order() -> dict:
        timestamps = {
            name: generate_timestamp()
            for name in ("created_at", "shipped_at", "delivered_at")
        }
        return {
            "user_id": generate_foreign_key(40),
            "status": choice(_STATUSES),
            "returned_at": choice([None, generate_timestamp()]),
            **timestamps,
        }

    def copy_with_noise(original: dict, noise: dict) -> dict:
        return {
            name: original[name] if rng.random() < 0.8 else value
            for name, value in noise.items()
        }

    def assign_ids(id_column: str, records: list[dict]) -> list[dict]:
        return [
            {id_column: row_id, **row} for row_id, row in enumerate(records, start=1)
        ]

    def add_duplicates(records: list[dict]) -> list[dict]:
        with_duplicates = (
            records + rng.sample(records, len(records) // 8) + [records[0]] * 12
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    products = assign_ids("id", [generate_product() for _ in range(60)])
    orders = assign_ids(
        "id",
        [
            {**generate_order(), "num_of_item": choice([None, 0, 1, 2, 3])}
            for _ in range(70)
        ],
    )

    def generate_inventory_item() -> dict:
        product_id = generate_foreign_key(60)
        noisy_product = copy_with_noise(
            products[((product_id or 1) - 1) % 60], generate_product()
        )
        product_fields = {
            name if name == "cost" else f"product_{name}": value
            for name, value in noisy_product.items()
        }
        return {
            "product_id": product_id,
            "created_at": generate_timestamp(),
            "sold_at": choice([None, generate_timestamp()]),
            **product_fields,
        }

    def generate_order_item() -> dict:
        order_id = generate_foreign_key(70)
        foreign_keys = {
            "order_id": order_id,
            "product_id": choice([generate_foreign_key(8), generate_foreign_key(60)]),
            "inventory_item_id": generate_foreign_key(150),
        }
        return {
            **foreign_keys,
            "sale_price": choice(_PRICES),
            **copy_with_noise(orders[((order_id or 1) - 1) % 70], generate_order()),
        }

    def generate_order_update() -> dict:
        metadata = {
            "batch_no": rng.randint(1, 3),
            "changed_at": datetime(2025, 1, rng.randint(1, 4)),
        }
        payload = choice(
            [
                {"change_type": "delete"},
                *[{"change_type": "upsert", "num_of_item": 1, **generate_order()}] * 3,
            ]
        )
        return {
            **metadata,
            "order_id": choice([1, 75, rng.randint(1, 20), rng.randint(60, 80)]),
            **payload,
        }

    def generate_web_event() -> dict:
        session_key = generate_foreign_key(45)
        return {
            "user_id": generate_foreign_key(40),
            "sequence_number": choice([None, -1, 0, *range(1, 9), *range(1, 5)]),
            "session_id": session_key and f"s{session_key}",
            "created_at": generate_timestamp(),
            "browser": choice(
                [None, "Pane", "Pane", "pane ", "Fox", _LONGEST_NAME + "é"]
            ),
            "traffic_source": choice([*_SOURCES, "YouTube", "Podcast"]),
            "uri": choice(_URIS),
            "event_type": choice([*_EVENT_TYPES, "purchase"]),
            **generate_location(),
        }

    def generate_zip_code_row() -> dict:
        country = choice([None, "", "US", "US", "ES", "BR", "DE", "FR", "NA"])
        return {
            "column1": country,
            "column2": choice(_POSTAL_CODES[:-1]),
            "column3": choice(_PLACES),
            "column4": choice(_STATES),
        }

    export_lines = _MALFORMED_LINES + [
        f"{rng.randint(55, 66)}{choice(_VALID_LINE_SUFFIXES)}" for _ in range(30)
    ]
    return {
        "distribution_centers": assign_ids(
            "id", [{"name": name} for name in ("Hub", None, "Yard, East")]
        ),
        "zip_codes": add_duplicates([generate_zip_code_row() for _ in range(40)]),
        "products": products,
        "brand_overrides": [
            {"product_id": n, "brand": choice(["O'Tam", "Unbranded", ""])}
            for n in range(2, 80, 3)
        ],
        "product_export_lines": assign_ids(
            "line_id",
            [{"batch_no": choice([1, 2]), "line": text} for text in export_lines],
        ),
        "shop_users": assign_ids("id", [generate_user() for _ in range(40)]),
        "shop_orders": orders,
        "order_items": assign_ids("id", [generate_order_item() for _ in range(300)]),
        "inventory_items": assign_ids(
            "id", [generate_inventory_item() for _ in range(150)]
        ),
        "order_updates": add_duplicates(
            assign_ids("update_id", [generate_order_update() for _ in range(90)])
        ),
        "web_events": add_duplicates(
            assign_ids("id", [generate_web_event() for _ in range(600)])
        ),
    }
