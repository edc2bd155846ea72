"""Test jobs on small datasets with hand-computed results, to catch bugs shared by a job and its reference SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tableprep.jobs import all_jobs
from tableprep.session import session_settings
from tests.support import assert_rows, watching_writes, write_tables

MORNING = "2024-01-01 09:00:00 UTC"
NOON = "2024-01-01 12:00:00"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on tables given as a header and rows. IDs default to 1-based row numbers."""

    def run_job(name, **tables):
        records_by_table = {
            table: [
                {"id": row_id, **dict(zip(header.split(), row))}
                for row_id, row in enumerate(table_rows, 1)
            ]
            for table, (header, *table_rows) in tables.items()
        }
        return all_jobs()[name](spark, write_tables(tmp_path, records_by_table))

    return run_job


def test_purchase_sessions(run):
    events = [
        "session_id sequence_number event_type user_id created_at",
        ("twice", 3, "purchase", 7, "2024-01-01 09:01:00"),
        ("twice", 1, "home", None, "2024-01-01 09:00:00.9"),
        ("twice", 5, "purchase", 8, "2024-01-01 09:02:01.1"),
        ("twice", 6, "home", 9, NOON),
        ("browsing", 1, "cart", 7, NOON),
        ("at once", 1, "purchase", None, "soon"),
        (None, 1, "purchase", 7, NOON),
    ]
    start = datetime(2024, 1, 1, 9, 0, 0, 900_000)
    end = datetime(2024, 1, 1, 9, 2, 1, 100_000)
    expected = [
        (8, "twice", 1, start, 5, end, 121),
        (None, "at once", 1, None, 1, None, None),
    ]
    assert_rows(run("purchase_sessions", web_events=events), expected)


def test_repair_postal_codes(run):
    zip_codes = [
        "column1 column2",
        ("BR", "11218-000"),
        ("BR", "01310-100"),
        ("US", "00501"),
        ("US", "777"),
    ]
    zip_codes += [("US", "0777"), ("DE", "01067")]
    users = [
        "country postal_code",
        ("Brasil", "11218-450"),
        ("Brasil", "1310-100"),
        ("Spain", "1067"),
    ]
    users += [
        ("United States", code)
        for code in ("501", "00501-1234", "501-12", "00501", "777", "5010", "000501")
    ]
    repaired_df = run("repair_postal_codes", zip_codes=zip_codes, shop_users=users)
    assert_rows(
        repaired_df["id", "repaired_code"],
        [(2, "01310-100"), (4, "00501"), (5, "00501"), (6, "00501")],
    )


def test_order_status_conflicts(run):
    orders = [
        "status shipped_at delivered_at",
        ("Shipped", MORNING),
        ("Complete", MORNING),
        ("Cancelled", MORNING),
    ]
    orders += [
        ("complete ", MORNING, "soon"),
        ("Shipped", "soon", NOON),
        ("Complete", "soon"),
    ]
    assert_rows(
        run("order_status_conflicts", shop_orders=orders).drop("status"),
        [
            *((2, "Shipped", "conflict"), (4, "Shipped", "unreadable_time")),
            *((5, "Complete", "conflict"), (6, "Processing", "conflict")),
        ],
    )


def test_publish_checked_tables(run):
    tables = {
        "shop_users": ["", ()],
        "shop_orders": ["user_id", (1,), (9,)],
        "order_items": ["order_id", (1,), (2,)],
    }
    expected = [(1, name, 1, 0, True, 1) for name in tables]
    expected += [
        (2, name, *counts, False, 1)
        for name, counts in zip(tables, [(1, 0), (2, 1), (2, 0)])
    ]
    assert_rows(run("publish_checked_tables", **tables), expected)


def test_normalize_events(run):
    events = [
        "browser traffic_source event_type",
        ("A", "Email", "home"),
        ("a", "Adwords", None),
        ("A", "Radio", ""),
    ]
    encoded_df = run(
        "normalize_events", web_events=events, shop_users=["traffic_source", ("Email",)]
    )
    expected = [
        (1, "A", "Email", "home"),
        (2, "a", "Adwords", None),
        (3, "A", None, ""),
    ]
    assert_rows(encoded_df["id", "browser", "traffic_source", "event_type"], expected)


def test_invalid_time_values(run):
    orders = [
        "created_at shipped_at",
        (MORNING, None),
        ("2023-02-29 09:00:00", "2024-01-01 09:00:00+02:00"),
    ]
    expected = [
        ("shop_orders", 2, "created_at", orders[2][0]),
        ("shop_orders", 2, "shipped_at", orders[2][1]),
    ]
    assert_rows(run("invalid_time_values", shop_orders=orders), expected)


def test_order_line_quantities(run):
    order_items = ["order_id product_id", (1, 1), (1, 1), (1, 2), (None, 2), (None, 2)]
    assert_rows(
        run("order_line_quantities", order_items=order_items)["id", "quantity"],
        enumerate([2, 2, 1, 2, 2], 1),
    )


def test_quality_summary(run):
    users = [
        "email city created_at",
        ("a", "(Null)", MORNING),
        ("a", None, " "),
        ("", "Avon", None),
    ]
    summary_df = (
        run("quality_summary", shop_users=users)
        .filter("table_name = 'shop_users'")
        .drop("table_name")
    )
    expected = [
        ("email", 0, 0, 0, 1, 1),
        ("city", 0, 0, 2, 0, 0),
        ("created_at", 2, 1, 1, 0, 1),
    ]
    assert_rows(
        summary_df.filter("column_name IN ('email', 'city', 'created_at')"), expected
    )


def test_stock_link_conflicts_and_backfill_sold_times(run):
    tables = {
        "inventory_items": ["product_id sold_at", (7, None), (7, NOON), (7, None)],
        "shop_orders": [
            "created_at shipped_at",
            (NOON, NOON),
            (MORNING, NOON),
            (MORNING, None),
        ],
        "order_items": [
            "inventory_item_id product_id order_id",
            (1, 7, 1),
            (1, 7, 2),
            (2, 8, 1),
            (3, None, 3),
        ],
    }
    assert_rows(run("stock_link_conflicts", **tables), [(1, 7, 2, 0), (2, 7, 1, 1)])
    assert_rows(
        run("backfill_sold_times", **tables), [(1, 2, datetime(2024, 1, 1, 9), 2)]
    )


def test_missing_costs_are_listed_and_imputed_with_both_ratios(run):
    prices = [
        (Decimal(10), Decimal(5)),
        (Decimal(30), None),
        (None, None),
        (Decimal(10), Decimal(0)),
    ]
    tables = {
        "products": ["retail_price cost", *prices],
        "inventory_items": ["product_retail_price cost", *prices[1:]],
    }
    assert_rows(run("inventory_without_cost", **tables).select("id"), [(1,), (2,)])
    # Product price-to-cost ratios are 50 / 5 and 20 / 5. Inventory costs sum to zero, so those ratios are undefined.
    expected = [("products", 2, 3.0, 7.5), ("products", 3, None, None)]
    expected += [("inventory_items", row_id, None, None) for row_id in (1, 2)]
    assert_rows(run("impute_cost_paired", **tables), expected)


def test_infer_brand_from_name(run):
    products = [
        "brand name",
        ("Ace",),
        ("ACE",),
        ("Ace",),
        ("Ace & Co",),
        ("Bo",),
        ("--",),
    ]
    products += [
        (None, name) for name in ("Bo for ace-co.", "bo/ACE", "Palace coat --", None)
    ]
    expected = [
        (7, "Ace & Co", True),
        (8, "Ace", True),
        (9, "Unbranded", False),
        (10, "Unbranded", False),
    ]
    assert_rows(run("infer_brand_from_name", products=products), expected)


def test_sentinel_cities_and_postal_code_lookup_coverage(run):
    zip_codes = [
        "column1 column2 column3",
        ("ES", "1", "A"),
        ("ES", "1", "A"),
        ("DE", "1", "B"),
        ("DE", "1", "C"),
    ]
    zip_codes += [("ES", "2", None), (None, "2", "D")]
    users = [
        "city country postal_code",
        *[("null", "Spain", "1")] * 2,
        ("NULL", "Germany", "1"),
    ]
    users += [
        ("Nullarbor", "Spain", "2"),
        ("null ", "spain", None),
        (None, "Spain", "1"),
    ]
    tables = {"zip_codes": zip_codes, "shop_users": users}
    expected_locations = [
        ("1", "null", "Spain", 2, True),
        ("1", "NULL", "Germany", 1, True),
    ]
    expected_locations += [
        ("2", "Nullarbor", "Spain", 1, False),
        (None, "null ", "spain", 1, False),
    ]
    assert_rows(
        run("sentinel_city_locations", **tables).drop("table_name"), expected_locations
    )
    assert_rows(run("ambiguous_postal_codes", **tables), [("1", 2, "DE,ES", 3, 4)])
    expected_coverage = [
        ("Spain", "one_place", 2, 1),
        ("Germany", "several_places", 1, 1),
    ]
    expected_coverage += [
        ("Spain", "no_place", 1, 1),
        ("spain", "unmapped_country", 1, 0),
    ]
    assert_rows(run("city_repair_coverage", **tables), expected_coverage)


def test_fill_city_from_neighbours(run):
    users = [
        "city postal_code state",
        ("", "1", "X"),
        (None, "1", None),
        ("Avon", "1", "X"),
    ]
    events = [
        "id city postal_code state",
        *[(1, "b", "1", "X")] * 3,
        (2, "B", "1", "X"),
        (3, "null", "1", "X"),
    ]
    events += [(4, "b", "1", "Y"), (5, "b", "1", None)]
    filled_df = run("fill_city_from_neighbours", shop_users=users, web_events=events)
    assert_rows(filled_df, [(1, "B", 1, 2), (2, "Unknown", 0, 0)])


def test_sale_price_redundancy(run):
    order_items = [
        "product_id sale_price",
        *[(1, Decimal(5))] * 29,
        *[(1, Decimal("5.01"))] * 70,
        (2, None),
        (9, None),
    ]
    result_df = run(
        "sale_price_redundancy",
        order_items=order_items,
        products=["retail_price", (Decimal(5),), (None,)],
    )
    assert_rows(result_df, [(100, 29, 29)])


def test_duplicate_order_lines_are_detected_inspected_and_reconciled(run):
    tables = {
        "shop_orders": ["num_of_item", (4,), (3,), (None,)],
        "order_items": [
            "order_id product_id",
            (1, 7),
            (1, 7),
            (1, 7),
            (1, 8),
            (2, 7),
            (9, None),
            (9, None),
        ],
    }
    assert_rows(
        run("repeated_order_lines", **tables),
        [(1, 7, 2, 3), (1, 7, 3, 3), (9, None, 2, 2)],
    )
    expected = [
        *[("before", 1, 7, None)] * 3,
        ("before", 1, 8, None),
        ("after", 1, 7, 3),
        ("after", 1, 8, 1),
    ]
    assert_rows(run("inspect_repeated_orders", **tables), expected)
    assert_rows(
        run("reconcile_item_counts", **tables), [(2, 3, 1, 2), (3, None, 0, None)]
    )


def test_denormalized_product_attributes_in_inventory(run):
    inventory = [
        "product_id product_brand product_sku",
        (1, "A", "s"),
        (1, "A", "s"),
        (1, None, "s"),
        (2, "b", None),
    ]
    inventory += [(9, "C", "t"), (None, "D", "u"), (None, "E", "v")]
    tables = {
        "inventory_items": inventory,
        "products": ["brand sku", ("A", "s"), ("B", "t")],
    }
    checks_df = run("inventory_product_dependency", **tables).filter(
        "column_name IN ('product_brand', 'product_sku')"
    )
    assert_rows(
        checks_df, [("product_brand", 3, 1, 3, False), ("product_sku", 3, 0, 0, True)]
    )
    mismatch_counts_df = run("normalize_inventory", **tables)["id", "differing_columns"]
    assert_rows(mismatch_counts_df, enumerate([0, 0, 1, 2, None, None, None], 1))


def test_time_order_violations(run):
    orders = [
        "created_at shipped_at",
        (NOON, "2024-01-01 09:00:00.5"),
        (NOON, NOON),
        (MORNING, NOON),
        (NOON, "soon"),
    ]
    violations_df = run("time_order_violations", shop_orders=orders).filter(
        "compared_rows > 0"
    )
    assert_rows(
        violations_df, [("shop_orders", "created_at", "shipped_at", 3, 1, 3 * 3600 - 1)]
    )


def test_sold_at_alignment(run):
    sold_at_values = [
        "soon",
        MORNING,
        NOON,
        *(f"2024-01-01 {hour}:00:00" for hour in ("08", "13", "10")),
    ]
    alignment_df = run(
        "sold_at_alignment",
        inventory_items=["sold_at", *zip(sold_at_values)],
        shop_orders=["created_at shipped_at", (MORNING, NOON), (None, NOON)],
        order_items=[
            "inventory_item_id order_id",
            *((item_id, 1) for item_id in range(1, 8)),
            (1, 2),
            (3, 2),
            (3, 9),
        ],
    )
    single_row_labels = (
        "no_order_time",
        "at_order",
        "at_shipping",
        "before_order",
        "after_shipping",
        "after_order",
    )
    assert_rows(
        alignment_df,
        [
            (None, "unsold", 2, 0.25),
            *((None, label, 1, 0.125) for label in single_row_labels),
        ],
    )


def test_normalization_loss(run):
    order_items = [
        "order_id product_id sale_price created_at",
        (1, 1, Decimal(4), NOON),
        (9, 1, None, NOON),
    ]
    order_items += [(1, 9, Decimal(3), "2024-02-29 00:00:00")]
    tables = {
        "shop_orders": ["created_at", ("2024-02-01 00:00:00",)],
        "products": ["retail_price", (Decimal(5),)],
    }
    expected = [
        (date(2024, 1, 1), 2, 0, 4, 0, -4),
        (date(2024, 2, 1), 1, 2, 3, 5, 2),
        (None, 0, 1, 0, 5, 5),
    ]
    assert_rows(run("normalization_loss", order_items=order_items, **tables), expected)


def test_products_bought_together(run):
    baskets = {
        1: (7, 7, 8, 9),
        2: (7, 8),
        3: (7, None),
        4: (9,),
        5: (None,),
        None: (7, 9),
    }
    order_items = [
        "order_id product_id",
        *((order, product) for order, basket in baskets.items() for product in basket),
    ]
    assert_rows(
        run("products_bought_together", order_items=order_items),
        [(7, 8, 2, 3, 2, 2 * 4 / (3 * 2))],
    )


def test_duplicate_user_clusters(run):
    users = [
        "email first_name last_name street_address postal_code",
        ("a",),
        (" A ", "É", "B", "C", "1"),
    ]
    users += [
        ("", "é", "b", "c ", "1"),
        ("", "e", "b", "c", "1"),
        (None, "x", "y", "z", ""),
        (None, "x", "y", "z", ""),
    ]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert_rows(run("duplicate_user_clusters", shop_users=users), expected)


def test_brand_spelling_clusters(run):
    brands = [
        "Norvik",
        "Norviks",
        "Norviks",
        "narviks ",
        "Norvi",
        "NORVI",
        "Nrovik",
        None,
    ]
    expected = [
        ("Norvik", 1, "Norviks", 3),
        ("Norviks", 2, "Norviks", 3),
        ("narviks ", 1, "Norviks", 3),
    ]
    expected += [
        ("Norvi", 1, "NORVI", 2),
        ("NORVI", 1, "NORVI", 2),
        ("Nrovik", 1, "Nrovik", 1),
    ]
    assert_rows(
        run("brand_spelling_clusters", products=["brand", *zip(brands)]), expected
    )


def test_signup_cohorts_and_state_monthly_growth(run):
    pre_signup = "2023-12-31 23:59:59"
    next_year = "2025-01-31 00:00:00"
    orders = [
        "user_id created_at status",
        (1, NOON),
        (1, next_year),
        (1, next_year),
        (2, pre_signup, "Cancelled"),
    ]
    tables = {
        "shop_users": [
            "country state created_at",
            *[("United States", "Ohio", MORNING)] * 2,
            ("Spain", "Ohio", ""),
        ],
        "shop_orders": [*orders, (3, NOON)],
        "order_items": [
            "order_id product_id",
            *((order, 1) for order in (1, 2, 3, 3, 4, 5)),
        ],
        "products": ["retail_price", (Decimal(5),)],
    }
    cohort = (date(2024, 1, 1), None)
    assert_rows(
        run("signup_cohorts", **tables),
        [(*cohort, 0, 2, 1, 1, 0.5), (*cohort, 12, 2, 1, 2, 0.5)],
    )
    expected_2024 = [
        ("Ohio", date(2024, month, 1), 5 * (month == 1), 5, None, None)
        for month in range(1, 13)
    ]
    assert_rows(
        run("state_monthly_growth", **tables),
        [*expected_2024, ("Ohio", date(2025, 1, 1), 15, 20, 5, 2.0)],
    )


def test_clean_inventory_uses_single_scan_when_products_fit_broadcast_threshold(
    spark, data_root
):
    plans = {}
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ), watching_writes(plans.setdefault):
        all_jobs()["clean_inventory"](spark, data_root / "sf0.1")
    [plan] = [plan for path, plan in plans.items() if "/inventory_items/" in path]
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Union" not in plan
    )
