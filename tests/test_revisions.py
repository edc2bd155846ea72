"""Tests for comparing releases, reverting cleaning changes and merging duplicate accounts."""

import pytest

from tableprep.operators.integrity import ForeignKey, merge_parents
from tableprep.operators.revisions import compare_versions, revert_changes
from tableprep.plans.cleaning import clean
from tableprep.plans.matching import merge_duplicate_users
from tableprep.plans.repairs import LOGGED_COLUMNS, cleaning_change_log
from tableprep.plans.revisions import compare_releases, undo_cleaning
from tableprep.plans.shop import load_tables
from tableprep.sources.store import TableStore
from tableprep.sources.tables import create_literal_df, select_tables
from tests.support import assert_rows, rows, write_tables


def test_compare_versions_ignores_duplicates_and_type_widening(spark):
    before = [
        (1, "a", 1),
        (1, "a", 1),
        (2, None, 2),
        (3, "c", None),
        (4, "d", 4),
        (None, "", 0),
    ]
    after = [(1, "a", 1), (2, "", 2), (3, "C", 3), (5, None, None), (None, "", 0)]
    assert_rows(
        compare_versions(
            create_literal_df(spark, before, "id int, text string, amount int"),
            create_literal_df(spark, after, "id long, text string, amount long"),
            ["id"],
        ),
        [
            (None, "unchanged", []),
            (1, "unchanged", []),
            (2, "changed", ["text"]),
            (3, "changed", ["amount", "text"]),
            (4, "removed", []),
            (5, "added", []),
        ],
    )


def test_compare_releases_uses_summary_table_key_and_detects_schema_changes(
    spark, tmp_path
):
    def make_sales_df(*table_rows):
        return create_literal_df(
            spark, table_rows, "state string, status string, units int"
        )

    store = TableStore(spark, tmp_path)
    store.publish(
        {
            "regional_sales": make_sales_df(("A", "x", 1), ("A", None, 2)),
            "t": spark.range(2).selectExpr("id", "1 a"),
        }
    )
    store.publish(
        {
            "regional_sales": make_sales_df(("A", "x", 5), ("A", None, 2)),
            "t": spark.range(3).selectExpr("id", "1 b"),
        }
    )
    sales_diff = [
        ("regional_sales", "changed", "units", 1),
        ("regional_sales", "unchanged", "", 1),
    ]
    assert_rows(
        compare_releases(spark, tmp_path),
        [*sales_diff, ("t", "changed", "+b,-a", 2), ("t", "added", "", 1)],
    )


def test_compare_releases_handles_new_dropped_and_keyless_tables(spark, tmp_path):
    def make_sales_df(*table_rows):
        return create_literal_df(spark, table_rows, "state string, units int")

    store = TableStore(spark, tmp_path)
    store.publish(
        {
            "old": spark.range(2),
            "sales": make_sales_df(("A", 1), (None, 2)),
            "reports/any": spark.range(1),
        }
    )
    with pytest.raises(ValueError, match="can't compare"):
        compare_releases(spark, tmp_path)
    draft = store.draft()
    draft.write({"new": spark.range(3), "sales": make_sales_df(("A", 5), (None, 2))})
    draft.drop("old")
    draft.commit()
    sales_diff = [
        ("sales", change, "", 1) for change in ("added", "removed", "unchanged")
    ]
    assert_rows(
        compare_releases(spark, tmp_path),
        [("old", "removed", "", 2), ("new", "added", "", 3), *sales_diff],
    )


def test_revert_changes_preserves_later_updates_and_duplicates(spark):
    table_rows = [
        (1, "Unknown"),
        (1, "Unknown"),
        (2, "Avon"),
        (3, "Unknown"),
        (4, None),
    ]
    change_log = [
        (1, "city", "null", "Unknown"),
        (2, "city", "null", "Unknown"),
        (3, "name", None, "Unknown"),
    ]
    reverted_df = revert_changes(
        create_literal_df(spark, table_rows, "id int, city string"),
        create_literal_df(
            spark,
            change_log,
            "id int, column_name string, old_value string, new_value string",
        ),
        ["city"],
    )
    assert_rows(reverted_df, [(1, "null"), (1, "null"), *table_rows[2:]])


def test_undo_cleaning_by_rule_restores_raw_values(spark, odd_dir, tmp_path):
    raw_tables = load_tables(spark, odd_dir)
    store = TableStore(spark, tmp_path)
    store.publish(select_tables(clean(raw_tables), LOGGED_COLUMNS))
    change_log_df = cleaning_change_log(spark, odd_dir, tmp_path)
    with pytest.raises(ValueError, match="unknown rules"):
        undo_cleaning(spark, tmp_path, ["guess"])

    changed_df = undo_cleaning(spark, tmp_path, ["override"]).filter(
        "change != 'unchanged'"
    )
    assert_rows(
        changed_df,
        [
            (
                "products",
                "changed",
                "brand",
                change_log_df.filter("rule_name = 'override'").count(),
            )
        ],
    )
    undo_cleaning(spark, tmp_path)
    for name, columns in LOGGED_COLUMNS.items():
        assert rows(store.current()[name].select("id", *columns)) == rows(
            raw_tables[name].select("id", *columns)
        )


def test_merge_parents_remaps_foreign_keys_including_self_references(spark):
    tables = {
        "people": create_literal_df(
            spark, [(1, None), (2, None), (3, 2)], "id int, boss int"
        ),
        "gifts": create_literal_df(
            spark, [(2, 3), (3, 2), (None, 9)], "giver int, taker int"
        ),
    }
    references = [("people", "boss"), ("gifts", "giver"), ("gifts", "taker")]
    id_mapping_df = create_literal_df(spark, [(2, 1)], "id int, survivor_id int")
    merged_tables = merge_parents(
        tables,
        [ForeignKey(*ref, "people") for ref in references],
        "people",
        id_mapping_df,
    )
    assert_rows(merged_tables["people"], [(1, None), (3, 1)])
    assert_rows(merged_tables["gifts"], [(1, 3), (3, 1), (None, 9)])


def test_merge_duplicate_users_reassigns_child_rows_and_keeps_audit_record(
    spark, tmp_path
):
    # Synthetic accounts: the first two have the same email after normalization.
    emails = {1: "ann@example.test", 2: " ANN@example.test", 3: None}
    tables = {
        "shop_users": [
            {"id": user_id, "email": email} for user_id, email in emails.items()
        ],
        "shop_orders": [
            {"id": order_id, "user_id": user_id}
            for order_id, user_id in enumerate([1, 2, 3, 9, None])
        ],
        "web_events": [{"id": 1, "user_id": 2}] * 2,
    }
    store = TableStore(spark, tmp_path / "store")
    assert_rows(
        merge_duplicate_users(
            spark, write_tables(tmp_path / "shop", tables), store.root
        ),
        [(2, 1, 1, 0, 2)],
    )
    assert merge_duplicate_users(spark, store.root, store.root).isEmpty()

    release = store.current()
    assert_rows(release["shop_users"].select("id"), [(1,), (3,)])
    assert_rows(
        release["shop_orders"].select("id", "user_id"), enumerate([1, 1, 3, 9, None])
    )
    assert_rows(release["web_events"].select("user_id"), [(1,), (1,)])
    assert_rows(
        release["reports/merged_users"].select("id", "email", "survivor_id"),
        [(2, emails[2], 1)],
    )
