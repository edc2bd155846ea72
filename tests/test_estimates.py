"""Test that approximation and sampling jobs stay within tolerance of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tableprep.plans import (
    matching,
    matching_sql,
    profiling,
    profiling_sql,
    sampling,
    visits,
    visits_sql,
)
from tableprep.sources.store import TableStore
from tests.support import query_duckdb, rows


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def index_by_key(table_rows, key_length):
    rows_by_key = {row[:key_length]: row[key_length:] for row in table_rows}
    assert len(rows_by_key) == len(table_rows)
    return rows_by_key


def exact(data_dir, query, key_length):
    return index_by_key(query_duckdb(data_dir, query), key_length)


def test_column_cardinality(spark, folder):
    estimates = index_by_key(
        rows(profiling.approx_column_cardinality(spark, folder)), 2
    )
    expected = exact(folder, profiling_sql.EXACT_COLUMN_CARDINALITY, 2)
    assert estimates.keys() == expected.keys()
    for column, (non_null_count, distinct_count) in expected.items():
        assert estimates[column][0] == non_null_count >= estimates[column][1]
        assert abs(estimates[column][1] - distinct_count) <= max(
            0.05 * distinct_count, 2
        )


def test_sessions_by_state(spark, folder):
    estimates = index_by_key(rows(visits.approx_sessions_by_state(spark, folder)), 2)
    expected = exact(folder, visits_sql.EXACT_SESSIONS_BY_STATE, 2)
    assert estimates.keys() == expected.keys()
    for key, (event_count, session_count) in expected.items():
        assert estimates[key][0] == event_count
        assert abs(estimates[key][1] - session_count) <= max(0.05 * session_count, 2)


def test_time_to_purchase_percentiles(spark, folder):
    estimates = index_by_key(rows(visits.approx_time_to_purchase(spark, folder)), 2)
    durations = dict(query_duckdb(folder, visits_sql.SORTED_TIMES_TO_PURCHASE))
    assert estimates.keys() == {
        (source, percentile) for source in durations for percentile in (50, 90, 99)
    }
    for (source, percentile), (count, seconds) in estimates.items():
        min_rank = bisect_left(durations[source], seconds) + 1
        max_rank = bisect_right(durations[source], seconds)
        assert count == len(durations[source]) and min_rank <= max_rank
        assert (
            min_rank - count / 100 - 1
            <= count * percentile / 100
            <= max_rank + count / 100 + 1
        )


def test_frequent_foreign_keys(spark, folder):
    estimates = index_by_key(rows(profiling.frequent_foreign_keys(spark, folder)), 3)
    expected = exact(folder, profiling_sql.FOREIGN_KEY_FREQUENCIES, 3)
    assert estimates.keys() >= {
        key
        for key, (non_null_count, count) in expected.items()
        if count >= 0.01 * non_null_count
    }
    for key, (non_null_count, estimate) in estimates.items():
        assert (
            expected[key][0] == non_null_count
            and expected[key][1] >= 0.005 * non_null_count
        )
        assert abs(estimate - expected[key][1]) <= 0.005 * non_null_count


def test_similar_product_listings(spark, folder):
    matches = index_by_key(rows(matching.similar_product_listings(spark, folder)), 1)
    expected_pairs = exact(folder, matching_sql.ALL_SIMILAR_PRODUCT_PAIRS, 2)
    assert matches.keys() == {pair[:1] for pair in expected_pairs}
    assert all(
        expected_pairs[later_id, earlier_id] == (similarity,)
        for (later_id,), (earlier_id, similarity) in matches.items()
    )


def test_sample_includes_all_rows_of_sampled_users_and_referenced_rows(
    spark, folder, tmp_path
):
    sampled_users = rows(sampling.sample_consistent_database(spark, folder, tmp_path))
    all_users = query_duckdb(
        folder,
        """SELECT id, (SELECT count(*) FROM shop_orders WHERE user_id = u.id),
            (SELECT count(*) FROM order_items l JOIN shop_orders o ON o.id = l.order_id WHERE o.user_id = u.id),
            (SELECT count(*) FROM web_events WHERE user_id = u.id)
        FROM shop_users u""",
    )
    assert sampled_users and set(sampled_users) <= set(all_users)
    assert abs(len(sampled_users) - len(all_users) / 10) <= 1.5 * math.sqrt(
        len(all_users)
    )
    assert rows(sampling.sample_consistent_database(spark, folder)) == sampled_users

    sampled_tables = TableStore(spark, tmp_path).current()

    def get_distinct_values(table, column):
        return set(rows(sampled_tables[table].select(column)))

    referenced_ids = {
        "inventory_items": get_distinct_values("order_items", "inventory_item_id"),
        "products": get_distinct_values("order_items", "product_id")
        | get_distinct_values("inventory_items", "product_id"),
    }
    for table, ids in referenced_ids.items():
        assert get_distinct_values(table, "id") == ids & set(
            query_duckdb(folder, f"SELECT id FROM {table}")
        )
    assert sampled_tables["reports/sample_keys"].count() == 8
