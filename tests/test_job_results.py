"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from tableprep.jobs import all_jobs
from tableprep.session import session_settings
from tests.support import assert_matches_sql, get_physical_plan, watching_writes

# These jobs read text files rather than the shop tables; test_sources covers them.
FILE_IMPORTS = (
    "import_source_tables",
    "import_postal_directory",
    "import_brand_overrides",
)
# These jobs read table store releases; test_revisions covers them.
STORE_JOBS = ("compare_releases", "undo_cleaning")
JOBS = {
    name: run
    for name, run in all_jobs().items()
    if name not in FILE_IMPORTS + STORE_JOBS
}

# These jobs have no SQL equivalent; test_estimates, test_learning and test_stored_jobs check their results.
JOBS_WITHOUT_SQL = {
    *(
        name
        for name, run in JOBS.items()
        if name.startswith("approx_") or run.__module__.endswith(".learning")
    ),
    "frequent_foreign_keys",
    "propose_third_normal_form",
    "sample_consistent_database",
    "similar_product_listings",
}
SQL_STATEMENTS = {
    name: getattr(import_module(f"{run.__module__}_sql"), name.upper())
    for name, run in JOBS.items()
    if name not in JOBS_WITHOUT_SQL
}
ORDERED_JOBS = [
    "session_sequence_audit",
    "paths_to_purchase",
    "purchase_chance_by_page",
    "conversion_funnel",
    "match_purchases_to_orders",
    "revenue_by_last_touch",
]
LOOKUP_JOBS = [
    "clean_products",
    "clean_inventory",
    "clean_users",
    "clean_events",
    "cleaning_change_log",
    "stream_clean_events",
]


def assert_built_in_and_keyed(label: str, plan: str) -> None:
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    ), label


@pytest.fixture(scope="module", params=["odd", "sf0.01", "empty"])
def shop(request, spark, data_root):
    """Yield the data directory and a future per selected job. Jobs mostly wait on small inputs, so four run at once."""
    data_dir = (
        str(data_root / "sf0.01")
        if request.param == "sf0.01"
        else request.getfixturevalue(f"{request.param}_dir")
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_jobs = [
        case["name"] for case in cases if case.get("shop") == request.param
    ]
    # Many jobs return a stored table whose plan is only a scan, so check the plans of their writes too.
    write_checks = (
        watching_writes(assert_built_in_and_keyed)
        if request.param == "odd"
        else nullcontext()
    )
    with write_checks, ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(JOBS[name], spark, data_dir) for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_uses_built_in_operators_and_matches_reference_sql(shop, name):
    data_dir, futures = shop
    result = futures[name].result()
    assert_built_in_and_keyed(name, get_physical_plan(result))
    if name in SQL_STATEMENTS:
        assert_matches_sql(result, data_dir, SQL_STATEMENTS[name])
    else:
        result.write.format("noop").mode("append").save()


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_splitting_hot_keys_into_blocks_preserves_results(
    spark, odd_dir, tiny_blocks, name
):
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", LOOKUP_JOBS)
def test_disabling_auto_broadcast_preserves_results(spark, odd_dir, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])
