"""Jobs on the published warehouse: incremental refresh and a denormalized sales mart for dashboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.jobs import job
from tableprep.operators.cleaning import ratio_estimate
from tableprep.operators.constraints import validate
from tableprep.operators.frames import union_all
from tableprep.operators.integrity import ForeignKey
from tableprep.operators.joins import join_lookup
from tableprep.operators.quarantine import find_orphan_rows
from tableprep.plans.cleaning import fill_product_texts
from tableprep.plans.dimensions import extend_dimensions_and_encode
from tableprep.plans.incremental import (
    accept_newer,
    accept_product_lines,
    apply_batches,
)
from tableprep.plans.normalization import require_all_units
from tableprep.plans.shop import (
    DIMENSION_COLUMNS,
    LINE_KEY,
    LINE_ORDER_FK,
    LINE_PRODUCT_FK,
    MARGIN_TYPE,
    MONEY_TYPE,
    ORDER_USER_FK,
    ORDER_VERSION_COLUMNS,
    PRODUCT_CENTER_FK,
    SALES_MART_TABLE,
    get_declared_keys,
    load_tables,
    with_dimension_names,
    with_parsed_timestamps,
)
from tableprep.plans.warehouse import (
    REFRESH_REPORT,
    is_warehouse,
    get_or_build_warehouse,
)
from tableprep.session import run_concurrently
from tableprep.sources.store import Draft, Release, TableStore
from tableprep.sources.tables import Tables


@job
def build_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized sales table that dashboards can slice by time, region, traffic source and product.

    All values come from a single warehouse release: the one in ``data_dir``, or else the one in ``output_dir``, which
    is built first if missing. The table is published only if its units sold reconcile with the order lines.
    """
    store = TableStore(spark, output_dir)
    source_tables = load_tables(spark, data_dir)
    warehouse = (
        source_tables
        if is_warehouse(source_tables)
        else get_or_build_warehouse(store, source_tables)
    )
    lines = warehouse["order_items"].dropna(subset=list(LINE_KEY))
    user_cols = ["country", "state", "traffic_source"]
    product_cols = ["distribution_center_id", "department", "category", "brand"]
    users = with_dimension_names(warehouse, "shop_users", "traffic_source").select(
        "id", *user_cols
    )
    orders = warehouse["shop_orders"].select(
        "id", "user_id", "status", F.to_date("created_at").alias("order_date")
    )
    products = with_dimension_names(
        warehouse, "products", *DIMENSION_COLUMNS["products"]
    )
    joined = join_lookup(
        lines,
        join_lookup(orders, users, {"id": "user_id"}),
        {"id": "order_id"},
        "inner",
    )
    joined = join_lookup(
        joined,
        products.select("id", *product_cols, "retail_price", "cost"),
        {"id": "product_id"},
        "inner",
    )
    sales = joined.select(
        *(*LINE_KEY, *orders.columns[1:], *user_cols, *product_cols, "quantity"),
        F.expr("quantity * retail_price").cast(MONEY_TYPE).alias("revenue"),
        F.expr("quantity * (retail_price - cost)").cast(MARGIN_TYPE).alias("margin"),
    )

    def reconcile_units(written: Tables) -> None:
        require_all_units(
            {"order_items": lines}, {"order_items": written[SALES_MART_TABLE]}
        )

    return store.publish(
        {SALES_MART_TABLE: sales},
        [reconcile_units],
        sales_mart_of_release=warehouse.number,
    )[SALES_MART_TABLE]


@job
def refresh_shop_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each new batch of product exports and order changes to the warehouse as one validated release.

    The warehouse in ``output_dir`` is built first if missing. Orphaned rows are quarantined, and restored when their
    parent row reappears. Only changed rows and the quarantine tables are written. Returns row counts and revenue
    for every release, where release 0 is the warehouse before the first batch.
    """
    source_tables = load_tables(spark, data_dir)
    store = TableStore(spark, output_dir)
    key_constraints = get_declared_keys(get_or_build_warehouse(store, source_tables))
    exports = source_tables["product_export_lines"]
    updates = source_tables["order_updates"]

    def append_metrics(draft: Draft, release_no: int) -> None:
        draft.append(
            REFRESH_REPORT,
            _compute_release_metrics(draft).select(
                F.lit(release_no).alias("release_no"), "*"
            ),
        )

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        lines, changes = (
            batch.dropna(subset=feed.columns[0]).select(feed.columns)
            for feed in (exports, updates)
        )
        parent_merges = {
            "products": partial(
                _merge_products, draft, lines, source_tables["brand_overrides"]
            ),
            "shop_orders": partial(_merge_orders, draft, changes),
        }
        _reconcile_line_quarantine(draft, run_concurrently(spark, parent_merges))
        release_no = len(draft.notes["warehouse_batches"]) + 1
        run_concurrently(
            spark,
            {
                "keys": partial(validate, draft, key_constraints),
                "report": partial(append_metrics, draft, release_no),
            },
        )

    batches = exports.unionByName(updates, allowMissingColumns=True)
    return apply_batches(
        store, "warehouse", batches, partial(append_metrics, release_no=0), merge_batch
    )[REFRESH_REPORT]


def _merge_products(draft: Draft, lines: DataFrame, overrides: DataFrame) -> DataFrame:
    exported = accept_product_lines(draft, lines).drop("line_id", "batch_no")
    valid_rows = fill_product_texts(
        _validate_incoming_rows(
            draft, PRODUCT_CENTER_FK, exported, exported.select("id")
        ),
        overrides,
    )
    # Impute from the stored products' cost-to-price ratio, because a batch is too small to estimate it.
    imputed_cost = ratio_estimate(draft["products"], "cost", "retail_price").try_cast(
        valid_rows.schema["cost"].dataType
    )
    cleaned = draft.stage(
        "cleaned_products",
        valid_rows.withColumn("cost", F.coalesce("cost", imputed_cost)),
    )
    encoded = extend_dimensions_and_encode(draft, "products", cleaned)
    return _replace(draft, "products", encoded, exported.select("id"))


def _merge_orders(draft: Draft, changes: DataFrame) -> DataFrame:
    accepted = accept_newer(
        draft, "order", changes, "order_id", ORDER_VERSION_COLUMNS
    ).withColumnRenamed("order_id", "id")
    valid_rows = _validate_incoming_rows(
        draft,
        ORDER_USER_FK,
        accepted.filter("change_type != 'delete'"),
        accepted.select("id"),
    )
    return _replace(
        draft, "shop_orders", with_parsed_timestamps(valid_rows), accepted.select("id")
    )


def _validate_incoming_rows(
    draft: Draft, foreign_key: ForeignKey, incoming: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Check the foreign key on incoming raw and unchanged quarantined rows; quarantine orphans and return the rest."""
    quarantine_table = f"quarantine/{foreign_key.child_table}"
    quarantined = (
        draft[quarantine_table].drop("failed_keys").join(changed_ids, "id", "anti")
    )
    candidates = quarantined.unionByName(incoming.select(quarantined.columns))
    [orphans] = draft.write(
        {quarantine_table: find_orphan_rows(candidates, [foreign_key], draft, {})}
    ).values()
    return candidates.join(orphans, "id", "anti")


def _replace(
    draft: Draft, table: str, valid_rows: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Upsert ``valid_rows``, delete the remaining ``changed_ids``, and return the deleted ids."""
    deleted_ids = draft.stage(
        f"gone_from_{table}", changed_ids.join(valid_rows, "id", "anti")
    )
    rows = valid_rows.select(draft[table].columns)
    draft.upsert(
        table,
        rows.unionByName(deleted_ids.withColumn("gone", F.lit(True)), True),
        ["id"],
        delete="gone",
    )
    return deleted_ids


def _reconcile_line_quarantine(draft: Draft, deleted_parent_ids: Tables) -> None:
    """Quarantine order lines whose parent was deleted, and restore quarantined lines whose parents now exist.

    Lines with the same order and product always move together, so a restored line never collides with a stored one.
    """
    foreign_keys = (LINE_ORDER_FK, LINE_PRODUCT_FK)
    quarantine_table = "quarantine/order_items"
    stored = draft["order_items"]
    flagged = stored
    for fk in foreign_keys:
        delete_flags = deleted_parent_ids[fk.parent_table].withColumn(
            f"lost_{fk.child_column}", F.lit(True)
        )
        flagged = join_lookup(flagged, delete_flags, {"id": fk.child_column})
    new_orphans = draft.stage(
        "leaving_lines",
        flagged.filter("lost_order_id OR lost_product_id").select(stored.columns),
    )

    # Lines quarantined by the initial build are not aggregated, so each counts as one unit.
    candidates = (
        draft[quarantine_table]
        .drop("failed_keys")
        .unionByName(new_orphans, True)
        .fillna({"quantity": 1})
    )
    quarantined_parents = {
        fk.parent_table: draft[f"quarantine/{fk.parent_table}"] for fk in foreign_keys
    }
    [orphans] = draft.write(
        {
            quarantine_table: find_orphan_rows(
                candidates, foreign_keys, draft, quarantined_parents
            )
        }
    ).values()
    restored = candidates.join(orphans, "id", "anti").groupBy(*LINE_KEY)
    restored = restored.agg(
        F.min("id").alias("id"), F.sum("quantity").cast("int").alias("quantity")
    )
    _replace(draft, "order_items", restored, new_orphans.select("id"))


def _compute_release_metrics(release: Release) -> DataFrame:
    lines = join_lookup(
        release["order_items"],
        release["products"].select("id", "retail_price"),
        {"id": "product_id"},
    )
    cancelled_ids = release["shop_orders"].filter("status = 'Cancelled'").select("id")
    quarantine_dfs = [
        release[f"quarantine/{name}"]
        for name in ("products", "shop_orders", "order_items")
    ]
    tables_to_count = {
        "product": "products",
        "order": "shop_orders",
        "line": "order_items",
        "brand": "brands",
    }
    metrics = {
        **{
            f"{entity}_rows": release[name].agg(F.count("*"))
            for entity, name in tables_to_count.items()
        },
        "quarantined_rows": union_all(map(_select_units, quarantine_dfs)).agg(
            total("units")
        ),
        "revenue": join_lookup(lines, cancelled_ids, {"id": "order_id"}, "anti").agg(
            total(F.expr("quantity * retail_price"), MONEY_TYPE)
        ),
    }
    return release.spark.range(0, 1, 1, 1).select(
        *(metric.scalar().alias(name) for name, metric in metrics.items())
    )


def _select_units(rows: DataFrame) -> DataFrame:
    return rows.select(
        (F.col("quantity") if "quantity" in rows.columns else F.lit(1)).alias("units")
    )
