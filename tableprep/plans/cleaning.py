"""Clean the raw tables: fill missing costs, names and brands, replace placeholder cities, and parse timestamps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.text import is_sentinel, recode
from tableprep.jobs import job
from tableprep.operators.cleaning import (
    fill_constant,
    fill_from_lookup,
    fill_from_overrides,
    fill_from_parent,
    find_sentinels,
    impute_by_ratio,
    invalid_times,
    replace_sentinel,
)
from tableprep.operators.constraints import require_empty
from tableprep.operators.frames import aggregate_columns, union_with_label
from tableprep.operators.integrity import drop_table_or_column
from tableprep.plans.audits import audit_sold_at
from tableprep.plans.shop import (
    CLEANING_LOOKUPS,
    DIRTY_TABLES,
    SOURCE_KEYS,
    load_tables,
    get_postal_directory,
    get_string_timestamp_columns,
    with_parsed_timestamps,
)
from tableprep.session import run_concurrently
from tableprep.sources.scratch import materialize
from tableprep.sources.store import TableStore
from tableprep.sources.tables import Tables, select_tables

# Default values for names, brands and cities that can't be resolved.
UNNAMED = "Unnamed"
UNBRANDED = "Unbranded"
UNKNOWN_CITY = "Unknown"

# Countries covered by the city lookup: name in the users table -> code in the postal directory.
COUNTRY_CODES = {"United States": "US", "Spain": "ES", "Brasil": "BR", "Germany": "DE"}

# The price column used to impute missing costs in each table.
PRICE_COLUMNS = {"products": "retail_price", "inventory_items": "product_retail_price"}

# The columns in which cleaning fills nulls.
_FILLED_COLUMNS = {
    "products": ("cost", "name", "brand"),
    "inventory_items": ("cost", "product_name", "product_brand"),
}


def clean(tables: Tables) -> dict[str, DataFrame]:
    """Apply all repairs to the dirty tables without dropping rows. Inventory is skipped if already retired."""
    return {
        "products": repair_products(tables),
        **(
            {"inventory_items": repair_inventory(tables)}
            if "inventory_items" in tables
            else {}
        ),
        "shop_users": repair_users(tables),
        "shop_orders": with_parsed_timestamps(tables["shop_orders"]),
        "order_items": with_parsed_timestamps(tables["order_items"]),
        "web_events": repair_events(tables),
    }


def repair_products(tables: Tables) -> DataFrame:
    """Fill missing product costs, names and brands."""
    products = impute_by_ratio(tables["products"], "cost", PRICE_COLUMNS["products"])
    return fill_product_texts(products, tables["brand_overrides"])


def fill_product_texts(products: DataFrame, brand_overrides: DataFrame) -> DataFrame:
    """Fill missing product names and brands."""
    with_names = fill_constant(products, {"name": UNNAMED})
    return fill_from_overrides(
        with_names, "brand", brand_overrides, {"product_id": "id"}, UNBRANDED
    )


def repair_inventory(tables: Tables) -> DataFrame:
    """Impute costs from inventory's own price ratio, fill names and brands from products, and parse timestamps."""
    inventory = impute_by_ratio(
        tables["inventory_items"], "cost", PRICE_COLUMNS["inventory_items"]
    )
    column_mapping = {"product_name": "name", "product_brand": "brand"}
    # The planner greatly overestimates join output size. Materialize the lookup so it is broadcast if it fits.
    products = materialize(
        repair_products(tables).select("id", *column_mapping.values())
    )
    return fill_from_parent(
        with_parsed_timestamps(inventory),
        products,
        {"id": "product_id"},
        column_mapping,
    )


def repair_users(tables: Tables) -> DataFrame:
    """Replace placeholder cities in users and parse the sign-up timestamp."""
    with_cities = look_up_user_cities(
        tables["shop_users"], get_postal_directory(tables)
    )
    return with_parsed_timestamps(replace_sentinel(with_cities, "city", UNKNOWN_CITY))


def repair_events(tables: Tables) -> DataFrame:
    """Replace placeholder cities in events and parse the event timestamp."""
    with_cities = look_up_event_cities(
        tables["web_events"], get_postal_directory(tables)
    )
    return with_parsed_timestamps(replace_sentinel(with_cities, "city", UNKNOWN_CITY))


def look_up_user_cities(users: DataFrame, directory: DataFrame) -> DataFrame:
    """Replace placeholder cities by postal code and country, since postal codes aren't unique across countries."""
    join_keys = {
        "country_code": recode("country", COUNTRY_CODES),
        "postal_code": "postal_code",
    }
    return fill_from_lookup(users, directory, "city", "place_name", join_keys)


def look_up_event_cities(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Replace placeholder cities by postal code and state, since events have no country column."""
    return fill_from_lookup(
        events, directory, "city", "place_name", ["postal_code", "state"]
    )


def list_invalid_times(raw_tables: Tables) -> DataFrame:
    """List timestamps that parse to null: ``table_name``, the row's ``id``, ``column_name`` and ``value``."""
    return union_with_label(
        {
            name: invalid_times(df, get_string_timestamp_columns(df))
            for name, df in raw_tables.items()
            if get_string_timestamp_columns(df)
        }
    )


def require_no_placeholder_cities(tables: Tables) -> None:
    """Raise ``CheckFailed`` if any table still contains a placeholder city."""
    cities_by_table = {
        name: df.select("city") for name, df in tables.items() if "city" in df.columns
    }
    if cities_by_table:
        require_empty(
            find_sentinels(union_with_label(cities_by_table), "city", ["table_name"]),
            "placeholder cities remain",
        )


@job
def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing product costs, names and brands, and publish the table."""
    tables = load_tables(spark, data_dir)
    return _publish_cleaned(tables, "products", repair_products(tables), output_dir)


@job
def clean_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fill missing inventory costs, product names and brands, parse timestamps, and publish the table."""
    tables = load_tables(spark, data_dir)
    return _publish_cleaned(
        tables, "inventory_items", repair_inventory(tables), output_dir, strict
    )


@job
def clean_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Repair users' placeholder cities from the postal directory, parse timestamps, and publish the table."""
    tables = load_tables(spark, data_dir)
    return _publish_cleaned(
        tables, "shop_users", repair_users(tables), output_dir, strict
    )


@job
def clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the four order timestamp columns and publish the table.

    Invalid timestamps become null and are listed in a separate report. With ``strict``, they fail the job before
    anything is written. The other cleaning jobs behave the same way.
    """
    tables = load_tables(spark, data_dir)
    return _publish_cleaned(
        tables,
        "shop_orders",
        with_parsed_timestamps(tables["shop_orders"]),
        output_dir,
        strict,
    )


@job
def clean_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the four order line timestamp columns and publish the table."""
    tables = load_tables(spark, data_dir)
    return _publish_cleaned(
        tables,
        "order_items",
        with_parsed_timestamps(tables["order_items"]),
        output_dir,
        strict,
    )


@job
def clean_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Repair the event log's placeholder cities, parse timestamps, and publish the table."""
    tables = load_tables(spark, data_dir)
    return _publish_cleaned(
        tables, "web_events", repair_events(tables), output_dir, strict
    )


@job
def clean_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair all six dirty tables in one release, and report what was repaired in each column.

    Inventory is cleaned only for auditing. Its sale timestamps are unreliable, so the release includes the audit but
    omits the table and the order lines' foreign key to it. An interrupted run resumes, skipping completed tables.
    """
    tables = load_tables(spark, data_dir)
    draft = TableStore(spark, output_dir).draft(
        f"clean-{tables.fingerprint(DIRTY_TABLES + CLEANING_LOOKUPS)}"
    )
    repaired = clean(tables)
    release_tables, _ = drop_table_or_column(
        repaired, SOURCE_KEYS, "inventory_items", cascade=True
    )
    invalid_timestamps = list_invalid_times(select_tables(tables, DIRTY_TABLES))
    writes = {
        "released": partial(
            draft.write, {**release_tables, "reports/invalid_times": invalid_timestamps}
        ),
        "stock": partial(draft.stage, "inventory_items", repaired["inventory_items"]),
    }
    written = run_concurrently(spark, writes)
    cleaned_tables = select_tables(
        {**written["released"], "inventory_items": written["stock"]}, DIRTY_TABLES
    )

    # Cleaning doesn't modify keys, so the audit can read the inventory foreign key from the raw order lines.
    audit = audit_sold_at({**cleaned_tables, "order_items": tables["order_items"]})
    reports = {
        "reports/inventory_sold_at": audit,
        "reports/repairs": repair_report(tables, cleaned_tables),
    }
    final_tasks = {
        "reports": partial(draft.write, reports),
        "cities": partial(require_no_placeholder_cities, cleaned_tables),
    }
    run_concurrently(spark, final_tasks)
    draft.drop("inventory_items")
    return draft.commit()["reports/repairs"]


def repair_report(raw_tables: Tables, cleaned_tables: Tables) -> DataFrame:
    """Report each cleaned column's ``row_count``, how many values were ``repaired``, how many of those were
    ``defaulted``, and the remaining ``null_count``.

    Cleaning never modifies a valid value, so ``repaired`` and ``defaulted`` are differences between the counts
    before and after cleaning. This avoids joining the raw and cleaned tables.
    """
    count_dfs = []
    for tables, is_cleaned in ((raw_tables, False), (cleaned_tables, True)):
        counts_by_table = {
            name: _count_valid_cells(
                tables[name], name, get_string_timestamp_columns(raw_tables[name])
            )
            for name in cleaned_tables
        }
        count_dfs.append(
            union_with_label(counts_by_table).withColumn(
                "is_cleaned", F.lit(is_cleaned)
            )
        )
    return (
        count_dfs[0]
        .unionByName(count_dfs[1])
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("max(cells) AS row_count"),
            F.expr("sum(if(is_cleaned, usable, -usable)) AS repaired"),
            F.expr("sum(if(is_cleaned, defaults, -defaults)) AS defaulted"),
            F.expr("max(if(is_cleaned, cells - usable, 0)) AS null_count"),
        )
    )


def _count_valid_cells(df: DataFrame, table: str, times: list[str]) -> DataFrame:
    row_count = F.count("*")
    zero = F.lit(0)
    unparsed_columns = get_string_timestamp_columns(df)
    counts = {
        column: [
            row_count,
            zero if column in unparsed_columns else F.count(column),
            zero,
        ]
        for column in times
    }
    for column in _FILLED_COLUMNS.get(table, ()):
        is_default = F.col(column).isin(UNNAMED, UNBRANDED, UNKNOWN_CITY)
        counts[column] = [
            row_count,
            F.count(column),
            zero if column == "cost" else F.count_if(is_default),
        ]
    if "city" in df.columns:
        counts["city"] = [
            row_count,
            F.count_if(~is_sentinel("city")),
            F.count_if(F.col("city") == UNKNOWN_CITY),
        ]
    return aggregate_columns(df, ["cells", "usable", "defaults"], counts)


def _publish_cleaned(
    raw_tables: Tables,
    name: str,
    cleaned_df: DataFrame,
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    release_tables = {name: cleaned_df}
    if get_string_timestamp_columns(raw_tables[name]):
        invalid_timestamps = release_tables[f"reports/invalid_times_in_{name}"] = (
            list_invalid_times(select_tables(raw_tables, [name]))
        )
        if strict:
            require_empty(invalid_timestamps, f"{name} has invalid times")
    return TableStore(cleaned_df.sparkSession, output_dir).publish(
        release_tables, [require_no_placeholder_cities]
    )[name]
