"""Jobs that audit data repairs: missing and invalid values, change logs, coverage and alternative strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.text import is_sentinel, recode
from tableprep.jobs import job
from tableprep.operators.audits import find_ambiguous_keys, rows_with_nulls
from tableprep.operators.cleaning import (
    fill_from_overrides,
    find_sentinels,
    infer_from_text,
    ratio_estimate,
)
from tableprep.operators.duplicates import deduplicate, most_common
from tableprep.operators.frames import union_with_label, union_all
from tableprep.operators.joins import join_lookup
from tableprep.plans.audits import get_ordered_inventory
from tableprep.plans.cleaning import (
    COUNTRY_CODES,
    PRICE_COLUMNS,
    UNBRANDED,
    UNKNOWN_CITY,
    UNNAMED,
    list_invalid_times,
    look_up_event_cities,
    look_up_user_cities,
)
from tableprep.plans.shop import DIRTY_TABLES, load_tables, get_postal_directory
from tableprep.sources.store import TableStore
from tableprep.sources.tables import select_tables

CHANGE_LOG_TABLE = "reports/cleaning_changes"

# Columns tracked in the change log, and the rule names it records.
LOGGED_COLUMNS = {
    "products": ("name", "brand"),
    "shop_users": ("city",),
    "web_events": ("city",),
}
REPAIR_RULES = ("default", "lookup", "override")


@job
def inventory_without_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inventory items with a null cost for review before imputation."""
    return rows_with_nulls(load_tables(spark, data_dir)["inventory_items"], ["cost"])


@job
def invalid_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable source timestamps so they can be corrected before cleaning sets them to null."""
    return list_invalid_times(
        select_tables(load_tables(spark, data_dir), DIRTY_TABLES)
    ).distinct()


@job
def impute_cost_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing costs with both the standard and complete-case ratios to show the standard ratio's bias."""
    tables = load_tables(spark, data_dir)
    estimates = {
        name: rows_with_nulls(tables[name], ["cost"]).select(
            "id",
            ratio_estimate(tables[name], "cost", price_column, "all").alias(
                "cost_standard"
            ),
            ratio_estimate(tables[name], "cost", price_column, "paired").alias(
                "cost_paired"
            ),
        )
        for name, price_column in PRICE_COLUMNS.items()
    }
    return union_with_label(estimates)


@job
def backfill_sold_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose ``sold_at`` for inventory that was shipped but never marked sold, as an alternative to retiring it.

    Uses the creation time of the item's earliest shipped order. ``shipped_lines`` above 1 marks an ambiguous match.
    """
    unsold_inventory = get_ordered_inventory(load_tables(spark, data_dir)).filter(
        F.col("sold_at").isNull()
    )
    shipped_lines = unsold_inventory.dropna(
        subset=["created_at", "shipped_at"]
    ).selectExpr("inventory_item_id", "order_id", "created_at AS sold_at")
    return deduplicate(
        shipped_lines,
        ["inventory_item_id"],
        ["sold_at", "order_id"],
        count_as="shipped_lines",
    )


@job
def infer_brand_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing brands by matching product names against the brands of other products."""
    return infer_from_text(
        load_tables(spark, data_dir)["products"], "brand", "name", UNBRANDED
    )


@job
def sentinel_city_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentinel city values by location; ``area`` is the country for users and the state for events."""
    tables = load_tables(spark, data_dir)
    area_columns = {"shop_users": "country", "web_events": "state"}
    locations = {
        name: tables[name].selectExpr("postal_code", "city", f"{column} AS area")
        for name, column in area_columns.items()
    }
    return find_sentinels(
        union_with_label(locations), "city", ["table_name", "postal_code", "area"]
    ).select(
        "table_name",
        "postal_code",
        "city",
        "area",
        "row_count",
        is_sentinel("city", "exact").alias("whole_value"),
    )


@job
def ambiguous_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes used in multiple countries and count the users a lookup by code alone could mismatch."""
    tables = load_tables(spark, data_dir)
    ambiguous_codes = find_ambiguous_keys(
        get_postal_directory(tables), "postal_code", "country_code", "place_name"
    )
    return ambiguous_codes.join(
        tables["shop_users"].groupBy("postal_code").count(), "postal_code", "left"
    ).select(
        "postal_code",
        F.size("scopes").cast("long").alias("countries"),
        F.array_join("scopes", ",").alias("country_codes"),
        F.col("value_count").alias("places"),
        F.coalesce("count", F.lit(0)).alias("user_count"),
    )


@job
def city_repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per country how many sentinel cities the postal directory resolves, and why the other lookups fail."""
    tables = load_tables(spark, data_dir)
    sentinel_counts = (
        tables["shop_users"]
        .filter(is_sentinel("city"))
        .groupBy("country", "postal_code")
        .count()
    )
    postal_lookup = get_postal_directory(tables).groupBy("country_code", "postal_code")
    postal_lookup = postal_lookup.agg(
        (F.min("place_name") == F.max("place_name")).alias("has_one_place")
    )
    with_country_code = sentinel_counts.withColumn(
        "country_code", recode("country", COUNTRY_CODES)
    )
    outcome = (
        F.when(F.col("country_code").isNull(), "unmapped_country")
        .when(F.col("has_one_place").isNull(), "no_place")
        .when(F.col("has_one_place"), "one_place")
        .otherwise("several_places")
    )
    return (
        join_lookup(with_country_code, postal_lookup, ["country_code", "postal_code"])
        .groupBy("country", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("user_count"),
            F.count("postal_code").alias("postal_codes"),
        )
    )


@job
def repair_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for user postal codes with missing leading zeros or an extra suffix.

    These codes fail the city lookup. A code is repaired only if it is not in the postal directory and matches
    exactly one complete code in the user's country. A suffix is the text after the last hyphen or space.
    """
    tables = load_tables(spark, data_dir)
    trimmed_code = F.trim("postal_code")
    code_variants = F.array_distinct(
        F.array(trimmed_code, F.regexp_replace(trimmed_code, r"[- ][^- ]*\z", ""))
    )
    users = tables["shop_users"].select(
        "id", "country", "postal_code", F.explode(code_variants).alias("reading")
    )
    valid_codes = (
        get_postal_directory(tables)
        .select("country_code", F.col("postal_code").alias("listed_code"))
        .distinct()
    )
    valid_codes = valid_codes.withColumn("stem", F.ltrim("listed_code", F.lit("0")))
    join_keys = {
        "country_code": recode("country", COUNTRY_CODES),
        "stem": F.ltrim("reading", F.lit("0")),
    }
    matches = join_lookup(users, valid_codes, join_keys, "inner").filter(
        "reading != '' AND endswith(listed_code, reading)"
    )
    candidates = matches.groupBy("id", "country", "postal_code").agg(
        F.min("listed_code").alias("repaired_code"),
        F.max("listed_code").alias("last_code"),
    )
    return candidates.filter(
        "repaired_code = last_code AND repaired_code != postal_code"
    ).drop("last_code")


@job
def fill_city_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing user cities with the most common event city per postal code and state, without a directory."""
    tables = load_tables(spark, data_dir)
    join_keys = ["postal_code", "state"]
    has_valid_city = F.coalesce(
        (F.col("city") != "") & ~is_sentinel("city"), F.lit(False)
    )
    event_cities = (
        tables["web_events"]
        .filter(has_valid_city)
        .select("id", *join_keys, "city")
        .distinct()
    )
    users = tables["shop_users"].filter(~has_valid_city).select("id", *join_keys)
    imputed = join_lookup(
        users, most_common(event_cities, join_keys, "city"), join_keys
    ).select("id", "city", "votes", "total_votes")
    return imputed.fillna({"city": UNKNOWN_CITY, "votes": 0, "total_votes": 0})


@job
def cleaning_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the old value, new value and applied rule for every name, brand and city changed by cleaning."""
    tables = load_tables(spark, data_dir)
    products = tables["products"].withColumn("old_value", F.lit(None).cast("string"))
    overridden = fill_from_overrides(
        rows_with_nulls(products, ["brand"]),
        "brand",
        tables["brand_overrides"],
        {"product_id": "id"},
    )
    entries = [
        _build_change_log_entries(
            rows_with_nulls(products, ["name"]), "products", "name", None, UNNAMED
        ),
        _build_change_log_entries(
            overridden, "products", "brand", "override", UNBRANDED
        ),
    ]
    for name, look_up_cities in (
        ("shop_users", look_up_user_cities),
        ("web_events", look_up_event_cities),
    ):
        sentinel_rows = (
            tables[name]
            .filter(is_sentinel("city"))
            .withColumn("old_value", F.col("city"))
        )
        resolved = look_up_cities(sentinel_rows, get_postal_directory(tables))
        resolved = resolved.withColumn(
            "city", F.when(~is_sentinel("city"), F.col("city"))
        )
        entries.append(
            _build_change_log_entries(
                resolved, name, "city", "lookup", UNKNOWN_CITY
            ).distinct()
        )
    return TableStore(spark, output_dir).publish(
        {CHANGE_LOG_TABLE: union_all(entries)}
    )[CHANGE_LOG_TABLE]


def _build_change_log_entries(
    df: DataFrame, table: str, column: str, rule: str | None, default: str
) -> DataFrame:
    """Build change log entries; ``column`` holds the value produced by ``rule``, or null where ``default`` applies."""
    return df.select(
        F.lit(table).alias("table_name"),
        "id",
        F.lit(column).alias("column_name"),
        "old_value",
        F.coalesce(column, F.lit(default)).alias("new_value"),
        F.when(F.col(column).isNull(), "default").otherwise(rule).alias("rule_name"),
    )
