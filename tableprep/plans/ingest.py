"""Ingest the shop's exports and external postal files into the table store."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.jobs import job
from tableprep.operators.constraints import Constraint, require_empty, validate
from tableprep.operators.frames import aggregate_columns, union_with_label
from tableprep.operators.records import parse_csv_lines
from tableprep.plans.shop import SCHEMAS, SOURCE_TABLES, load_tables
from tableprep.session import run_concurrently
from tableprep.sources.csv_files import (
    find_files_with_unclosed_quotes,
    read_csv,
    write_csv,
)
from tableprep.sources.postal_files import load_postal_codes
from tableprep.sources.store import TableStore


def export_source_tables(spark: SparkSession, data_dir: str, export_dir: str) -> None:
    """Write the seven source tables as CSV, each to a new directory ``<export_dir>/<table>.csv``."""
    tables = load_tables(spark, data_dir)
    run_concurrently(
        spark,
        {
            name: partial(write_csv, tables[name], f"{export_dir}/{name}.csv")
            for name in SOURCE_TABLES
        },
    )


@job
def import_source_tables(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the seven CSV exports unchanged, and return control totals for the stored tables.

    Each export is a file or directory named ``<table>.csv``. If any doesn't match its schema, nothing is stored.
    Reruns overwrite the tables, so the job is idempotent.
    """
    exports = _read_exports(spark, export_dir, SOURCE_TABLES)
    release = TableStore(spark, output_dir).publish(exports)
    return union_with_label(
        {name: compute_control_totals(release[name]) for name in exports}
    )


def _read_exports(
    spark: SparkSession, export_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    paths = {name: f"{export_dir}/{name}.csv" for name in names}
    require_empty(
        find_files_with_unclosed_quotes(spark, paths.values()),
        "exports have an open quote",
    )
    return {name: read_csv(spark, path, SCHEMAS[name]) for name, path in paths.items()}


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column totals for reconciliation with the source system: row count, null count, and the sum of
    numeric values or string lengths."""
    aggregations = {}
    for name, data_type in df.dtypes:
        value_sql = (
            f"length(`{name}`)"
            if data_type == "string"
            else f"CAST(`{name}` AS decimal(24,4))"
        )
        measures = (
            "count(*)",
            f"count_if(`{name}` IS NULL)",
            f"coalesce(sum({value_sql}), 0)",
        )
        aggregations[name] = [F.expr(measure) for measure in measures]
    return aggregate_columns(
        df, ["row_count", "null_count", "control_total"], aggregations
    ).selectExpr(
        "column_name",
        "bigint(row_count)",
        "bigint(null_count)",
        "CAST(control_total AS decimal(38,4))",
    )


@job
def import_postal_directory(
    spark: SparkSession, postal_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the per-country postal files into a single lookup table with named string columns."""
    return TableStore(spark, output_dir).publish(
        {"zip_codes": load_postal_codes(spark, postal_dir)}
    )["zip_codes"]


@job
def import_brand_overrides(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the hand-kept ``brand_overrides.csv``, refusing a product that is listed twice or without a brand."""
    name = "brand_overrides"
    constraints = [
        Constraint(name, ("product_id",), "primary_key"),
        Constraint(name, ("brand",), "not_null"),
    ]
    overrides = _read_exports(spark, export_dir, [name])
    return TableStore(spark, output_dir).publish(
        overrides, [partial(validate, constraints=constraints)]
    )[name]


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines into the nine product columns, with an ``outcome`` and a rejection ``reason``."""
    return parse_csv_lines(lines, "line", SCHEMAS["products"])


def get_loaded_lines(parsed: DataFrame) -> DataFrame:
    """Return the product records from valid lines, each with its ``line_id`` and ``batch_no``."""
    return parsed.filter(F.col("outcome") == "loaded").drop("line", "outcome", "reason")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and rejection reason, so they can be corrected upstream."""
    return parsed.filter(F.col("outcome") == "rejected").select(
        "line_id", "batch_no", "line", "reason"
    )


@job
def import_product_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw lines of incremental product exports, store the valid ones and quarantine the invalid ones."""
    draft = TableStore(spark, output_dir).draft()
    parsed = draft.stage(
        "parsed_lines",
        parse_product_lines(load_tables(spark, data_dir)["product_export_lines"]),
    )
    draft.write(
        {
            "product_exports": get_loaded_lines(parsed),
            "quarantine/product_export_lines": get_rejected_lines(parsed),
        }
    )
    draft.commit()
    return parsed.drop("line", "reason")
