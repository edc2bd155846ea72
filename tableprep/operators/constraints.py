"""Single-table constraint checks, and validation that blocks a release on constraint or foreign key violations."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tableprep.functions.numbers import total
from tableprep.operators.frames import union_all
from tableprep.operators.integrity import ForeignKey, key_usage
from tableprep.session import run_concurrently
from tableprep.sources.tables import Tables, create_literal_df

_EXAMPLES_IN_MESSAGE = 5


class Constraint(NamedTuple):
    """A constraint on a table's columns. ``limit`` is the number of characters that ``max_length`` allows."""

    table: str
    columns: tuple[str, ...]
    rule: Literal["primary_key", "unique", "not_null", "max_length"]
    limit: int | None = None


class CheckFailed(ValueError):
    """Raised when data fails a check that must pass before it is written."""


def check_constraints(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return a validation report with one row per constraint.

    The columns are ``table_name``, ``column_names``, ``rule_name``, ``violating_rows`` and ``passed``.
    Every occurrence of a duplicate key counts as a violation. A key containing a null violates
    ``primary_key`` but not ``unique``.
    """
    violations_df = _count_violations(tables, constraints)
    rules_df = create_literal_df(
        violations_df.sparkSession,
        [
            (rule_no, rule.table, ",".join(rule.columns), rule.rule)
            for rule_no, rule in enumerate(constraints)
        ],
        "rule_no int, table_name string, column_names string, rule_name string",
    )
    report_df = (
        rules_df.unionByName(violations_df, allowMissingColumns=True)
        .groupBy("rule_no")
        .agg(
            *(F.max(column).alias(column) for column in rules_df.columns[1:]),
            total("count").alias("violating_rows"),
        )
    )
    return report_df.drop("rule_no").withColumn("passed", F.col("violating_rows") == 0)


def require_empty(faults: DataFrame, problem: str) -> None:
    """Raise ``CheckFailed`` with a few sample rows if ``faults`` is not empty."""
    examples = faults.take(_EXAMPLES_IN_MESSAGE)
    if examples:
        raise CheckFailed(
            f"{problem}, for example {[row.asDict() for row in examples]}"
        )


def validate(
    tables: Tables,
    keys: Sequence[ForeignKey] = (),
    constraints: Sequence[Constraint] = (),
) -> None:
    """Raise ``CheckFailed`` with a few sample violations if any foreign key or constraint check fails."""
    violations = {}
    if keys:
        violations["foreign keys have orphans"] = (
            key_usage(tables, keys).filter("NOT has_parent").drop("has_parent")
        )
    if constraints:
        rule_labels = F.lit(
            [
                f"{table}({', '.join(columns)}) {rule}"
                for table, columns, rule, _ in constraints
            ]
        )
        violations["constraints are broken"] = _count_violations(
            tables, constraints
        ).select(
            rule_labels[F.col("rule_no")].alias("rule"),
            F.expr("coalesce(string(number), text) AS repeated_key"),
            "count",
        )
    if violations:
        spark = next(iter(violations.values())).sparkSession
        run_concurrently(
            spark,
            {
                message: partial(require_empty, df, message)
                for message, df in violations.items()
            },
        )


def _count_violations(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return the ``count`` of violating rows per ``rule_no`` and key, using one scan per table and one shuffle."""
    checks = defaultdict(list)
    for rule_no, constraint in enumerate(constraints):
        checks[constraint.table].append(
            _build_check_sql(tables[constraint.table], rule_no, constraint)
        )
    checks_df = union_all(
        tables[name].selectExpr(f"inline(array({', '.join(exprs)}))")
        for name, exprs in checks.items()
    )
    return (
        checks_df.filter("is_broken OR number IS NOT NULL OR text IS NOT NULL")
        .groupBy(*checks_df.columns)
        .count()
        .filter("is_broken OR count > 1")
    )


def _build_check_sql(df: DataFrame, number: int, constraint: Constraint) -> str:
    """Build a SQL struct with a row-level violation flag (``is_broken``) and, for uniqueness checks, the key.
    A single-column integer key is stored in the ``number`` field, and any other key is serialized to ``text``.
    """
    cols = [f"`{column}`" for column in constraint.columns]
    has_null = " OR ".join(f"{col} IS NULL" for col in cols)
    too_long = " OR ".join(f"length({col}) > {constraint.limit}" for col in cols)
    is_invalid = {
        "primary_key": has_null,
        "not_null": has_null,
        "max_length": too_long,
        "unique": "false",
    }[constraint.rule]
    key_exprs = {"number": "NULL", "text": "NULL"}
    if constraint.rule in ("primary_key", "unique"):
        if len(cols) > 1:
            key_exprs["text"] = (
                f"if({has_null}, NULL, to_json(array({', '.join(f'string({col})' for col in cols)})))"
            )
        else:
            key_exprs[
                (
                    "number"
                    if isinstance(
                        df.schema[constraint.columns[0]].dataType, IntegralType
                    )
                    else "text"
                )
            ] = cols[0]
    key_sql = (
        f"bigint({key_exprs['number']}) AS number, string({key_exprs['text']}) AS text"
    )
    return f"struct({number} AS rule_no, {is_invalid} AS is_broken, {key_sql})"
