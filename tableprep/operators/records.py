"""Line-by-line CSV parsing, so that a malformed record cannot affect any other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tableprep.functions.numbers import parse_value
from tableprep.functions.records import parse_csv_fields


def parse_csv_lines(df: DataFrame, line_col: str, schema: str) -> DataFrame:
    """Parse each line into typed columns, adding an ``outcome`` and, for "rejected" lines, a ``reason``.

    The first field of ``schema`` is the required key. A line that starts with the key's name is a
    "header". The parsed columns are null unless the outcome is "loaded".
    """
    struct_type = StructType.fromDDL(schema)
    # Spark would re-evaluate a projected expression in every downstream filter; a generator runs once per line.
    split_df = df.withColumn(
        "_fields", F.explode(F.array(parse_csv_fields(F.col(line_col))))
    )
    raw_values = {
        name: F.get("_fields", position)
        for position, name in enumerate(struct_type.names)
    }
    typed_df = split_df.withColumns(
        {
            field.name: parse_value(raw_values[field.name], field.dataType)
            for field in struct_type
        }
    )

    key = struct_type.names[0]
    is_header = F.col(line_col).startswith(f"{key},")
    reason = (
        F.when(is_header, None)
        .when(F.col("_fields").isNull(), "open or misplaced quote")
        .when(
            F.size("_fields") != len(struct_type),
            F.format_string(f"%d fields, not {len(struct_type)}", F.size("_fields")),
        )
        .when(raw_values[key].isNull(), f"no {key}")
    )
    for field in struct_type:
        if field.dataType != StringType():
            parse_failed = (
                raw_values[field.name].isNotNull() & F.col(field.name).isNull()
            )
            reason = reason.when(
                parse_failed, f"{field.name} is no {field.dataType.simpleString()}"
            )
    outcome = (
        F.when(is_header, "header")
        .when(F.col("reason").isNull(), "loaded")
        .otherwise("rejected")
    )
    validated_df = typed_df.withColumn("reason", reason).withColumn("outcome", outcome)
    is_loaded = F.col("outcome") == "loaded"
    return validated_df.select(
        *df.columns,
        "outcome",
        "reason",
        *(F.when(is_loaded, F.col(name)).alias(name) for name in struct_type.names),
    )
