"""Column expressions for exact arithmetic and numeric parsing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType


def total(amount: Column | str, data_type: str = "long") -> Column:
    """Sum ``amount`` and cast to ``data_type``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(data_type)


def divide_half_up(
    dividend: Column, divisor: Column, result_type: DecimalType
) -> Column:
    """Divide two decimals with a single half-up rounding. Return null on division by zero or overflow.

    Spark's ``/`` on high-precision decimals first rounds to six places, and double rounding can be off by one in
    the last digit. Integer division avoids this by truncating one place beyond the result's scale.
    """
    unit = F.lit(Decimal(1).scaleb(-result_type.scale - 1))
    scaled_quotient = F.call_function(
        "div", dividend, F.nullif(divisor, F.lit(0)) * unit
    )
    return (scaled_quotient * unit).try_cast(result_type)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it can't be converted losslessly.

    Integers and decimals must use plain notation. A cast alone would also trim padding, accept exponents
    and drop extra decimal places.
    """
    if isinstance(data_type, IntegralType):
        pattern = r"^[+-]?\d+\z"
    elif isinstance(data_type, DecimalType):
        pattern = rf"^[+-]?(?=\.?\d)\d*(?:\.\d{{0,{data_type.scale}}}0*)?\z"
    else:
        return text.try_cast(data_type)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
