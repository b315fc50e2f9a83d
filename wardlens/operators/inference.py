"""Schema inference for string columns, using all rows rather than a sample."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    nvl2,
    posexplode,
    size,
    sort_array,
    substring,
    when,
)

from wardlens.functions.columns import quoted

# Values with a leading zero, such as postal codes, are treated as identifiers rather than numbers.
_INTEGER_PATTERN = r"\A-?(?:0|[1-9]\d{0,17})\z"
_DECIMAL_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?Z?\z"

# Additional number, date and timestamp formats used by sources other than the portal.
_GENERAL_INTEGER_PATTERN = r"\A-?(?:0|[1-9]\d*+)\z"
_GENERAL_NUMBER_PATTERN = (
    r"\A-?(?:(?:0|[1-9]\d{0,17})(?:\.\d++)?(?:[eE][-+]?\d{1,3})?|Infinity|NaN)\z"
)
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_GENERAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?Z?)?\z"

# Maps each pair of compatible types to their common wider type.
_TYPE_PROMOTIONS = {
    ("bigint", "double"): "double",
    ("date", "timestamp_ntz"): "timestamp_ntz",
}


def portal_type(value: Column) -> Column:
    """Infer a value's type using the portal's formats, which exclude scientific notation and date-only values."""
    return (
        when(value.rlike(_INTEGER_PATTERN), "bigint")
        .when(value.rlike(_DECIMAL_PATTERN), "double")
        .when(_is_timestamp(value, _TIMESTAMP_PATTERN), "timestamp_ntz")
        .otherwise("string")
    )


def general_type(value: Column) -> Column:
    """Infer the type of a value from any source. Integers that overflow ``bigint`` are treated as string IDs."""
    return (
        when(
            value.rlike(_GENERAL_INTEGER_PATTERN)
            & value.try_cast("bigint").isNotNull(),
            "bigint",
        )
        .when(value.rlike(_GENERAL_NUMBER_PATTERN), "double")
        .when(_is_timestamp(value, _DATE_PATTERN), "date")
        .when(_is_timestamp(value, _GENERAL_TIMESTAMP_PATTERN), "timestamp_ntz")
        .otherwise("string")
    )


def infer_types(
    values: DataFrame, infer_value_type: Callable[[Column], Column] = portal_type
) -> DataFrame:
    """Infer the narrowest ``type`` and count ``filled_values`` per name from (``name``, ``value``) rows.

    Null and empty values are ignored. A name with no other values defaults to ``string``.
    """
    value = col("value")
    type_counts = values.groupBy(
        "name", when(value != "", infer_value_type(value)).alias("type")
    ).count()
    by_name = type_counts.groupBy("name").agg(
        sort_array(collect_set("type")).alias("types"),
        F.sum(nvl2("type", "count", lit(0))).alias("filled_values"),
    )
    types = col("types")
    promotions = [
        when(types == lit(list(pair)), wider_type)
        for pair, wider_type in _TYPE_PROMOTIONS.items()
    ]
    inferred_type = coalesce(
        when(size(types) == 1, types[0]), *promotions, lit("string")
    )
    return by_name.select("name", inferred_type.alias("type"), "filled_values")


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each column of an all-string DataFrame, using ``general_type``."""
    values = df.select(
        posexplode(array(*map(quoted, df.columns))).alias("name", "value")
    )
    types_by_position = dict(
        infer_types(values, general_type).select("name", "type").collect()
    )
    return {
        name: types_by_position.get(position, "string")
        for position, name in enumerate(df.columns)
    }


def _is_timestamp(value: Column, pattern: str) -> Column:
    return (
        value.rlike(pattern)
        & substring(value, 1, 19).try_cast("timestamp_ntz").isNotNull()
    )
