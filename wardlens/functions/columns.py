"""Helpers for column references."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert a name to a column reference and a number to a literal."""
    return col(value) if isinstance(value, str) else lit(value)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
