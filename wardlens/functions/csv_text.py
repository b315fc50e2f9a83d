"""Parse CSV stored in a string column, for files that have different headers and cannot share one reader.

Double-quoted fields may contain commas, line breaks and doubled quotes. Lines end in LF or CRLF, and a backslash
is not an escape character. The splitting patterns use possessive quantifiers, so long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_csv,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_substr,
    repeat,
    replace,
    rtrim,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, TimestampNTZType

from wardlens.functions.columns import ColumnOrName

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spark's from_csv requires a fixed number of fields and treats this character as a line separator.
_PARSER_COLUMN_COUNT = 64
_PARSER_LINE_SEPARATOR = chr(0xFFFF)

# Valid formats for each type. A cast alone would also accept "1d" as a number and "2024" as a timestamp.
_TYPE_PATTERNS = {
    LongType(): r"\A *[-+]?\d+ *\z",
    DoubleType(): r"\A *[-+]?(?:(?:\d+\.?\d*+|\.\d+)(?:[eE][-+]?\d+)?|(?i:nan|inf|infinity)) *\z",
    TimestampNTZType(): r"\A *\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?Z?)? *\z",
}


def split_records(content: ColumnOrName) -> Column:
    """Split file content into records, header first, dropping line terminators and blank lines."""
    return regexp_extract_all(_strip_bom(content), lit(_RECORD), 0)


def extract_header(content: ColumnOrName) -> Column:
    """Return the header record of a file, or null if it has none."""
    return regexp_substr(_strip_bom(content), lit(_RECORD))


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1), _unquote
    )


def split_expected_fields(record: Column, field_count: Column) -> Column:
    """Split like ``split_fields``, with a fast path for records with ``field_count`` fields. Empty fields may be null.

    The record is padded to the fixed ``from_csv`` schema width. Records that the parser rejects fall back to the regex.
    """
    field_names = [f"field_{i}" for i in range(_PARSER_COLUMN_COUNT)]
    schema = ", ".join(f"{name} string" for name in [*field_names, "refused"])
    padded = concat(record, repeat(lit(","), _PARSER_COLUMN_COUNT - field_count))
    parsed = from_csv(
        padded, schema, {"escape": '"', "columnNameOfCorruptRecord": "refused"}
    )

    def extract_fields(row: Column) -> Column:
        is_valid = row["refused"].isNull() & ~record.contains(_PARSER_LINE_SEPARATOR)
        return when(
            is_valid,
            F.slice(array(*[row[name] for name in field_names]), 1, field_count),
        )

    # Wrap in a single-element array so that the record is parsed once rather than once per field.
    return coalesce(transform(array(parsed), extract_fields)[0], split_fields(record))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is invalid. A timestamp's trailing Z is dropped."""
    stripped = rtrim(text, lit("Z ")) if data_type == TimestampNTZType() else text
    value = stripped.try_cast(data_type)
    return (
        when(text.rlike(_TYPE_PATTERNS[data_type]), value)
        if data_type in _TYPE_PATTERNS
        else value
    )


def _strip_bom(content: ColumnOrName) -> Column:
    return ltrim(coalesce(content, lit("")), lit(_BYTE_ORDER_MARK))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
