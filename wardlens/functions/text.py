"""Label matching and column name normalisation.

Normalisation is implemented twice: in Python for DataFrame columns, and as an expression for CSV headers stored as data.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)

from wardlens.functions.columns import ColumnOrName

# A normalised name starts with a letter and has no trailing whitespace or consecutive underscores.
_NAME_TRIM_PATTERN = r"^[^a-z]+|\s+$"
_UNDERSCORE_RUN = "_+"
_DEFAULT_COLUMN_NAME = "col"
_NORMALISED_NAME_PATTERN = r"\A[a-z]++(?:_[a-z0-9]++)*+\z"


def contains_text(column: ColumnOrName, text: str) -> Column:
    """Return whether the value contains ``text``, ignoring case. The match is literal, with no wildcards."""
    return lower(column).contains(lower(lit(text)))


def equals_any(column: ColumnOrName, values: Iterable[str]) -> Column:
    """Return whether the value equals any of ``values``, ignoring case. Whitespace is not trimmed."""
    return lower(column).isin([lower(lit(value)) for value in values])


def normalise_names(names: Iterable[str]) -> list[str]:
    """Normalise each name, giving duplicates the first unused suffix of ``_2``, ``_3`` and so on."""
    seen: dict[str, None] = {}
    for name in names:
        base_name = (
            re.sub(_UNDERSCORE_RUN, "_", re.sub(_NAME_TRIM_PATTERN, "", name.lower()))
            or _DEFAULT_COLUMN_NAME
        )
        candidates = [
            base_name,
            *(f"{base_name}_{suffix}" for suffix in range(2, len(seen) + 2)),
        ]
        seen[next(candidate for candidate in candidates if candidate not in seen)] = (
            None
        )
    return list(seen)


def tidy_name(name: Column) -> Column:
    """Normalise a single name as in ``normalise_names``, without adding a suffix."""
    base_name = regexp_replace(
        regexp_replace(lower(name), f"(?U){_NAME_TRIM_PATTERN}", ""),
        _UNDERSCORE_RUN,
        "_",
    )
    return when(name.rlike(_NORMALISED_NAME_PATTERN), name).otherwise(
        regexp_replace(base_name, r"\A\z", _DEFAULT_COLUMN_NAME)
    )


def deduplicate_names(names: ColumnOrName) -> Column:
    """Add suffixes to duplicate names in an array, from left to right, as in ``normalise_names``."""

    def append_unique(seen: Column, name: Column) -> Column:
        suffixed = transform(
            sequence(lit(2), size(seen) + 1),
            lambda suffix: concat_ws("_", name, suffix),
        )
        unique_name = when(
            array_contains(seen, name), array_except(suffixed, seen)[0]
        ).otherwise(name)
        return array_append(seen, unique_name)

    return aggregate(names, array().cast("array<string>"), append_unique)
