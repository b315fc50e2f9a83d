"""Join a corpus to a lookup table that matches only some of its rows, without shuffling the rest."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from wardlens.operators import joins
from wardlens.workspace import materialize

# Maximum number of 64-bit cells in the Bloom filter, so it can be broadcast regardless of the lookup table's size.
FILTER_CELLS = 1_000_000

# Each key sets three bits in its cell. Their positions are the 6-bit fields at these offsets in the key's hash.
_BIT_PLACES = (46, 52, 58)


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join the wide rows of ``df`` to a materialized ``lookup_df`` with matching key types.

    A small lookup table is broadcast. For a large one, only a Bloom filter of its join keys is broadcast: rows that
    pass the filter go through a skew-aware shuffle join, and the rest are not shuffled. A higher false positive rate
    shuffles more rows but does not change the result.
    """
    lookup_bytes = joins.estimate_total_bytes(lookup_df)
    if lookup_bytes < joins.broadcast_limit():
        return joins.lookup_join(df, lookup_df, on, how, lookup_bytes)

    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    cell_index = pmod(key_hash, FILTER_CELLS)
    bit_positions = [
        shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_PLACES
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_df = broadcast(
        materialize(
            lookup_df.groupBy(cell_index.alias("_cell")).agg(
                bit_or(mask).alias("_bits")
            )
        )
    )
    might_contain = (cell_index == col("_cell")) & (
        col("_bits").bitwiseAND(mask) == mask
    )

    joined_df = joins.skew_join(
        df.join(bloom_df, might_contain, "left_semi"), lookup_df, on, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        df.join(bloom_df, might_contain, "left_anti"), allowMissingColumns=True
    )
