"""Join wide rows to a lookup table that matches only some of them, without shuffling the unmatched rows."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from deskline.operators.joins import fits_broadcast
from deskline.workspace import materialize

# Each key sets three of a cell's 64 bits. The false positive rate is about 1% at 4 keys per cell and about 50% at 32.
_BITS_PER_KEY = 3
_KEYS_PER_CELL, _MOST_KEYS_PER_CELL = 4, 32


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
    max_cells: int = 1 << 21,
) -> DataFrame:
    """Compute ``df.join(lookup_df, keys, how)`` for wide rows and a materialized lookup with the same key types.

    A small lookup is broadcast. For a larger one, only its Bloom filter is: a table of at most ``max_cells`` pairs of
    longs. Rows rejected by the filter have no match and are handled map-side; the rest go through an exact shuffle
    join. An anti join then scans ``df`` twice. The filter is skipped if it would be too saturated to help.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    n_keys = lookup_df.count()
    if n_keys > max_cells * _MOST_KEYS_PER_CELL:
        return df.join(lookup_df, keys, how)

    cell, mask = _bloom_cell_and_mask(
        xxhash64(*keys), min(n_keys // _KEYS_PER_CELL + 1, max_cells)
    )
    bloom_df = materialize(
        lookup_df.groupBy(cell.alias("filter_cell")).agg(
            bit_or(mask).alias("filter_bits")
        )
    )
    might_match = (cell == bloom_df["filter_cell"]) & (
        bloom_df["filter_bits"].bitwiseAND(mask) == mask
    )
    joined = df.join(broadcast(bloom_df), might_match, "left_semi").join(
        lookup_df, keys, how
    )
    if how == "left_anti":
        return joined.unionByName(
            df.join(broadcast(bloom_df), might_match, "left_anti")
        )
    return joined


def mark_join_candidates(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    max_cells: int = 1 << 21,
) -> DataFrame:
    """Add a non-null boolean ``flag_col``, true for each row that matches a materialized lookup with unique keys.

    ``df`` is scanned once and not shuffled. If the lookup is too large to broadcast, its Bloom filter is used instead,
    so some unmatched rows are also flagged. The false positive rate grows as the filter saturates.
    """
    if fits_broadcast(lookup_df):
        flags_df = lookup_df.select(*keys, lit(True).alias(flag_col))
        return df.join(broadcast(flags_df), list(keys), "left").withColumn(
            flag_col, isnotnull(flag_col)
        )

    cell, mask = _bloom_cell_and_mask(
        xxhash64(*keys), min(lookup_df.count() // _KEYS_PER_CELL + 1, max_cells)
    )
    bloom_df = materialize(
        lookup_df.groupBy(cell.alias("filter_cell")).agg(
            bit_or(mask).alias("filter_bits")
        )
    )
    joined = df.join(broadcast(bloom_df), cell == bloom_df["filter_cell"], "left")
    return joined.withColumn(
        flag_col, bloom_df["filter_bits"].bitwiseAND(mask).eqNullSafe(mask)
    ).drop(*bloom_df.columns)


def _bloom_cell_and_mask(key_hash: Column, n_cells: int) -> tuple[Column, Column]:
    """Return a hash's cell index and bitmask. The low bits give the bit positions, six each; the rest give the cell."""
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    cell = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_cells
    return cell, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
