"""Bitset operations on bigint columns. Each bit position is called a slot."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions.columns import ColumnOrName, as_column


def slot_mask(slot: ColumnOrName) -> Column:
    """Return a bitmask with only the given slot set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), as_column(slot))


def has_slot(bitset: ColumnOrName, slot: ColumnOrName) -> Column:
    """Return whether the given slot is set."""
    return F.getbit(bitset, slot) == 1


def clear_slots(bitset: ColumnOrName, mask: ColumnOrName) -> Column:
    """Clear the slots that are set in ``mask`` (set difference)."""
    return as_column(bitset).bitwiseAND(F.bitwise_not(mask))


def first_slot_from(bitset: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the position of the lowest set bit at or above ``start``. Such a bit must exist."""
    shifted = F.call_function("shiftright", as_column(bitset), as_column(start))
    return as_column(start) + F.bit_count(clear_slots(shifted - 1, shifted))
