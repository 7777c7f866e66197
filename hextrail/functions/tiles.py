"""Spatial tiles and sort keys derived from the cell id alone, for both the planar and H3 grids."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hextrail.functions.grid import Hex
from hextrail.functions.world_cells import get_ancestor_index, cell_to_index

# Shifts and masks that move bit i of a 31-bit number to bit 2 * i.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def cell_to_tile(cell: Column | str, bits: int) -> Column:
    """Return the id of the enclosing tile, about ``2 ** bits`` cells wide, or 0 if the input is not a cell id.

    For an H3 cell, the tile is one of its ancestors.
    """
    return F.coalesce(
        get_ancestor_index(cell_to_index(cell), levels=round(math.log(4**bits, 7))),
        Hex.named(cell).tile(bits),
    )


def spatial_sort_key(cell: Column | str) -> Column:
    """Return a sort key that mostly preserves spatial locality: the H3 index, or the Z-order of planar coordinates."""

    def spread_bits(coord: Column) -> Column:
        bits = F.array(coord.bitwiseAND(2**31 - 1))
        return reduce(
            lambda acc, step: F.transform(acc, lambda x: shift_and_mask(x, *step)),
            _BIT_INTERLEAVE_STEPS,
            bits,
        )[0]

    def shift_and_mask(value: Column, shift: int, mask: int) -> Column:
        return value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(mask)

    q_bits, r_bits = map(spread_bits, Hex.named(cell))
    return F.coalesce(cell_to_index(cell), 2 * q_bits + r_bits)
