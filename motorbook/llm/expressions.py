"""Column expression helpers for row-wise operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In higher-order functions, Spark re-evaluates every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative longs.

    Appending to an array copies it, so long arrays are scanned in blocks. A second scan over the blocks' last values
    gives the carry for each block.
    """

    def scan_from_zero(items: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<long>")
        return F.aggregate(
            items,
            initial,
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: scan_from_zero(F.slice(items, start, SCAN_BLOCK_SIZE))
        )

    def propagate_carries(blocks: Column) -> Column:
        carries = F.slice(
            scan_from_zero(F.transform(blocks, lambda block: F.element_at(block, -1))),
            1,
            F.size(blocks),
        )
        block_scans = F.transform(
            blocks, lambda block: F.slice(block, 2, SCAN_BLOCK_SIZE)
        )
        return F.zip_with(
            block_scans,
            carries,
            lambda scan, carry: F.transform(scan, lambda item: combine(carry, item)),
        )

    return F.flatten(let(let(values, scan_blocks), propagate_carries))
