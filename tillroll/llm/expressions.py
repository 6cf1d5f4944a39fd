"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    crc32,
    element_at,
    flatten,
    lit,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct from the named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{NON_WHITESPACE}+")), lit(0)).cast("long")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running `combine` aggregate of an array of non-negative ints, with a leading 0.

    Appending to an array copies it, so long arrays are scanned in blocks; `combine` must be associative.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, combine(last(acc), x)),
        )

    def scan_in_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items), lit(_SCAN_BLOCK_SIZE))
        return let(
            transform(
                starts,
                lambda start: scan(F.slice(items, start, _SCAN_BLOCK_SIZE), lit(0)),
            ),
            merge_blocks,
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_offset(block: Column, offset: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE),
                lambda total: combine(offset, total),
            )

        offsets = F.slice(scan(transform(blocks, last), lit(0)), 1, size(blocks))
        return array_prepend(flatten(zip_with(blocks, offsets, apply_offset)), 0)

    return let(
        values,
        lambda items: when(size(items) == 0, array(lit(0))).otherwise(
            scan_in_blocks(items)
        ),
    )


def last(items: Column) -> Column:
    """Return the last element of a non-empty array."""
    return element_at(items, -1)


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the 1-in-`folds` holdout set excluded from training; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))
