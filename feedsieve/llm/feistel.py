"""Format-preserving keyed permutations as Spark SQL expressions.

A value is a sequence of digits, each with its own radix. The even and odd positions form the two
halves of an alternating Feistel network: each round shifts the digits of one half, modulo their
radix, by a keyed hash of the other half. Rounds are invertible, so distinct values never collide.
Every digit stays in range, so the format is preserved without cycle walking.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Inclusive character ranges. A character is only replaced by one from the same range.
DIGITS = ("09",)
ALPHANUMERIC = ("09", "az", "AZ")
ACCENTED = ("àö", "øþ", "ÀÖ", "ØÞ")
HEX_PRESERVING = ("09", "af", "gz", "AF", "GZ")

_NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return transform(array(value), body)[0]


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate separators and values alternately into one string, starting with a separator."""
    parts = zip_with(separators, values, lambda sep, value: concat_ws("", sep, value))
    return array_join(parts, "")


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply the keyed permutation to an array of digits, each less than its radix."""

    def run_rounds(bound_radices: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(_NUM_ROUNDS)),
            digits.cast("array<long>"),
            lambda state, round_num: _feistel_round(
                state, round_num, bound_radices, key
            ),
        )

    return let(radices, run_rounds)


def permute_characters(text: Column, key: Column, ranges: Sequence[str]) -> Column:
    """Permute characters within their own ``ranges``, leaving all other characters unchanged.

    Case and out-of-range characters do not affect the permutation, so differently formatted
    versions of a value map consistently.
    """
    pattern = "[" + "".join(f"{first}-{last}" for first, last in ranges) + "]"

    def encode_char(char: Column) -> Column:
        def to_digit(first: str, last: str) -> Column:
            return struct(
                lit(ord(first)).alias("base"),
                lit(ord(last) - ord(first) + 1).alias("radix"),
                (F.ascii(char) - ord(first)).alias("value"),
            )

        return coalesce(
            *(when(char.between(*bounds), to_digit(*bounds)) for bounds in ranges)
        )

    def permute_and_decode(digits: Column) -> Column:
        values = permute(digits["value"], digits["radix"], key)
        characters = zip_with(
            digits["base"], values, lambda base, value: F.char(base + value)
        )
        return interleave(split(text, pattern), characters)

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), encode_char),
        permute_and_decode,
    )


def _feistel_round(
    state: Column, round_num: Column, radices: Column, key: Column
) -> Column:
    def shift_active_half(digest: Column) -> Column:
        def shift_digit(value: Column, i: Column) -> Column:
            shifted = (value + pmod(xxhash64(digest, i), radices[i])) % radices[i]
            return when((i + round_num) % 2 == 0, shifted).otherwise(value)

        return transform(state, shift_digit)

    fixed_half = F.filter(state, lambda _, i: (i + round_num) % 2 == 1).cast(
        "array<string>"
    )
    return let(
        sha2(concat_ws("|", key, round_num.cast("string"), fixed_half), 256),
        shift_active_half,
    )
