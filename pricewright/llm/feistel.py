"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.llm.expressions import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of up to 64 ``digits``, each less than its radix.

    Uses a Feistel network whose halves are the even and odd positions. Each round adds a keyed
    SHA-512 of one half to the other, digit by digit modulo the radix, so the result stays in the
    domain without cycle walking. Each combination of ``tweak`` and ``radices`` has its own permutation.
    """

    def apply_round(state: Column, round_id: Column) -> Column:
        def is_active(index: Column) -> Column:
            return index % 2 == round_id % 2

        def shift_digit(digit: Column, index: Column, digest: Column) -> Column:
            offset = F.conv(
                F.substring(digest, 4 * F.shiftright(index, 1) + 1, 4), 16, 10
            ).cast("int")
            shifted = F.pmod(
                digit - offset if inverse else digit + offset, radices[index]
            )
            return F.when(is_active(index), shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, index: ~is_active(index))
        message = [
            F.lit(key),
            tweak,
            radices.cast("string"),
            round_id.cast("string"),
            fixed_half.cast("string"),
        ]
        return let(
            F.sha2(F.concat_ws("|", *message), 512),
            lambda digest: F.transform(
                state, lambda digit, index: shift_digit(digit, index, digest)
            ),
        )

    round_ids = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(
        F.reverse(round_ids) if inverse else round_ids, digits, apply_round
    )
