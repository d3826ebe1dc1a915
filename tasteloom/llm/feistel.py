"""A keyed permutation of mixed-radix numbers, as a column expression.

Uses an alternating Feistel network with digit-wise modular addition (Bellare et al., 2009). The two
halves are the even and odd positions. Each round adds a SHA-256 hash of the key and one half to the
other half.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from tasteloom.llm.expressions import let

ROUNDS = 10


def permute(digits: Column, radices: Column, key: str, inverse: bool = False) -> Column:
    """Bijectively map an array with `0 <= digits[i] < radices[i]` to another such array."""
    first_round, last_round, sign = (
        (ROUNDS - 1, 0, -1) if inverse else (0, ROUNDS - 1, 1)
    )

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_number) % 2 == 0

        def shift_digit(round_input: Column, digit: Column, position: Column) -> Column:
            digest = sha2(concat_ws("|", round_input, position), 256)
            shift = conv(substring(digest, 1, 12), 16, 10).cast("bigint")
            shifted = pmod(digit + sign * shift, radices[position]).cast("int")
            return when(is_active(position), shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, position: ~is_active(position)).cast(
            "array<string>"
        )
        return let(
            concat_ws("|", lit(key), size(state), round_number, fixed_half),
            lambda round_input: transform(
                state, lambda digit, position: shift_digit(round_input, digit, position)
            ),
        )

    rounds = sequence(lit(first_round), lit(last_round))
    return aggregate(rounds, digits.cast("array<int>"), apply_round)
