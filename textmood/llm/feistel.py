"""A keyed permutation of mixed-radix numbers, implemented as a single Spark expression.

Uses an alternating Feistel network with symbol-wise addition (Bellare, Rogaway and Spies, 2010). The
two halves are the symbols at even and odd indices, and the round function is keyed SHA-256. This is not
an implementation of the standardized FF1 or FF3 modes.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    left,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
)

from textmood.functions.binding import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: str, tweak: str, inverse: bool = False
) -> Column:
    """Map an array of non-negative integers, each below its radix, one-to-one to another such array.

    Each ``tweak`` selects an independent permutation under the same key. Set ``inverse`` to reverse the mapping.
    """
    derived_key = hashlib.sha256(f"{tweak}:{key}".encode()).hexdigest()
    rounds = (
        sequence(lit(ROUNDS - 1), lit(0))
        if inverse
        else sequence(lit(0), lit(ROUNDS - 1))
    )

    def apply_network(moduli: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            other_half = F.filter(state, lambda _, idx: idx % 2 != round_idx % 2)
            message = concat_ws(
                ":",
                lit(derived_key),
                round_idx,
                moduli.cast("string"),
                other_half.cast("string"),
            )

            def shift_symbol(symbol: Column, idx: Column) -> Column:
                shift = conv(
                    left(sha2(concat_ws(":", message, idx), 256), lit(15)), 16, 10
                ).cast("long")
                shifted = pmod(
                    symbol - shift if inverse else symbol + shift, moduli[idx]
                )
                return when(idx % 2 == round_idx % 2, shifted).otherwise(symbol)

            return transform(state, shift_symbol)

        # The cast also makes the elements nullable, to match the type returned by each round.
        return aggregate(rounds, symbols.cast("array<long>"), apply_round)

    return let(radices, apply_network)
