"""Deterministic numeric helpers whose results must not depend on floating-point error or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    conv,
    least,
    lit,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

ZERO_TOLERANCE = 5e-7
SPLIT_SEED = 26105111
TEST_FRACTION = 0.05


def snap_to_zero(value: Column) -> Column:
    """Round near-zero values to exactly 0 so that scores that cancel out count as neutral."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def exact_sum(value: Column) -> Column:
    """Sum doubles between -128 and 128 in fixed point, giving a bit-identical result for any row order."""
    return (
        F.sum((value * 2.0**56).cast("long").cast("decimal(20,0)")).cast("double")
        / 2.0**56
    )


def percentage(count: Column, total: Column, decimals: int = 1) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even, or null if ``total`` is 0.

    Uses integer division because a double cannot represent values such as 0.15 exactly.
    """
    scaled = count * (100 * 10**decimals)
    quotient = call_function("div", scaled, total)
    should_round_up = 2 * (scaled % total) + quotient % 2 > total
    return when(total > 0, (quotient + should_round_up.cast("long")) / 10**decimals)


def equal_width_bin(value: Column, low: int, high: int, num_bins: int) -> Column:
    """Return the 1-based bin index of a value in [low, high], cast to a decimal with six places.

    Each bin includes its lower bound, and the last bin also includes ``high``.
    """
    scaled_offset = ((value.cast("decimal(12,6)") - low) * 10**6).cast("long")
    bin_index = call_function(
        "div", scaled_offset * num_bins, lit((high - low) * 10**6)
    )
    return least(bin_index + 1, lit(num_bins)).cast("int")


def text_draw(text: Column, seed: int = SPLIT_SEED) -> Column:
    """Hash the text and seed to a deterministic pseudo-random integer in [0, 2**32)."""
    digest = md5(concat(lit(f"{seed}:"), text))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def is_held_out(
    text: Column, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return whether the text is in the test split. Identical texts are always in the same split."""
    return text_draw(text, seed) / 2**32 < fraction


def fingerprint(*columns: str | Column) -> Column:
    """Hash columns to a 32-byte SHA-256 digest for use as a compact key. Null and empty hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))
