"""Windowed SimHash over arrays of hashes and a Hamming distance join, using Spark built-ins."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from specworth.distributed.joins import materialize_lookup


def compute_window_fingerprints(
    windows: DataFrame, keep_columns: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Return the integer ``keep_columns`` and the SimHash ``fingerprint`` of each window.

    A window is the ``size`` elements of ``features`` beginning at ``start``. ``sizes`` lists the
    window sizes present, which must all be odd. A fingerprint bit is set if it is set in the
    majority of the window's features. A carry-save adder tree counts all 64 bits in parallel, using
    about five bitwise operations per feature.
    """
    max_size = max(sizes)

    def feature_sql(n: int) -> str:
        value = f"nvl(get(features, start + {n}), 0L)"
        # Pad smaller windows with equal numbers of all-ones and all-zeros values, which cancel out.
        return value if n < min(sizes) else f"IF({n} < size, {value}, {-(n % 2)}L)"

    # Bias the counter so that it carries into ``majority_digit`` exactly when there is a majority.
    majority_digit = (max_size // 2).bit_length()
    bias = 2**majority_digit - (max_size + 1) // 2
    digits = {
        digit: ["-1L"] * (bias >> digit & 1) for digit in range(majority_digit + 1)
    }
    digits[0] += map(feature_sql, range(max_size))
    passthrough_exprs = [
        f"{_force_codegen_split(name)} AS {name}" for name in keep_columns
    ]
    while any(len(terms) > 1 for terms in digits.values()):
        aliases = {
            d: [f"digit_{d}_{n}" for n in range(len(terms))]
            for d, terms in digits.items()
        }
        digit_exprs = (
            f"{term} AS {name}"
            for d in digits
            for term, name in zip(digits[d], aliases[d])
        )
        windows = windows.selectExpr(*passthrough_exprs, *digit_exprs)
        digits = _carry_save_layer(aliases, majority_digit)
    return windows.selectExpr(
        *passthrough_exprs, f"{digits[majority_digit][0]} AS fingerprint"
    )


def _force_codegen_split(name: str) -> str:
    """Return a no-op SQL expression that references an integer column twice.

    Spark generates a separate method for a projection that references all its inputs twice.
    Otherwise the whole adder tree would be one method, too large for the JVM to JIT-compile.
    """
    return f"{name} | {name}"


def _carry_save_layer(
    columns_by_digit: dict[int, list[str]], max_digit: int
) -> dict[int, list[str]]:
    """Build one adder layer, reducing every three bits of a binary digit to a sum and a carry."""
    digits = defaultdict(list)
    for digit, columns in columns_by_digit.items():
        for a, *others in batched(columns, 3):
            digits[digit].append(
                " ^ ".join([a, *others]) if others else _force_codegen_split(a)
            )
            if others and digit < max_digit:
                b, c = others[0], others[-1]
                carry = f"({a} & {b}) | (({a} ^ {b}) & {c})" if b != c else f"{a} & {b}"
                digits[digit + 1].append(carry)
    return digits


def hamming_join(probes: DataFrame, targets: DataFrame, radius: int) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` differs in at most ``radius`` bits.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). When split into more than
    ``radius / 2`` blocks, matching fingerprints differ by at most one bit in some block. Each target
    block is indexed unchanged and with every single-bit flip, so there are no false negatives. A
    pair is returned once per matching block. The index is broadcast if its measured size is small.
    """
    num_blocks = max(radius // 2 + 1, 3)
    bit_ranges = list(pairwise(64 * n // num_blocks for n in range(num_blocks + 1)))
    block_width = max(high - low for low, high in bit_ranges)
    block_keys = [
        f"(shiftleft(bigint(size * {num_blocks} + {n}), {block_width})"
        f" | (shiftrightunsigned(fingerprint, {low}) & {2 ** (high - low) - 1}))"
        for n, (low, high) in enumerate(bit_ranges)
    ]
    flip_masks = ", ".join(
        f"{mask}L" for mask in [0, *(2**bit for bit in range(block_width))]
    )
    index_entries = (
        targets.selectExpr("*", f"explode(array({', '.join(block_keys)})) AS block")
        .selectExpr("*", f"explode(array({flip_masks})) AS flip")
        .withColumn("block", expr("block ^ flip"))
    )
    index = materialize_lookup(
        index_entries.withColumnRenamed("fingerprint", "target").drop("size", "flip")
    )
    probe_blocks = probes.selectExpr(
        "*", f"explode(array({', '.join(block_keys)})) AS block"
    )
    candidates = probe_blocks.hint("merge").join(index, "block")
    return candidates.filter(f"bit_count(fingerprint ^ target) <= {radius}").drop(
        "block", "target"
    )
