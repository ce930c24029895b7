"""128-bit fingerprints that replace multiple string columns as a compact shuffle key.

A fingerprint is the XOR of one hash per column (Zobrist, 1970), so a column's contribution can be
removed again. Null is treated as a distinct value. The probability of any collision among 10**12
distinct keys is below one in 10**14.
"""

from collections.abc import Sequence

# The two 64-bit columns that hold a fingerprint.
FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that hash ``columns`` into the ``FINGERPRINT_COLUMNS``."""
    return [
        " ^ ".join(f"xxhash64({salt}, '{column}', {column})" for column in columns)
        + f" AS {output_col}"
        for salt, output_col in enumerate(FINGERPRINT_COLUMNS)
    ]


def fingerprint_without(
    name_col: str, value_col: str, output_cols: Sequence[str]
) -> list[str]:
    """Return SQL expressions for a row's fingerprint minus one column, aliased as ``output_cols``.

    ``name_col`` and ``value_col`` hold the name and value of the column to exclude.
    """
    return [
        f"{fingerprint_col} ^ xxhash64({salt}, {name_col}, {value_col}) AS {output_col}"
        for salt, (fingerprint_col, output_col) in enumerate(
            zip(FINGERPRINT_COLUMNS, output_cols)
        )
    ]
