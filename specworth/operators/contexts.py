"""Join keys for finding configurations that differ in exactly one component, without a cross join.

A context is a configuration with one component left out. Two distinct configurations that share a
context differ only in that component, so an equi-join on the context finds them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from specworth.functions.fingerprints import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    fingerprint_without,
)
from specworth.operators.components import unpivot_components
from specworth.schema import COMPONENTS

CONTEXT_COLUMNS = ("context_high", "context_low")


def explode_contexts(
    configs: DataFrame, id_columns: Sequence[str], fixed: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per ``component``, with its ``value`` and ``CONTEXT_COLUMNS``.

    A context is the fingerprint of the other six components and the ``fixed`` columns.
    ``id_columns`` may include ``FINGERPRINT_COLUMNS``, which cover all seven components.
    """
    fingerprinted = configs.selectExpr("*", *fingerprint([*fixed, *COMPONENTS]))
    return unpivot_components(
        fingerprinted, list(dict.fromkeys([*id_columns, *FINGERPRINT_COLUMNS]))
    ).selectExpr(
        *id_columns,
        "component",
        "value",
        *fingerprint_without("component", "value", CONTEXT_COLUMNS)
    )
