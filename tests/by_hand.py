"""Pure Python reference implementations for computing expected results."""

import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from statistics import fmean

from specworth import COMPONENTS

DEFAULT_SHARE_PCTS = dict(zip(COMPONENTS, (15, 10, 20, 10, 10, 15, 5)))


def drop_nulls(rows: Iterable[Mapping], *columns: str) -> list[Mapping]:
    """Return the rows with no nulls in the given columns."""
    return [row for row in rows if all(row[column] is not None for column in columns)]


def group_rows(rows: Iterable[Mapping], *columns: str) -> dict:
    """Group rows by the given columns, using tuple keys when there is more than one column."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(columns) > 1 else key[0]].append(row)
    return dict(groups)


def over(agg_func: Callable, rows: Iterable[Mapping], column: str):
    """Aggregate a column's non-null values, or return None if there are none."""
    values = [row[column] for row in drop_nulls(rows, column)]
    return agg_func(values) if values else None


def build_estimator(
    sales: Sequence[Mapping], share_pcts: Mapping[str, int] = DEFAULT_SHARE_PCTS
) -> Callable:
    """Fit a price estimator on ``sales``. It returns None if any component cost is unknown."""
    priced_sales = drop_nulls(sales, "price")
    costs = {
        (component, value): share_pcts[component] / 100 * over(fmean, rows, "price")
        for component in COMPONENTS
        for value, rows in group_rows(
            drop_nulls(priced_sales, component), component
        ).items()
    }
    overhead = (
        (100 - sum(share_pcts.values())) / 100 * over(fmean, priced_sales, "price")
    )

    def estimate_price(row: Mapping) -> float | None:
        component_costs = [
            costs.get((component, row[component])) for component in COMPONENTS
        ]
        return None if None in component_costs else sum(component_costs) + overhead

    return estimate_price


def normalize_spelling(value: str) -> str:
    """NFKC-normalize and lowercase a component value, removing spaces and a trailing ``.0``."""
    return (
        unicodedata.normalize("NFKC", value).lower().replace(" ", "").removesuffix(".0")
    )


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prefix_len = len(os.path.commonprefix([a, b]))
    row = range(len(b) - prefix_len + 1)
    for i, char_a in enumerate(a[prefix_len:], 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b[prefix_len:]):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]
