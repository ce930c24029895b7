"""Tests for query behaviour on empty input tables."""

import pytest
from specworth.plans.catalog import QUERIES
from tests.side_by_side import run_selected

# These queries train a model, so they raise instead of returning an empty or neutral result.
QUERIES_REQUIRING_DATA = [
    "price_model_holdout",
    "units_sold_model",
    "learned_price_quotes",
]


@pytest.fixture(scope="module")
def runs(request, spark, empty_dir):
    return run_selected(request, lambda name: QUERIES[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", QUERIES_REQUIRING_DATA)
def test_training_on_empty_input_raises(runs, name):
    with pytest.raises(ValueError, match="no rows"):
        runs[name].result()
