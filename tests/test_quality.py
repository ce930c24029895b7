"""Tests for spelling variants and company aliases against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from specworth import COMPONENTS, DEFAULT_SHARES, SALES_COLUMNS
from specworth.operators.aliases import company_alias_groups
from specworth.operators.cleaning import cleaned_sales
from specworth.operators.quality import price_outliers, spelling_variants
from specworth.plans.estimates import estimate_prices_any_spelling
from specworth.sources.tables import read_requests, read_sales
from tests.by_hand import edit_distance, normalize_spelling
from tests.comparison import assert_rows_equal
from tests.samples import make_sale, make_sales_df


def most_frequent(counts: dict[str, int]) -> str:
    return min(counts, key=lambda text: (-counts[text], text))


def test_spelling_variants_match_brute_force(any_sales):
    groups = defaultdict(Counter)
    for row in any_sales.collect():
        for name in COMPONENTS:
            if row[name] is not None:
                groups[name, normalize_spelling(row[name])][row[name]] += 1
    assert_rows_equal(
        spelling_variants(any_sales),
        [
            (name, value, count, most_frequent(spellings))
            for (name, _), spellings in groups.items()
            for value, count in spellings.items()
            if len(spellings) > 1
        ],
    )


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_alias_groups(sales_df) -> list[tuple]:
    counts = Counter(row.company for row in sales_df.dropna(subset="company").collect())
    groups = {name: {name} for name in counts}
    for pair in combinations(counts, 2):
        a, b = (name.strip(" ").lower() for name in pair)
        if a == b or (min(len(a), len(b)) >= 5 and one_edit_apart(a, b)):
            merged = groups[pair[0]] | groups[pair[1]]
            groups.update(dict.fromkeys(merged, merged))
    normalized = {name: name.strip(" ").lower() for name in counts}
    canonical = {}
    for name, group in groups.items():
        ranked = sorted(group, key=lambda alias: (-counts[alias], alias))
        top_spellings = {
            normalized[alias]: alias for alias in reversed(ranked)
        }.values()
        min_count = max(10, counts[ranked[0]] / 10)
        brands = ranked[:1] + [
            alias
            for alias in ranked
            if alias in top_spellings and counts[alias] >= min_count
        ]
        brands_by_distance = sorted(
            brands, key=lambda brand: edit_distance(normalized[brand], normalized[name])
        )
        canonical[name] = brands_by_distance[0]
    alias_counts = Counter(canonical.values())
    row_counts = Counter(canonical[name] for name in counts.elements())
    return [
        (name, counts[name], brand, alias_counts[brand], row_counts[brand])
        for name, brand in canonical.items()
    ]


def test_alias_groups_match_brute_force(any_sales):
    assert_rows_equal(
        company_alias_groups(any_sales), reference_alias_groups(any_sales)
    )


@pytest.mark.usefixtures("as_if_large")
def test_alias_groups_are_transitive_and_do_not_fuzzy_match_short_names(spark):
    rng = random.Random(3)
    names = [
        *("x" * length for length in range(1, 40)),
        *("".join(rng.choices("aB🚀 ", k=rng.randrange(4, 8))) for _ in range(300)),
        "long" * 500 + "a",
        "long" * 500 + "b",
        "swapped",
        "sawpped",
    ]
    sales_df = make_sales_df(spark, [make_sale(company=name) for name in names])
    assert_rows_equal(company_alias_groups(sales_df), reference_alias_groups(sales_df))


def test_outliers_differ_from_median_by_more_than_factor_of_three(spark):
    prices = [99, 99, 100, 300, 300, 300, 300, 900, 901]
    small_group_rows = [
        make_sale(year=1999, price=price) for price in (1, 300, 300, 300)
    ]
    outliers_df = price_outliers(
        make_sales_df(spark, [*(make_sale(price=p) for p in prices), *small_group_rows])
    )
    assert_rows_equal(
        outliers_df.select("price", "direction"),
        [(99, "low"), (99, "low"), (901, "high")],
    )


def test_cleaning_fixes_typos_without_merging_similar_brands(spark):
    spelling_counts = {
        "Morquill": 60,
        "Morquell": 30,
        "MORQUELL ": 1,
        "Morqill": 1,
        "QVZ": 1,
        None: 1,
    }
    spelling_counts |= {"Morrquell": 2, "Morquall": 1}
    rows = [
        make_sale(company=name)
        for name, count in spelling_counts.items()
        for _ in range(count)
    ]
    rows += [
        make_sale(company="QVX", ram=ram) for ram in ("8 gb", "8ＧＢ", "16 GB", None)
    ]
    cleaned_rows = cleaned_sales(make_sales_df(spark, rows)).collect()
    assert list(cleaned_rows[0].asDict()) == list(SALES_COLUMNS)
    expected_brand_counts = {
        "Morquill": 62,
        "Morquell": 33,
        "QVX": 4,
        "QVZ": 1,
        None: 1,
    }
    assert Counter(row.company for row in cleaned_rows) == expected_brand_counts
    assert Counter(row.ram for row in cleaned_rows) == {"8GB": 99, "16 GB": 1, None: 1}


def test_estimates_with_normalized_spelling_match_brute_force(spark, any_dir):
    priced_rows = read_sales(spark, any_dir).dropna(subset="price").collect()
    prices = defaultdict(list)
    for row in priced_rows:
        for name in COMPONENTS:
            if row[name] is not None:
                prices[name, normalize_spelling(row[name])].append(row.price)
    costs = {
        key: getattr(DEFAULT_SHARES, key[0]) / 100 * fmean(v)
        for key, v in prices.items()
    }
    overhead = 0.15 * fmean(row.price for row in priced_rows)

    expected = []
    for row in read_requests(spark, any_dir).collect():
        item_costs = [
            costs.get((name, row[name] and normalize_spelling(row[name])))
            for name in COMPONENTS
        ]
        expected.append(
            (row.request_id, None if None in item_costs else sum(item_costs) + overhead)
        )
    assert_rows_equal(estimate_prices_any_spelling(spark, any_dir), expected)
