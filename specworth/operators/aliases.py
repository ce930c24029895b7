"""Entity resolution for company names: map typos and spelling variants to one brand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    monotonically_increasing_id,
    nvl,
)

from specworth.distributed.graph import connected_components
from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import materialize
from specworth.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from specworth.functions.text import normalize_company_name, weighted_mode


def _find_typo_edges(normalized_names: DataFrame, min_length: int) -> DataFrame:
    """Return edges connecting normalized names that are one insertion, deletion or substitution apart.

    Each name generates a (prefix, suffix) pattern for every possible gap of zero or one characters.
    Two names are one edit apart if and only if they share a pattern, so linking each name to the
    pattern's minimum node id connects them all without generating every pair.
    """
    patterns = (
        normalized_names.filter(length("form") >= min_length)
        .selectExpr("*", "explode(sequence(0, length(form))) AS start")
        .selectExpr("*", "explode(array(0, 1)) AS gap")
        .filter("start + gap <= length(form)")
        .selectExpr(
            "node",
            "left(form, start) AS head",
            "substring(form, start + gap + 1) AS tail",
        )
        .selectExpr("node", *fingerprint(["head", "tail"]))
    )
    hubs = patterns.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("node").alias("hub"), count("*").alias("sharers")
    )
    return null_safe_join(
        patterns, hubs.filter("sharers > 1"), FINGERPRINT_COLUMNS
    ).select("node", "hub")


def company_alias_groups(
    sales: DataFrame, min_length: int = 5, min_rows: int = 10, max_ratio: int = 10
) -> DataFrame:
    """Map each company name to ``main_company``, its most likely canonical brand.

    Names form a cluster if they match ignoring case and surrounding spaces, or are connected by a
    chain of single-character edits among names of at least ``min_length`` characters. Shorter names
    are too likely to be one edit away from a different brand.

    Distinct brands can also differ by one letter. Besides the cluster's most frequent name, a
    spelling therefore counts as a brand if it has at least ``min_rows`` rows and the most frequent
    name has at most ``max_ratio`` times as many. Each name maps to the nearest brand in its cluster
    by edit distance, with ties going to the brand with the most rows.
    """
    names = materialize(
        sales.filter("company IS NOT NULL")
        .groupBy("company")
        .agg(count("*").alias("row_count"))
        .withColumn("form", normalize_company_name(col("company")))
        .withColumn("name_id", monotonically_increasing_id())
    )
    normalized_names = names.groupBy("form").agg(
        F.min("name_id").alias("node"),
        weighted_mode("company").alias("usual"),
        F.max("row_count").alias("row_count"),
    )
    roots = connected_components(_find_typo_edges(normalized_names, min_length))
    with_roots = null_safe_join(normalized_names, roots, ["node"], "left")
    clustered_names = materialize(with_roots.withColumn("cluster", nvl("root", "node")))
    brand_mapping = _match_nearest_brands(clustered_names, min_rows, max_ratio)
    aliases = materialize(
        null_safe_join(names, brand_mapping, ["form"]).drop("form", "name_id")
    )
    group_totals = aliases.groupBy("main_company").agg(
        count("*").alias("group_names"), F.sum("row_count").alias("group_rows")
    )
    return null_safe_join(aliases, group_totals, ["main_company"])


def _match_nearest_brands(
    clustered_names: DataFrame, min_rows: int, max_ratio: int
) -> DataFrame:
    """Map each ``form`` to its ``main_company``, computing edit distances only for non-brands."""
    top_names = clustered_names.groupBy("cluster").agg(
        weighted_mode("usual").alias("first_name"),
        F.max("row_count").alias("first_rows"),
    )
    is_frequent = f"row_count >= {min_rows} AND {max_ratio} * row_count >= first_rows"
    is_brand = expr(f"usual = first_name OR {is_frequent}")
    with_top_name = null_safe_join(clustered_names, top_names, ["cluster"])
    brands = with_top_name.filter(is_brand).selectExpr(
        "cluster", "form AS brand", "usual", "row_count"
    )
    candidates = null_safe_join(
        with_top_name.filter(~is_brand).select("cluster", "form"), brands, ["cluster"]
    )
    nearest_brand = "min_by(usual, struct(levenshtein(form, brand), -row_count, usual)) AS main_company"
    return (
        candidates.groupBy("form")
        .agg(expr(nearest_brand))
        .union(brands.select("brand", "usual"))
    )
