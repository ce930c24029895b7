"""DuckDB SQL fragments shared across queries."""

from specworth.schema import COMPONENTS, SALES_COLUMNS

CONFIG_COLUMNS_SQL = ", ".join(COMPONENTS)
SALES_COLUMNS_SQL = ", ".join(SALES_COLUMNS)
CONFIG_IS_COMPLETE = " AND ".join(
    f"{component} IS NOT NULL" for component in COMPONENTS
)

# Place after a table in a FROM clause to unpivot each row into one row per component.
UNPIVOT_COMPONENTS_SQL = """LATERAL (VALUES
    ('inches', inches, 0.15), ('screen_resolution', screen_resolution, 0.10), ('cpu', cpu, 0.20),
    ('ram', ram, 0.10), ('memory', memory, 0.10), ('gpu', gpu, 0.15), ('op_sys', op_sys, 0.05)
) AS items(component, value, share)"""


def normal_draw_sql(seed_expr: str) -> str:
    """Build SQL for a deterministic standard normal draw, seeded by a SQL string expression."""
    radial, angular = (
        f"(('0x' || substr(md5({seed_expr}), {start}, 8))::BIGINT + 0.5::DOUBLE) / 4294967296"
        for start in (1, 9)
    )
    return f"sqrt(-2 * ln({radial})) * cos(2 * pi() * {angular})"


def price_estimate_sql(table: str) -> str:
    """Build a query that adds ``overhead`` and ``est_price`` to a table of configurations."""
    cost_sum_expr = " + ".join(
        f"(SELECT cost FROM costs WHERE component = '{name}' AND value = configs.{name})"
        for name in COMPONENTS
    )
    return f"""
    WITH costs AS MATERIALIZED (
        SELECT component, value, avg(share * price) AS cost
        FROM laptop_sales, {UNPIVOT_COMPONENTS_SQL} GROUP BY ALL
    ), configs AS (
        SELECT *, (SELECT 0.15 * avg(price) FROM laptop_sales) AS overhead FROM {table}
    )
    SELECT *, {cost_sum_expr} + overhead AS est_price
    FROM configs
    """
