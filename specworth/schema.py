"""Column definitions and schemas for the sales table and related tables."""

# A configuration is one value for each component. "memory" means storage.
COMPONENTS = ("inches", "screen_resolution", "cpu", "ram", "memory", "gpu", "op_sys")

# The share of the price not attributed to any component: brand value, design and build quality.
OVERHEAD = "overhead"

# Options specified in a request: the configuration and an optional brand.
OPTION_COLUMNS = (*COMPONENTS, "company")

TEXT_COLUMNS = ("company", "type_name", *COMPONENTS, "weight")
NUMERIC_COLUMN_TYPES = {"price": "bigint", "year": "int", "sales": "bigint"}
SALES_COLUMNS = (*TEXT_COLUMNS, *NUMERIC_COLUMN_TYPES)


def build_sales_schema(*columns: str) -> str:
    """Build a DDL schema string for the given sales table columns."""
    return ", ".join(
        f"{name} {NUMERIC_COLUMN_TYPES.get(name, 'string')}" for name in columns
    )


SALES_SCHEMA = build_sales_schema(*SALES_COLUMNS)
REQUEST_SCHEMA = f"request_id bigint, requested_at timestamp, {build_sales_schema(*COMPONENTS, 'company')}"
FEED_SCHEMA = (
    "message_id bigint, received_at timestamp, record_id bigint, reported_at timestamp, "
    f"withdrawn boolean, {SALES_SCHEMA}"
)
LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
SCENARIO_SCHEMA = ", ".join(
    ["scenario string", *(f"{name}_pct int" for name in COMPONENTS)]
)
