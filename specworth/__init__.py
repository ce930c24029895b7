"""Sales analysis and price estimation for laptops, on Apache Spark."""

from specworth.schema import COMPONENTS, SALES_COLUMNS, SALES_SCHEMA
from specworth.shares import DEFAULT_SHARES, Shares

__all__ = ["COMPONENTS", "DEFAULT_SHARES", "SALES_COLUMNS", "SALES_SCHEMA", "Shares"]
