"""MLlib models for price, units sold and market segmentation."""
