"""Joins, ranking, quantiles and graph algorithms that stay parallel under heavy key skew."""
