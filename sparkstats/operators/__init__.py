"""Analytics operators over DataFrames, grouped by topic."""
