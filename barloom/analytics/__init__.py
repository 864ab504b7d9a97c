"""Analytics on the stored bars: returns, indicators, cross-sections, correlations and models."""
