"""Data mining on order lines: market basket analysis, identity resolution and location cleansing."""
