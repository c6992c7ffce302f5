"""Warehouse table definitions and the DataFrame transformations that build them."""
