"""Stored tables, published runs and report export."""
