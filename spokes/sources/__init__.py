"""Readers for the landed tables, the delivered ZIP archives and feed documents."""
