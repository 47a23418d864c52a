"""Warehouse models, marts, reports, checks and analyses as DataFrame plans."""
