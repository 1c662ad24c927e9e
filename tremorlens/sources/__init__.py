"""Readers of landed data and the layered table store."""
