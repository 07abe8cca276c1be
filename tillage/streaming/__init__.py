"""Incremental upkeep of cleaned tables from report streams."""
