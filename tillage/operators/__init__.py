"""Reusable DataFrame operators: keyed series windows, statistics, trend
models, grouped model fitters and data-quality checks."""
