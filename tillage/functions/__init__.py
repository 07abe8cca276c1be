"""Scalar column expressions: fiscal calendar, bands, guarded ratios and report formats."""
