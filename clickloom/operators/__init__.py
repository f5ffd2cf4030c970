"""Reusable, domain-agnostic operators for batch DataFrames."""
