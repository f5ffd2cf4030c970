"""Batch analyses of historical logs, implemented as DataFrame transformations."""
