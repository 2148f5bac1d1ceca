"""Batch job entry points that read input paths and write output tables."""
