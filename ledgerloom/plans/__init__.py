"""Execution plan utilities: lineage truncation, caching and parallelism tuning."""
