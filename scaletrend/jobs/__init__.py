"""Batch entry points. Each takes paths and a clock, and is safe to rerun after an interruption."""
