"""Batch jobs that connect operators to input and output paths."""
