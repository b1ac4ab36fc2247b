"""Shared test utilities: sample data, reference implementations and comparison helpers."""
