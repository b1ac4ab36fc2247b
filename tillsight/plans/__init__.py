"""Skew-resistant query patterns for large datasets: joins, ranking, merges and graphs."""
