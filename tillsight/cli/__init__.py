"""Command-line interface: one command per job, taking its input and output paths."""
