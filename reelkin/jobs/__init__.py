"""Batch jobs that read and write files. Each has a ``python -m reelkin`` subcommand and reports via ``logging``."""
