"""Command-line jobs, runnable with ``python -m simkit.jobs.<name>``."""
