"""Batch jobs. Each `run` reads an input directory, overwrites its own output datasets, and returns a summary.

Each dataset is written to a subdirectory named after its content, so all jobs can share one output directory.
"""
