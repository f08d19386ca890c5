"""Batch jobs that read from input paths and write reports or tables to output paths."""
