"""Batch jobs that write tables: the repricing run, its variants, repairs and feed merges."""
