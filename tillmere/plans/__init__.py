"""Batch jobs that move data between lake zones. Each job can be rerun after an interruption."""
