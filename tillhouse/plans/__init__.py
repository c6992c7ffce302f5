"""Batch jobs that read one layer and publish the next. Each job is safe to rerun."""
