"""Batch jobs that modify a store. Each job commits atomically."""
