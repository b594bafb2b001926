"""Batch jobs that connect operators to their inputs and outputs. No job overwrites existing data."""
