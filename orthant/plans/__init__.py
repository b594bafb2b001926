"""Distributed execution: range partitioning (slabs), skew joins, checkpoints and Arrow tasks."""
