"""Compact models that are fitted on a full table and then applied without the training data."""
