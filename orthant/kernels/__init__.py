"""Vectorised kernels that run within a single Spark task on bounded-size input."""
