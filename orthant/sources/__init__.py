"""Readers and writers. Paths may be local or on any Hadoop-compatible file system."""
