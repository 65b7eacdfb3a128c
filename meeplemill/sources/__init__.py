"""Readers and writers. Paths may point to any file system accessible to Spark."""
