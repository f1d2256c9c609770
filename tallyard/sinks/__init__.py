"""Data writers. Executors write all output, to any Hadoop-compatible file system."""
