"""Data readers. Each input location is a Hadoop-compatible path, glob pattern or URI."""
