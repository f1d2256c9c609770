"""End-to-end jobs that read input, write results and propagate all errors to the caller."""
