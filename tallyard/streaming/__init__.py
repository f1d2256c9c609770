"""Tables updated incrementally by Structured Streaming as log or trip files arrive.

Logs can arrive days late, duplicated, and with unreliable timestamps, so this package uses no
watermarks and never drops late data. Every table converges to the same result as its batch
counterpart, regardless of arrival order, micro-batch boundaries and restarts.
"""
