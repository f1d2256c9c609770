"""Analyses implemented as DataFrame transformations.

``lines`` is always an unordered DataFrame of ``(file_path, line_no, value)``. Rows with the same
``file_path`` and ``line_no`` are *duplicates*: the same line delivered more than once. A line is
*timestamped* if it starts with a valid date and time.

Most functions are lazy and only build a query plan. Those that reuse an intermediate result, or
choose a strategy based on its size, compute it eagerly and checkpoint it to shared storage.
"""
