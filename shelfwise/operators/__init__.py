"""Reusable DataFrame operators: numbering, top-n, profiling, sketches, metrics."""
