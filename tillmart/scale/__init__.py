"""Utilities for distributed sorting, pair generation and iterative computation.

They are domain-agnostic. Each assumes heavy data skew, with up to a third of all rows on a single
key, and that an executor may be lost at any time.
"""
