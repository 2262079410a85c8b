"""Synthetic test data, reference implementations and result comparison helpers."""
