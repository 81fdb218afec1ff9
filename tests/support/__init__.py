"""Shared test utilities: synthetic log rows and result comparison helpers."""
