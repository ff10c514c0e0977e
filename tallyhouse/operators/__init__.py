"""Reusable DataFrame operators that the reports are built from."""
