"""Reusable DataFrame operators, independent of the taxi schemas."""
