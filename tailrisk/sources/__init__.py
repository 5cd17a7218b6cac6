"""Readers for landed inputs and writers for published tables."""
