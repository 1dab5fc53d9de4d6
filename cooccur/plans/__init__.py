"""Whole jobs composed from the operators, and their query entry points."""
