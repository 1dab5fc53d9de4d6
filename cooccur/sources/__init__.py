"""Readers and writers: input tables, stage tables and the text report."""
