"""Readers and writers: input tables, rule files, CSV exchange formats and stored results."""
