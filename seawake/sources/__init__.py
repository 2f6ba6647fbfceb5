"""Readers and writers: raw reports, result files, incremental landing."""
