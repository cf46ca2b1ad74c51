"""Readers and writers for typed tables, raw text files, job outputs and incrementally merged tables."""
