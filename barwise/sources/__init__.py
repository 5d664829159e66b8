"""Readers for the stored tables and the raw price export, and table sinks."""
