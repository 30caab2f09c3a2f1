"""Readers and writers for tables, text files and versioned job output."""
