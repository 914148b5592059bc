"""Readers for the raw inputs: line tables, text files, source files, warehouse queries."""
