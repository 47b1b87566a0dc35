"""Readers, writers and parsers for topics, lookup tables and text files."""
