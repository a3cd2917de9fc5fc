"""Readers and writers for input tables, stored tables, scratch tables, files and databases."""
