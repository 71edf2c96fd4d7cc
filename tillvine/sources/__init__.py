"""Readers and writers for input tables, landing directories, stored tables and the catalog."""
