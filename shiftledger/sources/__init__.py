"""Readers and writers for input tables, landed files, warehouse tables and SQL databases."""
