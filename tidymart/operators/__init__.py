"""Reusable DataFrame operators. Column and table names are parameters throughout."""
