"""Readers and writers for input tables, fetched documents, semicolon-delimited files and the workspace."""
