"""Shared job utilities: expressions for paths, SQL text and rows, plus graph algorithms."""
