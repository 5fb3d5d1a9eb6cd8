"""Streaming writers and file loads that can be stopped on a table and resumed on its clone."""
