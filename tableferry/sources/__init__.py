"""Readers for live catalogs, storage listings and metadata exported from other systems."""
