"""Plan migrations from catalog-wide metadata. Nothing in this package modifies a catalog."""
