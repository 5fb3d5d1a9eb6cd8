"""Jobs that modify a live catalog by copying, registering, swapping and re-creating objects."""
