"""Reconcile source and target tables, from cheap counts and sketches to exact row-level diffs."""
