"""Column expressions for storage paths.

Path containment is a prefix match, which Spark can only join on by comparing every pair of rows.
Expanding a path into its few ancestor directories allows an equi-join instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_slashes(location: Column) -> Column:
    """Strip trailing slashes from the location, returning null if the result is empty."""
    return F.nullif(F.rtrim(location, F.lit("/")), F.lit(""))


def last_segment(path: Column) -> Column:
    """Return the segment after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    """Return the path before the last slash, or an empty string if it has no slash."""
    return F.left(path, F.length(path) - F.length(last_segment(path)) - 1)


def depth(path: Column) -> Column:
    """Return the number of slash-separated segments."""
    return F.size(F.split(path, "/"))


def leading_segments(path: Column, count: Column) -> Column:
    """Truncate the path to its first ``count`` segments."""
    return F.call_function("substring_index", path, F.lit("/"), count)


def is_hidden(segment: Column) -> Column:
    """Check if a file or directory name is hidden, and therefore skipped by readers."""
    return segment.startswith("_") | segment.startswith(".")


def enclosing_folders(folder: Column) -> Column:
    """Return ``folder`` and all of its ancestors."""
    return _path_prefixes(folder, F.lit(1))


def reading_folders(folder: Column) -> Column:
    """Return ``folder`` and the ancestors that reach it without traversing a hidden segment."""
    last_hidden_prefix = F.regexp_extract(folder, r"(?s)^.*/[_.]", 0)
    return _path_prefixes(folder, depth(last_hidden_prefix))


def _path_prefixes(folder: Column, min_depth: Column) -> Column:
    return F.transform(
        F.sequence(min_depth, depth(folder)),
        lambda count: leading_segments(folder, count),
    )
