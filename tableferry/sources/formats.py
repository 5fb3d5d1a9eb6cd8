"""File format capabilities, default options and validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

# Formats that store their schema and partitions in a transaction log alongside the data.
SELF_DESCRIBING_FORMATS = ("delta",)

# Formats whose tables consist only of the data files in their directories.
PLAIN_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "xml", "text")

# Formats that may not round-trip values exactly, depending on their options.
TEXT_FORMATS = ("json", "csv", "xml", "text")

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXXXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With Spark's defaults, text formats truncate timestamps to milliseconds, trim whitespace, split
# rows at line breaks and read empty strings as null. These options prevent that.
LOSSLESS_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "nullValue": "\N{SYMBOL FOR NULL}",
        **_PRESERVE_WHITESPACE_OPTIONS,
    },
    "xml": {
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "rowTag": "row",
        "ignoreSurroundingSpaces": "false",
    },
}

# The write-only subset of the lossless options: the files remain readable with the defaults.
_WRITER_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": _MICROSECOND_TIMESTAMP_OPTIONS | _PRESERVE_WHITESPACE_OPTIONS,
    "xml": _MICROSECOND_TIMESTAMP_OPTIONS,
}

# Compression codecs that Spark can write for each format, excluding "none".
_CODECS = {
    "parquet": ("brotli", "gzip", "lz4", "lz4_raw", "lzo", "snappy", "zstd"),
    "orc": ("brotli", "lz4", "lzo", "snappy", "zlib", "zstd"),
    **dict.fromkeys(
        TEXT_FORMATS, ("bzip2", "deflate", "gzip", "lz4", "snappy", "zstd")
    ),
}

_UNSUPPORTED_TYPES = {"csv": (ArrayType, MapType, StructType, VariantType)}


def with_lossless_defaults(provider: str, options: Mapping[str, str]) -> dict[str, str]:
    """Merge ``options`` with the format's lossless defaults. Explicit options take precedence."""
    return _get_missing_defaults(LOSSLESS_OPTIONS.get(provider, {}), options) | dict(
        options
    )


def get_writer_options(
    provider: str | None, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the options needed for a lossless write, in addition to the table's own options."""
    return _get_missing_defaults(_WRITER_OPTIONS.get(provider, {}), options)


def _get_missing_defaults(
    defaults: Mapping[str, str], options: Mapping[str, str]
) -> dict[str, str]:
    explicit_keys = {key.lower() for key in options}
    return {
        key: value
        for key, value in defaults.items()
        if key.lower() not in explicit_keys
    }


def check_column_types_supported(provider: str, schema: StructType) -> None:
    """Validate that the format supports every column type, before anything is created."""
    unsupported_types = _UNSUPPORTED_TYPES.get(provider, ())
    if invalid_columns := [
        field.name for field in schema if isinstance(field.dataType, unsupported_types)
    ]:
        raise ValueError(
            f"{provider} cannot hold the columns {', '.join(invalid_columns)}"
        )


def check_codec_supported(provider: str, options: Mapping[str, str]) -> None:
    """Reject a codec that only other formats support, such as one inherited during a rewrite."""
    codec = {key.lower(): value.lower() for key, value in options.items()}.get(
        "compression"
    )
    is_known = any(codec in codecs for codecs in _CODECS.values())
    if is_known and codec not in _CODECS.get(provider, [codec]):
        raise ValueError(
            f"{provider} has no codec {codec}; give the option compression"
        )
