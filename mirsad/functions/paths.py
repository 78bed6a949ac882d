"""Encode and decode values in file and directory names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches names that need no escaping on any file system and are short enough to allow a prefix.
PLAIN_NAME = r"[A-Za-z0-9][\w.-]{0,127}"


def to_folder_name(column: str) -> Column:
    """Convert text to a short ASCII directory name, keeping safe names like ``city_works`` and hashing the rest.

    Hashing is irreversible, so the original name must be stored in the data.
    """
    text = F.col(column)
    return F.when(text.rlike(rf"\A{PLAIN_NAME}\z"), text).otherwise(
        F.concat(F.lit("named@"), F.sha2(text, 256))
    )


def percent_decode(encoded: Column) -> Column:
    """Percent-decode a URI or partition directory name, preserving literal plus signs."""
    return F.coalesce(
        F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded
    )


def relative_input_path(
    root_uri: str, file_uri_col: str = "_metadata.file_path"
) -> Column:
    """Return a file's path relative to the ancestor directory ``root_uri``. Defaults to the row's input file."""
    # Spark formats local URIs with either one or three slashes after the scheme.
    path = F.regexp_replace(percent_decode(F.col(file_uri_col)), "^[^:]*:/*", "")
    return F.substr(path, F.lit(len(root_uri.partition(":")[2].lstrip("/")) + 2))
