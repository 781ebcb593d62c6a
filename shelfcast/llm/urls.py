"""Column expressions for parsing URLs. A null URL, or one without ``://``, yields empty strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Common second-level labels under country-code TLDs, as in co.uk or com.br.
_REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def ascii_lower(text: str | Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: str | Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowercased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def extract_path(url: str | Column) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def extract_domain(host: str | Column) -> Column:
    """Extract the registered domain, such as ``example.co.uk``; empty if the host has no suffix."""
    return F.regexp_extract(
        host,
        rf"(?:^|[.@])([^.@]+\.(?:(?:{'|'.join(_REGISTRY_LABELS)})\.)?[a-z]+)(?::\d*)?$",
        1,
    )


def extract_suffix(host: str | Column) -> Column:
    """Extract the top-level domain, such as ``de``; empty for a single-label host or an IP address."""
    return F.regexp_extract(host, r"\.([a-z]+)(?::\d*)?$", 1)
