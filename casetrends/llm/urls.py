"""Column expressions for parsing URLs. Null URLs and those without ``://`` have empty parts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    translate,
    when,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages and subdomains together.

    Keys look like ``org,example,blog)/a?b``. The scheme, user info, port, leading ``www`` and
    fragment are dropped. Spaces and control characters are all replaced with ``%20``.
    """
    hostname = regexp_replace(url_host(url), r"^([^@]*@)?(www\d*\.)?|:\d*$", "")
    reversed_host = array_join(reverse(split(hostname, r"\.")), ",")
    path = when(url_path(url) == "", "/").otherwise(url_path(url))
    key = concat(reversed_host, lit(")"), path, _extract_url_part(url, 3))
    return regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
