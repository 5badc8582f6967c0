"""Resolve links against a base URL, as defined in RFC 3986 section 5.2."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import Text

# Each group includes its delimiter, so an empty group means the URL component is absent.
_URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"

# Fast path for the common case: a bare file name and a base path without dot segments.
_FILE_NAME = r"^[^./:?#][^/:?#]*\z"
_DIRECTORY = r"^[A-Za-z]++://[^/?#]*+/(?:[^./?#][^/?#]*+/)*+(?![^?#]*/)"


class _Address(NamedTuple):
    scheme: Column
    host: Column
    path: Column
    query: Column
    fragment: Column

    @classmethod
    def of(cls, url: Text) -> "_Address":
        return cls(*(F.regexp_extract(url, _URL_PARTS, group) for group in range(1, 6)))


def resolve_url(base_url: Text, href: Text) -> Column:
    """Resolve an href to an absolute URL, preserving percent-encoding."""
    directory = F.regexp_substr(base_url, F.lit(_DIRECTORY))
    sibling_url = F.when(F.rlike(href, F.lit(_FILE_NAME)), F.concat(directory, href))
    return F.coalesce(
        sibling_url, _resolve_parts(_Address.of(base_url), _Address.of(href))
    )


def _resolve_parts(base: _Address, link: _Address) -> Column:
    has_scheme_or_host = (link.scheme != "") | (link.host != "")
    inherits_path = ~has_scheme_or_host & (link.path == "")
    directory = F.when((base.host != "") & (base.path == ""), "/").otherwise(
        F.regexp_replace(base.path, r"[^/]*\z", "")
    )
    path = F.when(has_scheme_or_host | link.path.startswith("/"), link.path).otherwise(
        F.concat(directory, link.path)
    )
    return F.concat(
        F.when(link.scheme != "", link.scheme).otherwise(base.scheme),
        F.when(has_scheme_or_host, link.host).otherwise(base.host),
        F.when(inherits_path, base.path).otherwise(_remove_dot_segments(path)),
        F.when(inherits_path & (link.query == ""), base.query).otherwise(link.query),
        link.fragment,
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/?[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    # A trailing dot segment refers to a directory, so the result must end in a slash.
    normalized_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(F.split(normalized_path, "(?=/)"), F.lit(""), apply_segment)
