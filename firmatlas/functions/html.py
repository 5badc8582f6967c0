"""The link targets of an HTML page, extracted by expressions that run inside the JVM."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import Text

_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_RAW_TEXT_ELEMENTS = "script|style|title|textarea|xmp|iframe|noembed|noframes"

# All markup is consumed, so that an anchor inside a comment, a script or another tag's attribute
# is never seen. Group 2 holds the attributes of a real anchor.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<({_RAW_TEXT_ELEMENTS})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])|\z)",
        rf"<a(?=[\s/>])({_ATTRIBUTES})>",
        rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}>?",
        r"<[!?][^>]*+>?",
    ]
)
_FIRST_HREF = (
    rf"(?i)^(?:[\s/]++|(?!href(?![^\s/>=])){_ATTRIBUTE})*+"
    r"""href\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
)

# Splits a value into character references and the plain text between them.
_REFERENCE_OR_TEXT = r"&#\d+;?|&#[xX]\p{XDigit}+;?|&\p{Alnum}+[;=]?|&|[^&]+"

# HTML reads references to these control characters as the Windows-1252 signs with their numbers.
_WINDOWS_1252_CHARS = {
    chr(point): sign
    for point in range(128, 160)
    if (sign := bytes([point]).decode("cp1252", "ignore"))
}


def extract_hrefs(html: Text) -> Column:
    """The href of every ``<a>`` element in document order, with its entities decoded.

    An anchor without one gives the empty text.
    """
    anchors = F.array_remove(F.regexp_extract_all(html, F.lit(_MARKUP), 2), "")
    written = F.transform(
        anchors, lambda attributes: F.regexp_extract(attributes, _FIRST_HREF, 1)
    )
    return F.transform(written, _decode_entities)


def _decode_entities(value: Column) -> Column:
    pieces = F.regexp_extract_all(value, F.lit(_REFERENCE_OR_TEXT), 0)
    decoded = F.array_join(F.transform(pieces, _decode_token), "")
    return F.when(value.contains("&"), decoded).otherwise(value)


def _decode_token(piece: Column) -> Column:
    shortest_first = sorted(html5, key=len)
    entities = json.dumps({f"&{name}": html5[name] for name in shortest_first})
    named = F.try_element_at(F.from_json(F.lit(entities), "map<string,string>"), piece)
    decimal = F.regexp_extract(piece, r"^&#(\d+)", 1).try_cast("int")
    hexadecimal = F.conv(
        F.regexp_extract(piece, r"^&#[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
    )
    return (
        F.when(~piece.startswith("&"), piece)
        .when(
            piece.startswith("&#"),
            _code_point_to_char(F.coalesce(decimal, hexadecimal.try_cast("int"))),
        )
        .otherwise(F.coalesce(named, piece))
    )


def _code_point_to_char(point: Column) -> Column:
    """The character with a code point, or the replacement character if there is none."""
    exists = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    controls = "".join(_WINDOWS_1252_CHARS)
    signs = "".join(_WINDOWS_1252_CHARS.values())
    character = F.translate(F.printf(F.lit("%c"), point), controls, signs)
    return F.when(exists, character).otherwise("\N{REPLACEMENT CHARACTER}")
