"""Convert HTML to a single line of plain text."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.functions.text import null_to_empty

_TRIM_CHARS = " \t\n\r\x00\x0b"
_TAG = r"<[^\s>][^>]*+>?"

_ENTITY_NAME = r"^&(#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z0-9]++);"
_HTML4_CODE_POINTS = ",".join(f"{name}:{code}" for name, code in name2codepoint.items())

# Valid entity code points. Excludes surrogates and control characters other than tab, LF and CR.
_DECODABLE_RANGES = (
    (0x09, 0x0A),
    (0x0D, 0x0D),
    (0x20, 0x7E),
    (0xA0, 0xD7FF),
    (0xE000, 0x10FFFF),
)


def clean_html(html: Column | str) -> Column:
    """Trim, decode entities, strip tags, replace ``"`` with ``'`` and collapse whitespace.

    Order matters: an encoded ``&lt;b&gt;`` is stripped as a tag, and because trimming happens first
    the result can start or end with a space. It never contains a double quote or a line break,
    so it is safe to write in the corpus format.
    """
    decoded = decode_entities(F.btrim(null_to_empty(html), F.lit(_TRIM_CHARS)))
    text = F.replace(F.regexp_replace(decoded, _TAG, ""), F.lit('"'), F.lit("'"))
    return F.regexp_replace(text, r"\s+", " ")


def decode_entities(text: Column | str) -> Column:
    """Decode HTML 4 named and numeric entities in one pass, leaving other text unchanged."""
    pieces = F.transform(
        F.regexp_extract_all(text, F.lit("&[^&]*+|[^&]++"), 0),
        lambda piece: F.struct(
            piece.alias("text"), _leading_code_point(piece).alias("code")
        ),
    )
    decoded = F.array_join(F.transform(pieces, _decode_leading_entity), "")
    return F.coalesce(F.when(F.contains(text, F.lit("&")), decoded), text)


def _leading_code_point(piece: Column) -> Column:
    """Return the code point of the entity at the start of ``piece``, or null if there is none."""
    name = F.regexp_extract(piece, _ENTITY_NAME, 1)
    decimal = F.regexp_extract(name, "^#([0-9]+)$", 1)
    hexadecimal = F.conv(
        F.regexp_extract(name, "^#[xX]0*([0-9a-fA-F]{1,6})$", 1), 16, 10
    )
    return F.coalesce(
        F.try_element_at(
            F.str_to_map(F.lit(_HTML4_CODE_POINTS)).cast("map<string, int>"), name
        ),
        decimal.try_cast("int"),
        hexadecimal.try_cast("int"),
    )


def _decode_leading_entity(piece: Column) -> Column:
    code, text = piece["code"], piece["text"]
    is_decodable = F.greatest(
        *(code.between(low, high) for low, high in _DECODABLE_RANGES)
    )
    # Prepend a byte order mark so the decoder does not consume an encoded U+FEFF as the BOM.
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    suffix = F.substr(text, F.instr(text, ";") + 1)
    return F.when(is_decodable, F.concat(F.decode(utf32, "UTF-32"), suffix)).otherwise(
        text
    )
