"""Envelope parsing.

Every message is one JSON envelope ``{event_type, product_id, ingested_at, payload}``.
Each raw text is parsed once into a VARIANT; all fields are read from it.  A text
that is not complete, valid JSON parses to NULL, so truncated messages carry no
event type and reach no typed table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTES = ("ticker", "candle", "product")
UNROUTED = "unrouted"


def decode_utf8(binary: Column) -> Column:
    """Binary to text; invalid UTF-8 sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


#: Follows the text when it is parsed, to show that the parser has read all of it. No text can hold it by chance or design.
END_OF_TEXT = uuid.uuid4().hex


def parse_json(raw: Column) -> Column:
    """The text as a VARIANT, or NULL when it is not exactly one complete, valid JSON value.

    The parser ignores whatever follows the first value.  So it gets the text as the
    first element of an array whose second and last element is a marker.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{END_OF_TEXT}"]')))
    whole = F.filter(F.array(listed), lambda a: (F.try_variant_get(a, "$[1]", "string") == END_OF_TEXT)
                     & F.try_variant_get(a, "$[2]", "variant").isNull())
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def is_json_object(raw: Column, doc: Column) -> Column:
    """True when the text is valid JSON whose top level is an object."""
    return doc.isNotNull() & F.regexp_like(raw, F.lit(r"^\s*\{"))


def text_field(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    node = F.variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(doc, path, "string"))


def field(doc: Column, path: str, data_type: str = "string") -> Column:
    """The value at ``path`` converted to ``data_type``; missing or unconvertible gives NULL.

    Scalars of any JSON type convert to their text when ``data_type`` is string.
    """
    return F.try_variant_get(doc, path, data_type)


def event_type_of(doc: Column) -> Column:
    """Top-level ``event_type`` when the document is an object holding it as text."""
    return text_field(doc, "$.event_type")


def route_of(event_type: Column) -> Column:
    """The typed table a message goes to; exact, case-sensitive match, else 'unrouted'."""
    return F.when(event_type.isin(*ROUTES), event_type).otherwise(F.lit(UNROUTED))
