"""JSON document parsing.

A document is parsed once with a narrow schema (only the fields a job reads)
and a corrupt-record column: cut-off text, arrays and scalars land in that
column instead of silently becoming a row of nulls, so "is a JSON object" is a
cheap null test on the parsed struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelake.schemas import CORRUPT

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_doc(doc: Column | str, schema: T.StructType) -> Column:
    """``from_json`` with ``schema``; the schema must carry the corrupt-record field."""
    return F.from_json(F.col(doc) if isinstance(doc, str) else doc, schema, _OPTIONS)


def with_parsed(df, schema: T.StructType, doc: str = "doc", name: str = "p"):
    """Add the parsed document as column ``name``, parsed exactly once per row.

    Filters on fields of a parsed struct would otherwise be pushed below the
    projection that parses it, with the ``from_json`` call copied into every
    reference.  A one-element ``inline`` generator is a boundary that filters do
    not cross, so the text is tokenized once however many fields are used.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_doc(doc, schema).alias(name)))))


def is_object(parsed: Column | str) -> Column:
    """True when the parsed document was a JSON object (never null).

    The parser also marks an object as corrupt when a field's value doesn't fit the
    schema; that field alone is null then, so such text is looked at once more.
    """
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    text = p.getField(CORRUPT)
    return F.coalesce(p.isNotNull() & (text.isNull() | F.json_object_keys(text).isNotNull()), F.lit(False))


def top_level_keys(doc: Column | str) -> Column:
    """Keys of the outermost JSON object, null-valued keys included; null for non-objects."""
    return F.json_object_keys(F.col(doc) if isinstance(doc, str) else doc)
