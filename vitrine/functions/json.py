"""Read texts that must each be one JSON document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column, fields: str) -> Column:
    """The ``fields`` of ``text``, or null unless all of it is one JSON object.

    Spark's parsers stop after the first value and allow single quotes.  The text
    must therefore fit, with double quotes only, as the one field of an
    object, and also as the one element of an array: whatever follows the first
    value breaks one of the two.
    """
    wrapped = F.concat(F.lit('{"whole":'), text, F.lit("}"))
    read = F.from_json(
        wrapped, f"whole struct<{fields}>, broken string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    )
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone & read["broken"].isNull(), read["whole"])
