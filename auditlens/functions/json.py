"""Scalar reads from JSON text columns.

Trail records keep ``requestParameters``, ``responseElements`` and
``additionalEventData`` as JSON text. Detections read a handful of top-level
keys from them. A key counts only when its value is a string, number or
boolean: an object, an array, JSON null, a missing key, a wrong-case key or
text that is not valid JSON all give NULL. ``get_json_object`` alone would
return the JSON text of an object and tolerate cut-off documents, so the
value is read through a strictly parsed variant and its type is checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Follows a text while it is parsed, to show that the text was read to its end.
END = "end of text"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed(json_text: Column | str) -> Column:
    """Strictly parsed variant of a JSON text column; NULL when not valid JSON.

    The parser stops at the end of the first value and ignores what follows.
    So the text is parsed as the first of two elements of an array: text that
    closes the array early, or goes on after its value, loses the second one.
    Of a repeated key the last value counts, if the session accepts such keys
    (``auditlens.session.accept_repeated_keys``).
    """
    both = F.try_parse_json(F.concat(F.lit("["), _col(json_text), F.lit(f',"{END}"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == END
    return F.when(whole & F.try_variant_get(both, "$[2]", "variant").isNull(), F.try_variant_get(both, "$[0]", "variant"))


def json_scalar(json_text: Column | str, key: str) -> Column:
    """Top-level ``key`` (exact case) of a JSON object as text, or NULL unless a scalar."""
    return variant_scalar(parsed(json_text), key)


def variant_scalar(variant: Column, key: str) -> Column:
    """Top-level ``key`` of an already parsed variant, as text, or NULL unless a scalar."""
    path = "$." + key if key.isidentifier() else '$["' + key + '"]'
    value = F.try_variant_get(variant, path, "variant")
    kind = F.schema_of_variant(value)
    is_scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.when(is_scalar, F.try_variant_get(value, "$", "string"))


def request_param(key: str) -> Column:
    """Scalar ``key`` of ``requestParameters``."""
    return json_scalar("requestParameters", key)


def is_valid_json(json_text: Column | str) -> Column:
    """True when the text parses as JSON, NULL when the text is NULL."""
    c = _col(json_text)
    return F.when(c.isNotNull(), parsed(c).isNotNull())


def is_json_object(json_text: Column | str) -> Column:
    """True when the text parses as a JSON object."""
    v = parsed(json_text)
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_string(json_text: Column | str, key: str) -> Column:
    """Top-level ``key`` of a JSON object when its value is a JSON string, else NULL."""
    v = parsed(json_text)
    path = "$." + key if key.isidentifier() else '$["' + key + '"]'
    value = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
