"""JSON object handling for free-form detail columns kept as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EMPTY_OBJECT = "cast(map() as map<string,variant>)"


def json_object(c) -> Column:
    """Parses text into a map of top-level keys to variant values; text that is not a JSON
    object (an array, a scalar, malformed text or NULL) counts as the empty object."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_parse_json(c)
    return F.coalesce(F.try_variant_get(parsed, "$", "map<string,variant>"), F.expr(EMPTY_OBJECT))


def merge_objects(older: Column, newer: Column) -> Column:
    """Shallow merge: a key of the newer object replaces the older value, even with null;
    keys only in the older object stay."""
    kept = F.map_filter(older, lambda k, v: ~F.array_contains(F.map_keys(newer), k))
    return F.map_concat(kept, newer)


def object_text(m: Column) -> Column:
    """Renders a map of variants as JSON text with keys sorted."""
    return F.to_json(F.parse_json(F.to_json(m)))
