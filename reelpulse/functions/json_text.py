"""Strict parsing of JSON objects against a declared schema."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"

# The field name is random so that input cannot spoof the JSON wrapper around it.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def parse_json_object(json_sql: str, schema_ddl: str) -> Column:
    """Parse the SQL expression ``json_sql`` with ``schema_ddl``; return null unless it is one well-formed JSON object.

    ``from_json`` alone cannot validate this: it ignores trailing content, and a single type mismatch
    makes it drop the entire enclosing array. The input is therefore wrapped in an array with a sentinel
    element that is reached only if there is no trailing content. The few inputs that do not match the
    schema are reparsed as a variant, where only the mismatched value becomes null, or one nesting level
    at a time if they contain duplicate keys, which variants reject.

    The result is a generator expression that emits exactly one row per input row. This prevents Spark
    from inlining the parse into every downstream filter.
    """
    wrapped_sql = f"""concat('{{"{_SENTINEL_KEY}":[', {json_sql}, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    array_ddl = f"ARRAY<STRUCT<{schema_ddl}, {_SENTINEL_KEY} BOOLEAN>>"
    direct_sql = f"from_json({wrapped_sql}, '{_SENTINEL_KEY} {array_ddl}, unread STRING', {_STRICT_JSON_OPTIONS})"
    variant_sql = f"try_variant_get(try_parse_json({wrapped_sql}), '$.{_SENTINEL_KEY}', '{array_ddl}')"
    nested_sql = f"{_build_nested_parse_sql(wrapped_sql, StructType.fromDDL(f'{_SENTINEL_KEY} {array_ddl}'))}.{_SENTINEL_KEY}"
    fallback_sql = f"coalesce({variant_sql}, {nested_sql})"
    parse_sql = f"transform(array({direct_sql}), read -> IF(read.unread IS NULL, read.{_SENTINEL_KEY}, {fallback_sql}))"
    return F.explode(
        F.transform(
            F.expr(parse_sql),
            lambda parsed: F.when(
                (F.size(parsed) == 2) & F.get(parsed, 1)[_SENTINEL_KEY],
                parsed[0].dropFields(_SENTINEL_KEY),
            ),
        )
    )


def members(map_sql: str, key_pattern: str, value_sql: str = "member.value") -> str:
    """Build SQL that filters a parsed map to keys matching ``key_pattern`` and maps each key to ``value_sql``.

    Duplicate keys keep their last value. Entries for which ``value_sql`` is null are dropped.
    """
    keep_first_sql = "filter(entries, (member, place) -> array_position(entries.key, member.key) = place + 1)"
    deduplicated_sql = f"reverse(transform(array(reverse(map_entries({map_sql}))), entries -> {keep_first_sql})[0])"
    matched_sql = f"transform(filter({deduplicated_sql}, member -> member.key RLIKE r'{key_pattern}'), member -> (member.key, {value_sql}))"
    return f"map_filter(map_from_entries({matched_sql}), (name, found) -> found IS NOT NULL)"


def _build_nested_parse_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL to parse a value as ``data_type``, reading each level as strings first. Arrays must be pre-split."""
    if isinstance(data_type, ArrayType):
        return f"transform({value_sql}, entry -> {_build_nested_parse_sql('entry', data_type.elementType)})"
    if isinstance(data_type, MapType):
        level_sql = (
            f"from_json({value_sql}, 'MAP<STRING, STRING>', {_STRICT_JSON_OPTIONS})"
        )
        return f"transform_values({level_sql}, (name, member) -> {_build_nested_parse_sql('member', data_type.valueType)})"
    if not isinstance(data_type, StructType):
        return f"try_cast({value_sql} AS {data_type.simpleString()})"
    shallow_ddl = ", ".join(
        f"{f.name} {'ARRAY<STRING>' if isinstance(f.dataType, ArrayType) else 'STRING'}"
        for f in data_type
    )
    fields_sql = ", ".join(
        f"{_build_nested_parse_sql(f'level.{f.name}', f.dataType)} AS {f.name}"
        for f in data_type
    )
    level_sql = f"IF(startswith({value_sql}, '{{'), from_json({value_sql}, '{shallow_ddl}', {_STRICT_JSON_OPTIONS}), NULL)"
    return f"transform(array({level_sql}), level -> IF(level IS NULL, NULL, struct({fields_sql})))[0]"
