"""Strict JSON parsing of message payloads, with a cheap prefilter that avoids most of the parsing."""

import re
import secrets
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tillhouse.functions.values import literal

PayloadPrefilter = Mapping[str, Collection[str]]

VARIANT_MAP_TYPE = "map<string, variant>"

_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flawed')"""

# Random field name, so producers cannot predict it and payloads cannot spoof it.
_SENTINEL = f"s{secrets.token_hex(6)}"

# Each match resumes where the previous one ended and consumes whole strings, so numbers inside strings never match.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_FLOAT_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|-?\d++(?![.eE])|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)'


def string_struct_type(field_names: Iterable[str]) -> str:
    """Return the DDL type of a struct whose fields are all strings."""
    return f"struct<{', '.join(f'`{name}`: string' for name in field_names)}>"


def with_parsed_body(
    messages: DataFrame, fields_ddl: str, strict: bool = False
) -> DataFrame:
    """Parse the payload into a ``body`` struct of ``fields_ddl``, or null unless it is exactly one JSON object.

    Numbers keep their original text. A field of the wrong type, such as a boolean or an object declared as a string,
    becomes null without affecting other fields. With ``strict``, a non-null payload that is not a JSON object raises.
    """
    # from_json ignores trailing content after the first value, so wrap the payload in an array with a sentinel.
    # The wrapper only parses intact if the payload is exactly one value.
    wrapped = f"""'{{"{_SENTINEL}":[' || payload || ',{{"{_SENTINEL}":true}}]}}'"""
    wrapper_type = f"struct<{_SENTINEL}: array<struct<{fields_ddl}, {_SENTINEL}: boolean>>, flawed: string>"
    parsed = f"from_json({wrapped}, {literal(wrapper_type)}, {_PARSER_OPTIONS})"
    pair = f"json.{_SENTINEL}"
    schema = StructType.fromDDL(fields_ddl)
    fast_path = (
        f"if(size({pair}) = 2 AND get({pair}, 1).{_SENTINEL}, get({pair}, 0), NULL)"
    )

    # from_json reports container type mismatches and syntax errors alike, coerces other values to strings, and rounds
    # decimals. The few payloads that may be affected are reparsed as a variant.
    strings = f"concat_ws(chr(1), '', {', '.join(_string_field_exprs(f'get({pair}, 0)', schema))})"
    needs_reparse = rf"""json.flawed IS NOT NULL OR {strings} RLIKE r'\x01(?:[{{\[]|true|false|-?\d++\.|"?-?Infinity)'
        AND ({strings} RLIKE r'\x01(?:[{{\[]|true|false)' OR payload RLIKE r':\s*+-?\d++[.eE][^",}}]*+[,}}]')"""
    variant = f"""try_parse_json('[' || regexp_replace(payload, r'{_NEXT_FLOAT_PATTERN}', '$1"$2"') || ',"{_SENTINEL}"]')"""
    slow_path = f"""transform(array(try_cast({variant} AS array<variant>)), pair -> if(
        try_cast(get(pair, 1) AS string) = '{_SENTINEL}', {_strict_cast_sql("get(pair, 0)", schema, _SENTINEL)}, NULL))[0]"""

    body = f"if({needs_reparse}, {slow_path}, {fast_path})"
    if strict:
        body = f"coalesce({body}, if(payload IS NULL, NULL, raise_error('Unreadable JSON in message ' || msg_id)))"
    # Parsing inside a generator stops Catalyst from repeating the parse in every downstream filter.
    parsed_df = messages.selectExpr(
        "*", f"explode_outer(transform(array({parsed}), json -> {body})) AS body"
    )
    return parsed_df.withColumn("body", F.col("body").dropFields(_SENTINEL))


def _string_field_exprs(expr: str, data_type: DataType) -> list[str]:
    """Return a SQL expression for each string or string array nested in a parsed value."""
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in _string_field_exprs(f"{expr}.`{field.name}`", field.dataType)
        ]
    if isinstance(data_type, ArrayType):
        return _string_field_exprs(expr, data_type.elementType)
    return [f"map_values({expr})" if isinstance(data_type, MapType) else expr]


def _strict_cast_sql(variant: str, data_type: DataType, *null_fields: str) -> str:
    """Build SQL that casts a variant to ``data_type``, replacing values of the wrong type with null."""
    if isinstance(data_type, StructType):
        fields = [
            f"{_strict_cast_sql(f'members[{literal(f.name)}]', f.dataType)} AS `{f.name}`"
            for f in data_type
        ]
        struct = f"struct({', '.join([*fields, *[f'NULL AS {name}' for name in null_fields]])})"
        return f"transform(array(try_cast({variant} AS {VARIANT_MAP_TYPE})), members -> nvl2(members, {struct}, NULL))[0]"
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({variant} AS array<variant>), item -> {_strict_cast_sql('item', data_type.elementType)})"
    if isinstance(data_type, MapType):
        cast_lambda = f"(name, item) -> {_strict_cast_sql('item', data_type.valueType)}"
        return f"transform_values(try_cast({variant} AS {VARIANT_MAP_TYPE}), {cast_lambda})"
    return f"if(substr(to_json({variant}), 1, 1) IN ('{{', '[', 't', 'f'), NULL, string({variant}))"


def prefilter_messages(messages: DataFrame, *prefilters: PayloadPrefilter) -> DataFrame:
    """Drop messages that cannot match any of ``prefilters``, without parsing them.

    A prefilter maps field names, at any depth, to their allowed values; every field must match. The text search costs
    a tenth as much as parsing. There are no false negatives: payloads with escaped ASCII characters are always kept.
    """
    return messages.filter(build_prefilter_predicate(*prefilters))


def build_prefilter_predicate(*prefilters: PayloadPrefilter) -> str:
    """Build the SQL predicate used by ``prefilter_messages``. It evaluates to null for a null payload."""
    predicates = [
        " AND ".join(
            [
                _member_match_sql(field_name, values)
                for field_name, values in prefilter.items()
            ]
            or ["true"]
        )
        for prefilter in prefilters
    ]
    return " OR ".join([*predicates, r"payload RLIKE r'\\u00'"])


def _member_match_sql(field_name: str, values: Collection[str]) -> str:
    if not all(re.fullmatch(r"\w+", text, re.ASCII) for text in (field_name, *values)):
        return "true"
    return rf"""payload RLIKE r'"{field_name}"\s*:\s*"?(?:{"|".join(values)})'"""
