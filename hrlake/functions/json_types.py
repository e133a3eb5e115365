"""JSON value types as the document jobs name them.

A JSON number without fraction or exponent is 'int', any other number 'float', a string
'str', true/false 'bool'; null has no type. Objects and arrays are 'object' and 'array'.
The type is read from Spark's Variant encoding: integral literals parse to integer types,
literals with a fraction or exponent to DECIMAL or DOUBLE. Numbers whose type that encoding would
lose are rewritten first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole decimals this large or larger are integers that a BIGINT cannot hold.
BIGINT_END = float(1 << 63)

INT, FLOAT, STR, BOOL, OBJECT, ARRAY = "int", "float", "str", "bool", "object", "array"
SCALAR_TYPES = (INT, FLOAT, STR, BOOL)


def json_type(v: Column) -> Column:
    """The JSON type of a Variant value; NULL for JSON null or a missing value."""
    s = F.schema_of_variant(v)
    return (F.when(s.isNull() | (s == "VOID"), F.lit(None).cast("string"))
            .when(s.startswith("OBJECT"), F.lit(OBJECT))
            .when(s.startswith("ARRAY"), F.lit(ARRAY))
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(INT))
            .when(s.rlike(r"^DECIMAL\(\d+,0\)$") & (F.abs(F.try_variant_get(v, "$", "double")) >= BIGINT_END), F.lit(INT))
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit(FLOAT))
            .when(s == "STRING", F.lit(STR))
            .when(s == "BOOLEAN", F.lit(BOOL)))


def keep_number_types(text: Column) -> Column:
    """JSON text in which numbers beyond 64 bits are written so that a Variant keeps their type.

    A Variant drops zeros behind the point, and turns whole numbers of over 38 digits into doubles. So
    99999999999999999999.0 gets an exponent, and longer whole numbers keep 38 digits, still too
    large for any integer column. Strings stay as they are. Few texts hold such numbers.
    """
    def rewrite(piece: Column) -> Column:
        whole = F.regexp_replace(piece, r"(?<![0-9.eE+-])(-?[0-9]{38})[0-9]++(?![.eE])", "$1")
        return F.when(piece.startswith('"'), piece).otherwise(F.regexp_replace(whole, r"(?<=[0-9]{19})\.0++(?![0-9eE])", ".0e0"))
    pieces = F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]|\\.)*+"|[^"]++|"'), F.lit(0))
    return F.when(text.rlike("[0-9]{19}"), F.array_join(F.transform(pieces, rewrite), "")).otherwise(text)


def parse_whole(text: Column) -> Column:
    """JSON text as a Variant; NULL unless all of the text is one value.

    Spark's parser stops behind the first value. As the first of two elements, with the second
    known, a value with anything behind it no longer gives such a pair. Only text that itself
    holds the end of such a pair needs a second look, with another second element.
    """
    text = keep_number_types(text)
    pairs = [F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{k}]"))) for k in (0, 1)]
    whole = [(F.size(F.try_variant_get(p, "$", "array<variant>")) == 2) & (F.try_variant_get(p, "$[1]", "int") == k)
             for k, p in enumerate(pairs)]
    sure = F.when(text.rlike(r",\s*0\s*\]"), whole[1]).otherwise(F.lit(True))
    return F.when(whole[0] & sure, F.try_variant_get(pairs[0], "$[0]", "variant"))


def parse_or_fail(text: Column) -> Column:
    """Like ``parse_whole``, but text that is not one JSON value fails the job."""
    v = parse_whole(text)
    return F.when(text.isNull() | v.isNotNull(), v).otherwise(
        F.parse_json(F.concat(F.lit("not one JSON value: "), text)))  # raises, and names the text


def field(v: Column, path: str) -> Column:
    """The Variant value at a JSON path such as '$.contact.city' (NULL when missing)."""
    return F.try_variant_get(v, path, "variant")


def typed(v: Column, json_kind: str) -> Column:
    """The value as its Spark column type when its JSON type is ``json_kind``, else NULL."""
    spark_type = {INT: "bigint", FLOAT: "double", STR: "string", BOOL: "boolean"}[json_kind]
    return F.when(json_type(v) == json_kind, F.try_variant_get(v, "$", spark_type))


def field_of_type(v: Column, path: str, json_kind: str) -> Column:
    """The value at ``path`` when it has JSON type ``json_kind``, else NULL."""
    return typed(field(v, path), json_kind)
