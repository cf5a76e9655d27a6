"""JSON values held as Spark variants: strict parsing, kinds, integer coercion.

Parsing uses ``try_parse_json`` so one bad text never fails a job. That
parser accepts trailing text after the first value, so strictness is checked
by parsing the text twice more inside a wrapper: once as the only element of
an array and once as the value of an object. Text after a complete value then
breaks at least one of the wrappers: ``,...`` adds an array element, ``]...``
closes the array early but is illegal in the object, and ``}...`` the reverse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds reported by json_kind, from the leading word of schema_of_variant.
NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL", "INT", "SMALLINT", "TINYINT")

# An integer written as text: optional surrounding white space, optional sign,
# ASCII digits only.
INTEGER_TEXT = r"^[\s\x1C-\x1F\x85\p{Z}]*([+-]?[0-9]+)[\s\x1C-\x1F\x85\p{Z}]*\z"

# Bytes of JSON text below which its variant stays far from the size limit.
LONG_TEXT = 16 << 20


def parse_strict_json(text: Column) -> Column:
    """Variant of ``text`` when it holds exactly one strict JSON value, else NULL."""
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    single = (
        F.try_variant_get(as_element, "$[0]", "variant").isNotNull()
        & F.try_variant_get(as_element, "$[1]", "variant").isNull()
    )
    return F.when(single & as_member.isNotNull(), F.try_variant_get(as_element, "$[0]", "variant"))


def listed_values(text: Column, name: str) -> Column:
    """The list at key ``name`` of a strict JSON object, as an array of variants; NULL without one.

    One variant holds 128 MiB at most, and a longer text parses to NULL. Texts
    that may be that large are read one list element at a time. An element that
    is too large itself keeps its place in the list, as NULL.
    """
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "maxStringLen": str((1 << 31) - 1)}

    def one_by_one(kind: str) -> Column:
        holder = f"struct<`{name}`: array<{kind}>>"
        as_element = F.from_json(F.concat(F.lit('{"k":['), text, F.lit("]}")), f"struct<k: array<{holder}>>", strict)["k"]
        as_member = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), f"struct<k: {holder}>", strict)["k"]
        return F.when((F.size(as_element) == 1) & as_member[name].isNotNull(), F.get(as_element, F.lit(0))[name])

    return F.coalesce(
        F.try_variant_get(parse_strict_json(text), f"$.{name}", "array<variant>"),
        F.when(
            F.octet_length(text) > LONG_TEXT,
            F.coalesce(one_by_one("variant"), F.transform(one_by_one("string"), lambda element: F.try_parse_json(element))),
        ),
    )


def json_kind(value: Column) -> Column:
    """OBJECT, ARRAY, STRING, BOOLEAN, VOID (JSON null) or a number kind; NULL when absent."""
    kind = F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)
    return F.when(value.isNotNull(), kind)


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*NUMBER_KINDS)


def member(value: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the key is absent, a variant null when it is JSON null."""
    return F.try_variant_get(value, path, "variant")


def text_of(value: Column) -> Column:
    """The string held by a JSON string, else NULL."""
    return F.when(json_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_digits(value: Column, kind: Column) -> Column:
    """The sign and digits of a JSON string holding an integer ('' when it holds none)."""
    return F.when(kind == "STRING", F.regexp_extract(F.try_variant_get(value, "$", "string"), INTEGER_TEXT, 1))


def integer_reading(value: Column, kind: Column, digits: Column) -> Column:
    """Integer reading of a JSON counter or id, from its kind and integer_digits.

    A JSON integer converts as is, a fraction is truncated toward zero, true
    and false are 1 and 0, and a string converts when it is an optional sign
    and ASCII digits after trimming white space. The struct holds:

    * ``readable``: the value is a number, a boolean or an integer text;
    * ``long``: the value as a 64-bit integer, NULL if unreadable or out of range;
    * ``exact``: the truncated value as decimal(38,0), for wide comparisons;
    * ``approx``: the truncated value as a double, for values beyond 38 digits.

    ``kind`` and ``digits`` should be columns computed once beforehand, so
    the conversions below do not parse the value again.
    """
    numeric = is_number_kind(kind) | (kind == "BOOLEAN")
    is_text = F.coalesce(digits != "", F.lit(False))
    as_decimal = F.try_variant_get(value, "$", "decimal(38,6)")
    as_double = F.try_variant_get(value, "$", "double")
    as_long = F.try_variant_get(value, "$", "bigint")
    # Decimals round at the last digit kept, so they only serve beyond 64 bits.
    wide = F.when(as_decimal >= 0, F.floor(as_decimal)).otherwise(F.ceil(as_decimal)).try_cast("decimal(38,0)")
    return F.struct(
        (numeric | is_text).alias("readable"),
        F.when(numeric, as_long)
        .when(is_text, digits.try_cast("bigint"))
        .alias("long"),
        F.when(numeric, F.coalesce(as_long.cast("decimal(38,0)"), wide))
        .when(is_text, digits.try_cast("decimal(38,0)"))
        .alias("exact"),
        F.when(numeric, F.when(as_double >= 0, F.floor(as_double)).otherwise(F.ceil(as_double)))
        .when(is_text, digits.try_cast("double"))
        .alias("approx"),
    )


def to_long(value: Column) -> Column:
    """A JSON counter or id as a 64-bit integer (see integer_reading), else NULL.

    For use on one value at a time; it evaluates the value's kind twice.
    """
    kind = json_kind(value)
    return integer_reading(value, kind, integer_digits(value, kind))["long"]
