"""Strict JSON parsing using only built-in expressions.

Input is well formed if it is exactly one UTF-8 JSON object. A member of the wrong type parses as
null without affecting the others, and duplicate keys resolve to the last value. ``from_json`` alone
is not enough: it ignores trailing text, does not distinguish type mismatches from syntax errors,
and keeps an earlier value when a duplicate key has a value of the wrong type.

The fast path parses input directly into its schema and handles nearly every row. The remaining rows
are reparsed as *tokens*: every scalar is rewritten as a string that encodes its original type, so
type mismatches cannot occur and any failure is a syntax error.

    "21.5"  ->  ~21.5        21.5  ->  21.5~        true, [...] and {...} keep their text
"""

import secrets
from collections.abc import Callable
from functools import lru_cache, reduce, wraps
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_NO_LIMIT = str(2**31 - 1)
_TOKEN_MARKER = "~"
# The key is random so that input cannot close its parsing envelope or forge the end marker.
_SENTINEL = secrets.token_hex(8)
# The parser rejects longer names, so they are split across several members.
_MAX_NAME_BYTES = 50_000
_NAME_CONTINUATION = "^"
_NAME_SEPARATOR = f'":null,"{_NAME_CONTINUATION}'
# Possessive quantifiers keep matching linear and avoid stack overflows on very long strings.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity"
_NAME_CHUNK = r'(?:\A"|\G)(?:\\u[dD][89abAB]..\\u.{4}|\\u.{4}|\\.|[^"\\]){4096}+'
_FLAT_OBJECT = r'\A\s*:\s*(\{\s*+(?:"[^"]*+"[^"{}]*+)++\})'
_INTEGER_TOKEN = rf"\A(-?\d+){_TOKEN_MARKER}\z"
_DOUBLE_TOKEN = (
    rf"\A(?:{_TOKEN_MARKER}(?=(?:NaN|-?Infinity)\z)|(?=[-\dNI]))([^{_TOKEN_MARKER}]+)"
)


def _cache_per_context(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache an expression per SparkContext, since building it takes many JVM calls."""
    cached_build = lru_cache(lambda _context, *args, **kwargs: build(*args, **kwargs))

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        return cached_build(SparkSession.active().sparkContext, *args, **kwargs)

    return wrapper


@_cache_per_context
def read_object(column: str, schema: StructType) -> Column:
    """Parse a string or binary column into a struct, or null if the JSON is malformed."""
    text = _validate_utf8(column)
    fast_path = _let(
        _parse_strict(text, schema),
        lambda value: when(~_needs_tokenising(value, schema).eqNullSafe(True), value),
    )
    return coalesce(fast_path, _from_token(_tokenise(text), schema))


@_cache_per_context
def member_object(column: str, name: str) -> Column:
    """Extract a top-level member's object value as JSON text, preserving number formatting.

    Return ``{}`` if the member is missing, and null if it is not an object or the JSON is malformed.
    """
    key = f'"{name}"'

    def extract_flat_object(text: Column) -> Column:
        # Without escapes, a key that occurs once must be this member; a flat object ends at "}".
        is_unambiguous = ~text.contains("\\") & (substring_index(text, key, 2) == text)
        parsed = _parse_strict(text, StructType().add(name, StructType()))
        extracted = regexp_extract(substring_index(text, key, -1), _FLAT_OBJECT, 1)
        non_empty = _let(extracted, lambda value: when(value != "", value))
        return when(is_unambiguous & parsed[name].isNotNull(), non_empty)

    def rebuild_from_tokens(members: Column) -> Column:
        matches = F.filter(
            members, lambda member: member["key"] == _TOKEN_MARKER + name
        )
        token = element_at(array_prepend(matches["value"], "{}"), -1)
        return _let(
            token, lambda value: when(value.startswith("{"), _detokenise(value))
        )

    return coalesce(
        _let(_validate_utf8(column), extract_flat_object),
        _let(_parse_members(column), rebuild_from_tokens),
    )


def mask_json_values(column: str) -> Column:
    """Replace simple member values with constants; return null for invalid UTF-8.

    Strings become ``"10"``, integers ``10`` and decimals ``1.0``. Names, types and well-formedness
    are preserved, so payloads with the same layout become identical.
    """
    # A quote after a letter closes a string, so this cannot match inside one.
    end_of_name = r'":(?<=\w":) ?'
    string = r'(")[^"\\\x00-\x1f]*+(?=")'
    number = r"-?(?:0|[1-9]\d*+)(?:(\.)\d++)?(?=[,}])"
    return regexp_replace(
        _validate_utf8(column), f"{end_of_name}(?:{string}|{number})", r'":$1\1$2\0'
    )


def distinct_members(column: str) -> Column:
    """Return top-level members deduplicated by name, keeping the last; null for malformed JSON.

    Pass each element of the array to :func:`member_name` and :func:`member_type`.
    """

    def with_index(member: Column, index: Column) -> Column:
        return struct(member["key"].alias("key"), index, member["value"].alias("value"))

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries, lambda m, i: ~m["key"].eqNullSafe(get(entries, i + 1)["key"])
        )

    return _let(
        sort_array(transform(_parse_members(column), with_index)), keep_last_per_key
    )


def member_name(member: Column) -> Column:
    """Return the unescaped name of a :func:`distinct_members` element."""
    return substr(member["key"], lit(2))


def member_scalar(member: Column) -> Column:
    """Return a :func:`distinct_members` element's string or number value as text, else null."""
    return _scalar_text(member["value"])


def member_type(member: Column) -> Column:
    """Return the JSON type of a :func:`distinct_members` element."""
    token = member["value"]
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_TOKEN_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(~token.endswith(_TOKEN_MARKER), "boolean")
        .when(token.rlike(_INTEGER_TOKEN), "integer")
        .otherwise("float")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _validate_utf8(column: str) -> Column:
    return try_validate_utf8(col(column).cast("string"))


def _parse_strict(text: Column, data_type: StructType | MapType) -> Column:
    """Parse ``text`` if it is exactly one JSON object fully matching ``data_type``, else null.

    The text is wrapped in an array and followed by a sentinel. Any trailing content then either
    causes a syntax error or stops the sentinel from being the array's second and last element.
    """
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type, StructField(_SENTINEL, StringType())])
        if is_struct
        else data_type
    )
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":"end"}}]}}')),
        StructType().add(_SENTINEL, ArrayType(element_type)).add("flaw", "string"),
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "flaw",
            "maxNestingDepth": _NO_LIMIT,
            "maxStringLen": _NO_LIMIT,
        },
    )

    def unwrap_envelope(parsed: Column) -> Column:
        value, sentinel = (get(parsed[_SENTINEL], index) for index in (0, 1))
        is_valid = parsed["flaw"].isNull() & sentinel[_SENTINEL].isNotNull()
        return when(is_valid, value.dropFields(_SENTINEL) if is_struct else value)

    return _let(envelope, unwrap_envelope)


def _needs_tokenising(value: Column, data_type: DataType) -> Column:
    """Return whether the fast-path parse may have reformatted a number."""
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _needs_tokenising(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, StringType):
        return value.contains(".") | value.contains('"')
    return lit(False)


def _tokenise(text: Column) -> Column:
    """Mark every string, including names, and quote every number. Invalid JSON stays invalid."""
    string = rf'"({_STRING_BODY})"?'
    # Match numbers only in value position: quoting one before a colon would make it a valid name.
    number = rf"(?=[-\dNI])(?<!\d)({_NUMBER})(?=\s*+[,}}\]])"
    tokens = regexp_replace(text, f"(?s){string}|{number}", f'"$2{_TOKEN_MARKER}$1"')
    return _let(tokens, _split_long_names)


def _split_long_names(tokens: Column) -> Column:
    def split_name(part: Column) -> Column:
        is_name = part.startswith('"') & part.endswith(":")
        chunked = regexp_replace(part, _NAME_CHUNK, f"$0{_NAME_SEPARATOR}")
        return when(is_name, chunked).otherwise(part)

    parts = regexp_extract_all(
        tokens, lit(rf'(?s)"{_STRING_BODY}"?(?:\s*+:)?|[^"]++'), 0
    )
    rejoined = array_join(transform(parts, split_name), "")
    return when(octet_length(tokens) > _MAX_NAME_BYTES, rejoined).otherwise(tokens)


def _rejoin_split_names(members: Column) -> Column:
    def merge_member(acc: Column, member: Column) -> Column:
        name = concat(element_at(acc, -1)["key"], member_name(member))
        merged = array_append(
            F.slice(acc, 1, size(acc) - 1), member.withField("key", name)
        )
        return when(is_continuation(member), merged).otherwise(
            array_append(acc, member)
        )

    def is_continuation(member: Column) -> Column:
        return member["key"].startswith(_NAME_CONTINUATION)

    merged = aggregate(
        members, array().cast("array<struct<key:string,value:string>>"), merge_member
    )
    return when(exists(members, is_continuation), merged).otherwise(members)


def _detokenise(text: Column) -> Column:
    """Reverse :func:`_tokenise` on the compact JSON that Spark returns for an array or object."""
    text = replace(text, lit(_NAME_SEPARATOR))
    with_numbers = regexp_replace(
        text, rf'([:,\[])"({_NUMBER}){_TOKEN_MARKER}"', "$1$2"
    )
    return regexp_replace(with_numbers, rf'"{_TOKEN_MARKER}({_STRING_BODY})"', '"$1"')


def _parse_members(column: str) -> Column:
    """Return top-level names and tokens in document order, including duplicate names."""
    tokens = _tokenise(_validate_utf8(column))
    members = map_entries(_parse_strict(tokens, MapType(StringType(), StringType())))
    return _let(members, _rejoin_split_names)


def _scalar_text(token: Column) -> Column:
    string = substr(token, lit(2))
    number = btrim(token, lit(_TOKEN_MARKER))
    return when(token.startswith(_TOKEN_MARKER), string).when(
        token.endswith(_TOKEN_MARKER), number
    )


def _from_token(token: Column, data_type: DataType) -> Column:
    """Convert a token to ``data_type``, returning null on a type mismatch."""
    if isinstance(data_type, StructType):
        token_schema = StructType(
            [
                StructField(_TOKEN_MARKER + field.name, StringType())
                for field in data_type
            ]
        )

        def convert_fields(tokens: Column) -> Column:
            fields = (
                _from_token(tokens[_TOKEN_MARKER + f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return when(tokens.isNotNull(), struct(*fields))

        return _let(_parse_strict(token, token_schema), convert_fields)
    if isinstance(data_type, IntegerType):
        return regexp_extract(token, _INTEGER_TOKEN, 1).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return regexp_extract(token, _DOUBLE_TOKEN, 1).try_cast(data_type)
    if isinstance(data_type, StringType):
        return _scalar_text(token).otherwise(_detokenise(token))
    raise TypeError(f"cannot read JSON into {data_type.simpleString()}")
