"""SQL expressions for strict JSON parsing. Malformed input yields null instead of raising an error."""

from tidemark.functions.sql import literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_SCIENTIFIC_NOTATION_PATTERN = r"\A(-?[0-9]+)(?:\.([0-9]+))?[eE]([-+]?0*[0-9]{1,9})\z"
_OFFSET_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d(:?\d\d)?)\z"
)

# Group 2 captures the next unquoted number with a fraction or an exponent; group 1 captures the text before it.
_NEXT_NON_INTEGER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*+[,\]}])"
)

_NON_STRING_PREFIX_PATTERN = r"\A([-0-9\[{]|true|false)"

# The only two ways in which a JSON string can end in "#".
_SENTINEL_SUFFIXES = '#"', r'\u0023"'


def parse_strict_json(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one JSON value of that type.

    On its own, ``from_json`` returns partial results for truncated documents, ignores trailing content and accepts
    an object as a single-element array. To reject these cases, the text is wrapped in an outer object and followed
    by a sentinel key that does not occur in the text. The parsed object has exactly the two expected keys only if
    the text was a single complete value.

    The sentinel is ``#``, or a hash of the text if the text may contain that string. The parser interns every new key
    and copies its symbol table to do so, so a unique sentinel per row would cost more than the parsing itself.
    """
    may_contain_sentinel = " OR ".join(
        f"contains({text}, {literal(suffix)})" for suffix in _SENTINEL_SUFFIXES
    )
    sentinel = f"if({may_contain_sentinel}, string(xxhash64({text})), '#')"
    wrapped = f"""concat('{{"members":{{"document":', {text}, ',"', {sentinel}, '":null}}}}')"""
    schema = literal(f"members MAP<STRING, {data_type}>, corrupt STRING")
    is_valid = f"parsed.corrupt IS NULL AND map_keys(parsed.members) = array('document', {sentinel})"
    return f"""
        transform(
            array(from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})), parsed -> if({is_valid}, parsed.members['document'], NULL)
        )[0]"""


def quote_non_integers(text: str) -> str:
    """Quote non-integer JSON numbers so that they are not rounded to a double when parsed as strings."""
    quoted_numbers = (
        f"""regexp_replace({text}, {literal(_NEXT_NON_INTEGER_PATTERN)}, '$1"$2"')"""
    )
    return f"if({text} RLIKE '[0-9][.eE]', {quoted_numbers}, {text})"


def parse_bigint(text: str) -> str:
    """Parse a 64-bit integer such as ``37``, ``37.0`` or ``3.7e1``, shifting the decimal point without rounding."""
    integer_part, fraction, exponent = (
        f"regexp_extract({text}, {literal(_SCIENTIFIC_NOTATION_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    fields = f"trim(TRAILING '0' FROM {integer_part} || {fraction}) AS digits, length({integer_part}) + bigint({exponent}) AS point"
    shifted = """
        CASE WHEN number.digits IN ('', '-') THEN 0
             WHEN number.point - length(number.digits) BETWEEN 0 AND 18
             THEN try_cast(rpad(number.digits, int(number.point), '0') AS BIGINT) END"""
    return f"""
        CASE WHEN {text} RLIKE {literal(_INTEGER_PATTERN)} THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)
             WHEN {text} RLIKE {literal(_SCIENTIFIC_NOTATION_PATTERN)}
             THEN transform(array(struct({fields})), number -> {shifted})[0] END"""


def parse_double(text: str) -> str:
    """Parse a double in JSON number syntax. A plain cast would also accept ``NaN`` or ``1d``."""
    return (
        f"if({text} RLIKE {literal(_NUMBER_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"
    )


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp. A UTC offset is required so the result is independent of the session time zone."""
    return f"if({text} RLIKE {literal(_OFFSET_TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP), NULL)"


def json_number(variant: str) -> str:
    """Cast a variant to a double if it is a JSON number. Numeric strings, booleans and other types yield null."""
    is_number = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"if({is_number}, try_cast({variant} AS DOUBLE), NULL)"


def may_be_non_string(text: str) -> str:
    """Check whether a value parsed as a string could have been a JSON number, boolean, array or object."""
    return f"({text} RLIKE {literal(_NON_STRING_PREFIX_PATTERN)})"
