"""SQL expression builders for parsing CSV lines and cleaning their fields."""

from collections.abc import Sequence

from tidemark.functions.sql import literal, literals

# Field values treated as null. They are matched before trimming.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "None", "NULL", "null")

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Header prefix of an accidentally exported index column. Such a header can also be empty.
INDEX_PREFIX = "Unnamed"

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"
_CSV_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_QUOTED_FIELD_PATTERN = r'\A"((?:[^"]++|"")*+)"?'


def csv_fields(line: str) -> str:
    """Return SQL that splits an RFC 4180 line into an array of unquoted fields.

    Unlike ``from_csv``, this distinguishes empty from missing fields. An unclosed quote extends to the end of the line.
    """
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {literal(_CSV_FIELD_PATTERN)}, 1)"
    )
    quoted_content = f"""replace(regexp_extract(field, {literal(_QUOTED_FIELD_PATTERN)}), '""', '"')"""
    unquoted = f"concat({quoted_content}, regexp_replace(field, {literal(_QUOTED_FIELD_PATTERN)}, ''))"
    return f"""
        CASE WHEN contains({line}, '"')
             THEN transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))
             ELSE split({line}, ',') END"""


def ends_inside_quotes(line: str) -> str:
    """Return SQL that checks whether a record's first line has an unclosed quote, making it a multiline record."""
    return f"""(contains({line}, '"') AND {line} RLIKE {literal(_UNCLOSED_QUOTE_PATTERN)})"""


def strip(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace; plain ``trim`` only removes spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean_field(field: str, missing_tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Return SQL that maps missing-value tokens to null and trims all other values."""
    return f"if({field} IN ({literals(missing_tokens)}), NULL, {strip(field)})"


def clean_label(field: str, missing_tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Return SQL that cleans a label and removes all periods, since some exports append one to the class name."""
    return f"replace({clean_field(field, missing_tokens)}, '.', '')"


def is_integer(text: str) -> str:
    """Return SQL that checks for an integer of at most 18 digits, which is guaranteed to fit in 64 bits."""
    return f"({text} RLIKE {literal(_INTEGER_PATTERN)})"


def is_decimal(text: str) -> str:
    """Return SQL that checks for a number with at most 18 integer digits and an optional fractional part."""
    return f"({text} RLIKE {literal(_DECIMAL_PATTERN)})"


def is_index_header(header: str) -> str:
    """Return SQL that checks whether a header belongs to an accidentally exported index column."""
    return f"({header} = '' OR startswith({header}, {literal(INDEX_PREFIX)}))"
