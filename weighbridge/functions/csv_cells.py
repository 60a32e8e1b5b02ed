"""Parse and encode ledger CSV cells: Windows-1252, one row per line, US date and number formats.

Spark only supports Windows-1252 with a legacy setting enabled. It differs from Latin-1 only in bytes 0x80-0x9F, so
text is read and written as Latin-1 and the characters in that range are translated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSTHROUGH_ENCODING = "ISO-8859-1"

# Bytes that decode differently in the two encodings, and their characters. Unassigned bytes keep their code points.
_CP1252_ASSIGNED_BYTES = bytes(
    byte for byte in range(0x80, 0xA0) if bytes([byte]).decode("cp1252", "ignore")
)
_LATIN_1_CHARS = _CP1252_ASSIGNED_BYTES.decode("latin-1")
_CP1252_CHARS = _CP1252_ASSIGNED_BYTES.decode("cp1252")

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long lines.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?+[^,]*+)'
_US_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_ISO_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?)?\z"
)
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def decode_line(raw_bytes: Column) -> Column:
    """Decode Windows-1252 bytes to a string."""
    as_utf8 = raw_bytes.cast("string")
    is_ascii = F.is_valid_utf8(as_utf8) & _is_ascii(as_utf8)
    return F.when(is_ascii, as_utf8).otherwise(
        F.translate(
            F.decode(raw_bytes, PASSTHROUGH_ENCODING), _LATIN_1_CHARS, _CP1252_CHARS
        )
    )


def decode_cell(text: Column) -> Column:
    """Decode a Windows-1252 cell that was read as Latin-1."""
    return F.when(_is_ascii(text), text).otherwise(
        F.translate(text, _LATIN_1_CHARS, _CP1252_CHARS)
    )


def encode_cell(text: Column) -> Column:
    """Translate text so that writing it as Latin-1 produces Windows-1252 bytes.

    Line breaks become spaces, unsupported characters become '?', and empty strings become null.
    """
    is_single_line_ascii = _is_ascii(text) & ~text.contains("\r") & ~text.contains("\n")
    encodable = F.regexp_replace(
        text, rf"[^\x00-\xFF{_CP1252_CHARS}]|[{_LATIN_1_CHARS}]", "?"
    )
    translated = F.translate(encodable, f"\r\n{_CP1252_CHARS}", f"  {_LATIN_1_CHARS}")
    return (
        F.when(text == "", None).when(is_single_line_ascii, text).otherwise(translated)
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. A quoted field extends to its closing quote or end of line."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is missing or empty. Text after a closing quote is dropped."""
    unquoted = F.replace(
        F.regexp_extract(field, rf'\A"({_QUOTED_TEXT_PATTERN})', 1),
        F.lit('""'),
        F.lit('"'),
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def parse_date(cell: Column) -> Column:
    """Parse a date in M/d/yyyy or yyyy-MM-dd format (the latter with an optional time); return null if invalid."""
    text = F.trim(cell)
    iso_date = F.when(text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10))
    return iso_date.when(
        text.rlike(_US_DATE_PATTERN),
        F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"),
    ).try_cast("date")


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number with optional sign, commas and exponent; return null if invalid."""
    text = F.replace(F.trim(cell), F.lit(","))
    number = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _is_ascii(text: Column) -> Column:
    """Check whether text is ASCII. Most text is, and this check is much cheaper than translating it."""
    return F.length(text) == F.octet_length(text)
