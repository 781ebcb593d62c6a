"""Strict parsers for string values. Each returns null for invalid input instead of raising an error.

Spark's casts are too lenient for validation: they accept padding, ``NaN``, ``1d`` and dates without
a day. The format is therefore validated with a regex first, and the cast only converts and checks the range.
"""

_INTEGER = r"-?[0-9]+"
_DIGITS_WITH_POINT = r"(?:[0-9]++\.?[0-9]*|\.[0-9]+)"
_PLAIN_DECIMAL = rf"-?{_DIGITS_WITH_POINT}"
_SCIENTIFIC = rf"[+-]?{_DIGITS_WITH_POINT}(?:[eE][+-]?[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _parse(text: str, pattern: str, sql_type: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {sql_type}), NULL)"


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse an integer with an optional minus sign."""
    return _parse(text, _INTEGER, sql_type)


def parse_plain_decimal(text: str) -> str:
    """Parse a double with an optional minus sign and decimal point, but no exponent."""
    return _parse(text, _PLAIN_DECIMAL, "double")


def parse_number(text: str, sql_type: str = "double") -> str:
    """Parse a number with an optional sign, decimal point and exponent. It must be finite in ``sql_type``."""
    number = _parse(text, _SCIENTIFIC, sql_type)
    # Zero times infinity is NaN. Unlike a conditional, this form lets Spark parse the value only once.
    return f"nanvl({number} + 0F * {number}, {sql_type}(NULL))"


def parse_date(text: str) -> str:
    """Parse a valid date in yyyy-MM-dd format."""
    return _parse(text, _DATE, "date")


def parse_timestamp(text: str) -> str:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format."""
    return _parse(text, _TIMESTAMP, "timestamp_ntz")


def parse_as(text: str, sql_type: str) -> str:
    """Parse a string with the strict parser for ``sql_type``."""
    match sql_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, sql_type)
        case "float" | "double":
            return parse_number(text, sql_type)
        case "date":
            return parse_date(text)
        case "timestamp_ntz":
            return parse_timestamp(text)
    raise ValueError(f"cells can't be read as {sql_type!r}")
