"""Strict string parsers. Each returns null for invalid input, regardless of ANSI mode."""

# Spark's built-in casts are more lenient than these patterns: they accept tabs, "NaN", "1d" or a bare date.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
CODE_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]*)? *\z"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def split_fields(line: str) -> str:
    """Split a pipe-delimited line without quote handling or whitespace trimming. Trailing empty fields are dropped."""
    return (
        rf"coalesce(split(nullif(trim(TRAILING '|' FROM {line}), ''), r'\|'), array())"
    )


def to_integer(value: str, sql_type: str = "INT") -> str:
    """Parse an integer that fits ``sql_type``. Surrounding spaces and a sign are allowed; ``3.0`` is not."""
    return (
        f"IF({value} RLIKE r'{INTEGER_PATTERN}', try_cast({value} AS {sql_type}), NULL)"
    )


def to_number(value: str) -> str:
    """Parse a finite double in decimal or scientific notation."""
    cast_expr = f"try_cast({value} AS DOUBLE)"
    return f"IF({value} RLIKE r'{NUMBER_PATTERN}' AND abs({cast_expr}) < double('Infinity'), {cast_expr}, NULL)"


def to_code(value: str) -> str:
    """Parse a coded attribute as an int, truncating any fraction: `` 3 ``, ``03`` and ``3.7`` all parse to 3."""
    # Fast path: nearly all codes are a single character, which the cast validates correctly without the regex.
    is_parseable = f"octet_length({value}) = 1 OR {value} RLIKE r'{CODE_PATTERN}'"
    return (
        f"IF({is_parseable}, try_cast(substring_index({value}, '.', 1) AS INT), NULL)"
    )


def to_time(value: str) -> str:
    """Parse a ``TIMESTAMP_NTZ``, requiring the exact format ``yyyy-MM-dd HH:mm:ss`` and a valid calendar date."""
    return (
        f"IF({value} RLIKE r'{TIME_PATTERN}', try_cast({value} AS TIMESTAMP_NTZ), NULL)"
    )
