"""SQL expressions that parse and sanitize numbers, mapping invalid values to null."""

# ASCII digits with optional sign, decimal point and exponent. Spark's cast is too lenient: it also accepts
# "NaN", "1d", hexadecimal and padded text. Possessive quantifiers prevent backtracking on long invalid input.
_DECIMAL_PATTERN = r"r'\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z'"
_SHORT_INTEGER_PATTERN = r"r'\A\d{1,18}+\z'"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither NaN nor infinite. Null input yields null."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, null)"


def trim_blanks(text: str) -> str:
    """Trim leading and trailing spaces and tabs from ``text``."""
    return rf"btrim({text}, ' \t')"


def is_blank(text: str) -> str:
    """Check whether ``text`` is empty or contains only spaces and tabs."""
    return rf"NOT {text} RLIKE '[^ \t]'"


def parse_double(text: str) -> str:
    """Parse ``text`` as a double, yielding null if it is malformed and infinity on overflow."""
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, double({text}), null)"


def parse_finite(text: str) -> str:
    """Parse ``text`` as a finite double, yielding null if it is malformed or overflows."""
    return finite_or_null(parse_double(text))


def parse_integer(text: str) -> str:
    """Parse ``text`` as a bigint, truncating toward zero. Malformed input or 64-bit overflow yields null.

    The value is cast through a decimal type because a double loses precision for ids above 2**53.
    """
    return f"""CASE
        WHEN {text} RLIKE {_SHORT_INTEGER_PATTERN} THEN bigint({text})
        WHEN NOT {text} RLIKE {_DECIMAL_PATTERN} THEN null
        WHEN abs(double({text})) < 1 THEN 0L
        WHEN abs(double({text})) < 1e19 THEN try_cast(try_cast({text} AS decimal(38, 19)) AS bigint)
    END"""


def round_down(value: str, step: int) -> str:
    """Round the integer ``value`` toward negative infinity to a multiple of ``step``."""
    return f"({value}) - pmod({value}, {step})"
