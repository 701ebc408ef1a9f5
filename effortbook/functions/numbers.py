"""Numeric expressions for effort metrics: unit conversion, sums, safe division and rounding."""

SECONDS_PER_HOUR = 3_600
SECONDS_PER_PERSON_DAY = 28_800

# Floating-point values within this tolerance of zero are treated as zero.
TOLERANCE = "1e-9"


def to_hours(seconds: str) -> str:
    """Convert seconds to hours."""
    return f"(({seconds}) / {SECONDS_PER_HOUR})"


def person_days(seconds: str) -> str:
    """Convert seconds to eight-hour working days."""
    return f"(({seconds}) / {SECONDS_PER_PERSON_DAY})"


def total(value: str, where: str | None = None) -> str:
    """Sum `value`, optionally filtered by `where`, returning 0 if there is nothing to sum."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def totals(*columns: str) -> dict[str, str]:
    """Map each column name to its `total` expression."""
    return {column: total(column) for column in columns}


def fill_nulls_with_zero(*columns: str) -> dict[str, str]:
    """Map each column name to an expression that replaces null with 0."""
    return {column: f"coalesce({column}, 0)" for column in columns}


def nan_to_null(value: str) -> str:
    """Replace NaN with null in a double."""
    return f"nanvl({value}, NULL)"


def is_nonzero(value: str) -> str:
    """Check whether a value differs from zero by more than the floating-point tolerance."""
    return f"(abs({value}) > {TOLERANCE})"


def safe_divide(numerator: str, denominator: str, otherwise: str = "NULL") -> str:
    """Divide, returning `otherwise` if the denominator is zero or null."""
    return (
        f"IF({is_nonzero(denominator)}, ({numerator}) / ({denominator}), {otherwise})"
    )


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide two integers and round half away from zero, returning null if undefined.

    Scaling before the division keeps exact halves representable in floating point.
    """
    scale = 10**places
    scaled = safe_divide(f"({numerator}) * {scale}D", denominator)
    return f"(int(signum({scaled})) * floor(abs({scaled}) + 0.5D) / {scale})"


def percentage(part: str, whole: str, places: int = 2) -> str:
    """Return the count `part` as a rounded percentage of `whole`, or null if `whole` is zero."""
    return rounded_ratio(f"100D * ({part})", whole, places)


def ceil_div(numerator: str, denominator: str) -> str:
    """Perform exact integer ceiling division. The denominator must be positive."""
    return (
        f"((({numerator}) + pmod(-({numerator}), {denominator})) DIV ({denominator}))"
    )
