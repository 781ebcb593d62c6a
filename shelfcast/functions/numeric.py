"""Numeric expressions: finiteness checks, exact rounding and forecast loss."""


def is_finite(number: str) -> str:
    """Check that the number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs({number}) < double('inf'), false)"


def finite_or_null(number: str) -> str:
    """Replace non-finite values with null."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def nan_to_null(number: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({number}, NULL)"


def rounded_ratio(numerator: str, denominator: str, places: int = 4) -> str:
    """Divide an integer by a positive integer and return a double, rounded half-even.

    Dividing first would round twice and break ties incorrectly, so the remainder determines the
    rounding direction. Returns null on a zero denominator or overflow.
    """
    scaled = f"try_multiply(abs({numerator}), {10**places})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} DIV {divisor})"
    twice_remainder = f"(2 * ({scaled} % {divisor}))"
    round_up = f"IF({quotient} % 2 = 1, {twice_remainder} >= {divisor}, {twice_remainder} > {divisor})"
    return (
        f"(IF({numerator} < 0, -1, 1) * ({quotient} + int({round_up})) / {10**places}D)"
    )


def decimal_sums(number: str) -> str:
    """Build the partial aggregate used by ``decimal_mean``, for numbers with up to ten decimal places.

    High-precision decimals are many times slower than integers, so each number is split into a fixed-point
    part in units of 1e-4 and a residual in units of 1e-10, and both are summed as integers.
    """
    scaled = f"rint({number} * 1e4)"
    residual = f"IF({scaled} / 1e4 = {number}, 0, try_cast(rint(({number} * 1e4 - {scaled}) * 1e6) AS BIGINT))"
    scaled_sum = (
        f"IF(max(abs({number})) < 1e11, try_sum(try_cast({scaled} AS BIGINT)), NULL)"
    )
    return f"struct(count({number}) AS n, {scaled_sum} AS whole, sum({residual}) AS specks, sum({number}) AS total)"


def decimal_mean(sums: str) -> str:
    """Merge ``decimal_sums`` partial aggregates into an exact mean, rounded half-even to four decimal places.

    Falls back to double arithmetic only for numbers too large to retain four decimal places.
    """
    scaled_sum = f"try_sum({sums}.whole)"
    twice_count = f"nullif(2 * sum({sums}.n), 0)"
    remainder_mean = rounded_ratio(
        f"{scaled_sum} % {twice_count} * 1000000 + sum({sums}.specks)",
        f"sum({sums}.n) * 1000000",
        places=0,
    )
    exact_mean = f"IF(bool_or({sums}.n > 0 AND {sums}.whole IS NULL), NULL, (2 * ({scaled_sum} DIV {twice_count}) + {remainder_mean}) / 1e4)"
    return f"coalesce({exact_mean}, bround(try_divide(sum({sums}.total), sum({sums}.n)), 4))"


def pinball_loss(actual: str, forecast: str, quantile: str) -> str:
    """Return the pinball loss of a single forecast at a quantile between 0 and 1."""
    error = f"({actual} - {forecast})"
    return f"greatest({quantile} * {error}, ({quantile} - 1) * {error})"
