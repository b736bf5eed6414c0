"""DuckDB CTEs and SQL expression builders shared by the other `_sql` modules."""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"

REQUESTS = "requests AS (SELECT DISTINCT ON (request_id) * FROM web_requests)"

FIRST_LISTINGS = """
first_listings AS (
    SELECT DISTINCT ON (ticker) ticker AS symbol, listing_pos, organ_name, industry_name
    FROM listings WHERE ticker IS NOT NULL ORDER BY ticker, listing_pos
)"""


def finite(value: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def money(value: str) -> str:
    """Round a double's shortest decimal representation half-up to cents; null on overflow."""
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(15,2))"


def total(value: str) -> str:
    """Cast a monetary total to DECIMAL(38,2), treating null as 0."""
    return f"CAST(coalesce({value}, 0) AS DECIMAL(38,2))"


def cents(value: str) -> str:
    """Convert a monetary amount to integer cents."""
    return f"CAST(CAST({value} AS DECIMAL(35,2)) * 100 AS HUGEINT)"


def unit_price(cost: str, quantity: str) -> str:
    """Compute the cost per unit, rounded half-up to cents; 0 unless the quantity is positive."""
    abs_cents = f"(2 * abs({cents(cost)}) + {quantity}) // (2 * {quantity})"
    price = f"CAST(sign({cost}) * ({abs_cents}) AS DECIMAL(30,0)) * 0.01"
    return f"CAST(CASE WHEN {quantity} > 0 THEN {price} ELSE 0 END AS DECIMAL(15,2))"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Divide two integers with half-even rounding. The divisor must be positive."""
    quotient = f"(abs({dividend}) // {divisor})"
    remainder = f"(abs({dividend}) % {divisor})"
    round_up = f"(2 * {remainder} > {divisor} OR (2 * {remainder} = {divisor} AND {quotient} % 2 = 1))"
    return f"(sign({dividend}) * ({quotient} + CAST({round_up} AS INT)))"


def format_thousands(value: str) -> str:
    """Format a monetary amount in whole units with dots as thousands separators."""
    rounded = divide_half_even(cents(value), "100")
    return f"replace(format('{{:,}}', CAST({rounded} AS BIGINT)), ',', '.')"


def percent(part: str, base: str, condition: str = "> 0") -> str:
    """Compute `part` as a percentage of `base`; 0 unless `base` satisfies `condition`."""
    return f"CASE WHEN {base} {condition} THEN 100 * ({part})::DOUBLE / ({base})::DOUBLE ELSE 0 END"


def stripped(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def strict_date(text: str) -> str:
    """Parse a date in strict `yyyy-MM-dd` format; null for any other input."""
    is_well_formed = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({text} AS DATE) END"


def local_time(timestamp: str) -> str:
    """Convert a timestamp to local time in Asia/Ho_Chi_Minh."""
    return f"timezone('Asia/Ho_Chi_Minh', {timestamp})"
