"""Typing of dirty text fields: timestamps, decimals, money, rates, keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from courierlake.schemas import RATE

# ISO-8601 instant: date, 'T' or space, hh:mm:ss, optional fraction, optional
# zone 'Z' or +hh:mm / -hh:mm. A value without zone is UTC.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Plain unsigned decimal such as 20 or 0.2 (no leading dot, no sign).
PLAIN_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(c) -> Column:
    """Strict ISO-8601 instant parse; anything else (epoch digits, junk,
    impossible dates, empty) is NULL. Needs the session time zone pinned to
    UTC so a value without zone reads as UTC."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def iso_date(c) -> Column:
    """Trimmed ``yyyy-mm-dd`` text as a date; other layouts and impossible
    dates give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def try_decimal(c, precision: int, scale: int) -> Column:
    """Decimal text as ``decimal(precision, scale)``; NULL when the text is not
    a number or does not fit."""
    return _col(c).try_cast(DecimalType(precision, scale))


def trim_to_null(c) -> Column:
    """Trim spaces; an empty result becomes NULL. Case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def amount_text(c) -> Column:
    """Keep only digits, '.' and '-' of a money value; empty gives NULL.
    Parentheses and currency words are dropped, so '(45.00)' reads 45.00."""
    return F.nullif(F.regexp_replace(F.trim(_col(c)), r"[^0-9.\-]", ""), F.lit(""))


def plain_key(c) -> Column:
    """Spelling key of a free-text place name: trim, NULL as '', keep ASCII
    letters, digits and spaces, lower-case."""
    return F.lower(
        F.regexp_replace(F.coalesce(F.trim(_col(c)), F.lit("")), r"[^A-Za-z0-9 ]", "")
    )


def squash_blanks(c) -> Column:
    """Trim and collapse runs of spaces to one."""
    return F.regexp_replace(F.trim(_col(c)), r" +", " ")


def slug(c, joiner: str = "_") -> Column:
    """Trim, lower-case and join inner blanks with ``joiner``; empty gives
    NULL ('Paid Social' and 'paid_social' meet)."""
    t = trim_to_null(_col(c))
    return F.nullif(F.regexp_replace(F.lower(t), r"\s+", joiner), F.lit(""))


def commission_rate(c) -> Column:
    """Commission text as a fraction, first rule wins:

    1. NULL or blank -> NULL;
    2. contains '%' -> the text without every '%' (trimmed) / 100, NULL if
       not a number;
    3. a plain number such as 20 or 0.2 -> itself, divided by 100 when above
       1 (so '1' means 100%);
    4. anything else ('Twenty', '.2', 'tbc') -> NULL.
    """
    t = F.trim(_col(c))
    pct = F.trim(F.regexp_replace(t, "%", "")).try_cast(DecimalType(24, 8))
    plain = t.try_cast(DecimalType(24, 8))
    value = (
        F.when(t.isNull() | (t == ""), F.lit(None))
        .when(t.contains("%"), pct / F.lit(100))
        .when(t.rlike(PLAIN_NUMBER_PATTERN),
              F.when(plain > 1, plain / F.lit(100)).otherwise(plain))
    )
    return value.try_cast(RATE)
