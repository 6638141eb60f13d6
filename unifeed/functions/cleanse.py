"""Column expressions that cleanse raw member fields.

Every function takes and returns a ``Column`` built only from Spark's built-in
functions, so cleansing runs inside whole-stage code generation on executors.
Values that must fail a load (impossible dates, overflowing epochs) raise with
``raise_error`` instead of depending on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The plan codes of the staged layer.
KNOWN_PLAN_CODES = ["PPO_GOLD", "HMO_SILVER", "EPO_BRONZE", "MEDICARE_A"]

# Partner short plan codes and their staged codes (exact, case-sensitive).
PARTNER_PLAN_CODES = {"GOLD": "PPO_GOLD", "SILVER": "HMO_SILVER", "BRONZE": "EPO_BRONZE"}

# API plan-name patterns, tried in order, case-insensitive; the first match wins.
API_PLAN_PATTERNS = [
    ("%gold%ppo%", "PPO_GOLD"),
    ("%silver%hmo%", "HMO_SILVER"),
    ("%bronze%epo%", "EPO_BRONZE"),
    ("%medicare%", "MEDICARE_A"),
]

# Whole-value shapes. \A and \z anchor the entire text: unlike $, \z does not
# match before a final newline, so "1990-01-01\n" is not an ISO date.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DIGITS_SHAPE = r"\A[0-9]+\z"
NEGATIVE_DIGITS_SHAPE = r"\A-[0-9]+\z"
FOUR_DIGITS = r"\A[0-9]{4}\z"
FIVE_DIGITS = r"\A[0-9]{5}\z"

# A word starts after any character that is not a Unicode letter or digit.
_WORD_BREAK = r"(?<=[^\p{L}\p{Nd}])"
# Texts for which Spark's space-delimited initcap already gives the same result.
_PLAIN_NAME = r"\A[A-Za-z ]*\z"

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _capitalised(word: Column) -> Column:
    """First letter in title case, the rest in lower case, as many characters as before."""
    whole = F.initcap(word)

    def letter(i: Column) -> Column:
        old = F.substring(word, i, F.lit(1))
        new = F.when(i == 1, F.initcap(old)).otherwise(F.lower(old))
        return F.when(F.length(new) == 1, new).otherwise(old)

    one_by_one = F.array_join(F.transform(F.sequence(F.lit(1), F.length(word)), letter), "")
    return F.when(F.length(whole) == F.length(word), whole).otherwise(one_by_one)


def title_case(c) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    A word starts after any character that is not a letter or digit, so
    ``o'BRIEN`` becomes ``O'Brien`` and ``smith-JONES`` becomes ``Smith-Jones``.
    Plain ASCII names take Spark's ``initcap`` (code-generated); others are split
    at word breaks and each piece is capitalised. A letter whose other case is longer
    than one character (the sharp s, the dotted capital I) stays as it is.
    """
    c = _col(c)
    pieces = F.split(c, _WORD_BREAK)
    general = F.array_join(F.transform(pieces, _capitalised), "")
    return F.when(c.rlike(_PLAIN_NAME), F.initcap(c)).otherwise(general)


def clean_name(c) -> Column:
    """Title-case a name, then strip leading and trailing spaces (tabs stay)."""
    return F.trim(title_case(c))


def blank_to_null(c) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def _fail(message: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(c.cast("string"), F.lit("NULL"))))


def _strict(parsed: Column, raw: Column, message: str) -> Column:
    return F.when(parsed.isNull(), _fail(message, raw)).otherwise(parsed)


def parse_iso_date_strict(c) -> Column:
    """An ISO ``yyyy-MM-dd`` text that must be a real date; the job fails otherwise."""
    c = _col(c)
    return _strict(F.try_to_date(c, "yyyy-MM-dd"), c, "not a real date: ")


def parse_us_date_strict(c) -> Column:
    """A ``MM/dd/yyyy`` text that must be a real date; the job fails otherwise."""
    c = _col(c)
    return _strict(F.try_to_date(c, "MM/dd/yyyy"), c, "not a real date: ")


def parse_iso_or_us_date(c) -> Column:
    """Legacy birth dates: exact ISO or exact US shape on the untrimmed text, else NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(ISO_DATE_SHAPE), parse_iso_date_strict(c))
        .when(c.rlike(US_DATE_SHAPE), parse_us_date_strict(c))
    )


def parse_date_strict(c) -> Column:
    """Partner birth dates: NULL stays NULL; anything else must be a real ISO date."""
    c = _col(c)
    checked = F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
        _strict(checked, c, "not an ISO date: ")
    )


def _checked_epoch(text: Column) -> Column:
    secs = text.try_cast("bigint")
    days = F.floor(secs / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return _strict(F.date_from_unix_date(days), text, "epoch out of range: ")


def parse_epoch_or_iso_date(c) -> Column:
    """API birth dates: ASCII digits only are Unix seconds (UTC date); else exact ISO; else NULL.

    A minus sign is not a digit, so negative epochs give NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(DIGITS_SHAPE), _checked_epoch(c))
        .when(c.rlike(ISO_DATE_SHAPE), parse_iso_date_strict(c))
    )


def parse_signed_epoch(c) -> Column:
    """Signed reading of a ``-digits`` epoch text: that many seconds before 1970-01-01 UTC."""
    c = _col(c)
    return F.when(c.rlike(NEGATIVE_DIGITS_SHAPE), _checked_epoch(c))


def _readable(parsed: Column) -> Column:
    """A date with a four-digit year, else NULL."""
    return F.when(F.year(parsed).between(1, 9999), parsed)


def read_date(c, formats: tuple[str, ...]) -> Column:
    """A date written exactly in one of some formats, NULL if it is in none or no real date."""
    c = _col(c)
    parsed = [F.try_to_date(c, f) for f in formats]
    return F.coalesce(*[F.when(F.date_format(d, f) == c, _readable(d)) for d, f in zip(parsed, formats)])


def read_signed_epoch(c) -> Column:
    """Digits, with or without a minus sign, as seconds from 1970-01-01 UTC to that date; NULL if out of range."""
    c = _col(c)
    days = F.floor(F.when(c.rlike(DIGITS_SHAPE) | c.rlike(NEGATIVE_DIGITS_SHAPE), c).try_cast("bigint") / F.lit(SECONDS_PER_DAY))
    return _readable(F.date_from_unix_date(F.when(F.abs(days) < 4_000_000, days).cast("int")))


def truncate_zip(c, null_as_empty: bool = False) -> Column:
    """First five characters (ZIP+4 to ZIP); optionally read NULL as ''."""
    c = _col(c)
    if null_as_empty:
        c = F.coalesce(c, F.lit(""))
    return F.substring(c, 1, 5)


def pad_zip(c) -> Column:
    """Left-pad with zeros to five characters; longer values are cut to five."""
    return F.lpad(_col(c), 5, "0")


def recode_exact(c, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive recode; other values pass through unchanged."""
    c = _col(c)
    out = None
    for raw, code in mapping.items():
        out = (F.when(c == raw, F.lit(code)) if out is None else out.when(c == raw, F.lit(code)))
    return c if out is None else out.otherwise(c)


def recode_patterns(c, patterns: list[tuple[str, str]]) -> Column:
    """First matching case-insensitive LIKE pattern wins; other values pass through."""
    c = _col(c)
    out = None
    for pattern, code in patterns:
        cond = c.ilike(pattern)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return c if out is None else out.otherwise(c)


def match_key(last_name, date_of_birth, ssn_last4) -> Column:
    """Exact person key ``lower(last)|yyyy-MM-dd|ssn``; NULL parts become ``unknown``."""
    return F.concat(
        F.lower(_col(last_name)),
        F.lit("|"),
        F.coalesce(F.date_format(_col(date_of_birth), "yyyy-MM-dd"), F.lit("unknown")),
        F.lit("|"),
        F.coalesce(_col(ssn_last4), F.lit("unknown")),
    )


def is_populated(c) -> Column:
    """Neither NULL nor the empty string (spaces alone count as populated)."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def hours_between(later, earlier) -> Column:
    """Difference of two timestamps in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)
