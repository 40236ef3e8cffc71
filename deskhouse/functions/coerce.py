"""Typed conversion of dirty raw values, as compact Spark SQL expressions.

Every function takes a SQL expression (usually a column name such as
``"`_info`.lastUpdated"``) and returns a ``Column``; ``trimmed=True`` says the
input was already trimmed (stage ``trim_sql`` once when several parsers read it); a failed conversion is
null, never text in a typed column. ``*_failed`` companions tell a failed
conversion apart from a blank value. Each conversion is one ``CASE``
expression that stays inside whole-stage code generation.

Text is always parsed with an explicit UTC zone (or by epoch arithmetic), so
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mean "no value" in raw text, compared after trimming and lower-casing.
NULL_WORDS = ["nan", "none", "null", "na"]
# Flag words, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "1", "yes", "on"]
FALSE_WORDS = ["false", "0", "no", "off"]

# Epoch ranges accepted for all-digit text: seconds, and the same range in milliseconds.
EPOCH_SECONDS_MIN, EPOCH_SECONDS_MAX = 1_000_000_000, 2_147_483_647
EPOCH_MILLIS_MIN, EPOCH_MILLIS_MAX = 1_000_000_000_000, 2_147_483_647_000
# Calendar years a parsed date may fall in.
YEAR_MIN, YEAR_MAX = 1900, 2100

# Four-digit years 1900 to 2100; text without an offset only matches these, so its value is always in range.
YEAR_RE = r"(19\d{2}|20\d{2}|2100)"
_ISO_REST = r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?)?$"
ISO_RE = rf"^{YEAR_RE}-\d{{2}}-\d{{2}}{_ISO_REST}"
ANY_YEAR_ISO_RE = rf"^\d{{4}}-\d{{2}}-\d{{2}}{_ISO_REST}"
# Days on which an offset can move a time into or out of the accepted years.
EDGE_ISO_RE = rf"^(1899-12-31|1900-01-01|2100-12-31|2101-01-01){_ISO_REST}"
MDY_HMS_RE = rf"^\d{{1,2}}/\d{{1,2}}/{YEAR_RE}[ T]\d{{1,2}}:\d{{1,2}}:\d{{1,2}}$"
MDY_RE = rf"^\d{{1,2}}/\d{{1,2}}/{YEAR_RE}$"
YMD_SLASH_RE = rf"^{YEAR_RE}/\d{{1,2}}/\d{{1,2}}$"
DMY_DASH_RE = rf"^\d{{1,2}}-\d{{1,2}}-{YEAR_RE}$"
YMD_RE = rf"^{YEAR_RE}-\d{{2}}-\d{{2}}$"
# Decimal numbers; type suffixes, hexadecimal digits and NaN, which a cast would take, are no numbers here.
DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# White space trimmed from raw values: ASCII and the Unicode space characters.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
LEADING_DATE_RE = r"^(\S+?)[ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?|[AaPp][Mm])?$"

_MICROS_PER_DAY = 86_400_000_000


def _words(words: list[str]) -> str:
    return ", ".join(f"'{w}'" for w in words)


def trim_sql(x: str) -> str:
    """Trim white space at both ends, Unicode spaces and tabs included."""
    return f"trim(BOTH '{WHITE_SPACE}' FROM CAST({x} AS STRING))"


def _null_word_sql(t: str) -> str:
    return f"({t} = '' OR lower({t}) IN ({_words(NULL_WORDS)}) OR {t} = '0000-00-00')"


def _epoch_sql(t: str) -> str:
    n = f"try_cast({t} AS BIGINT)"
    return (f"CASE WHEN {t} RLIKE r'^[0-9]{{1,18}}$' THEN CASE "
            f"WHEN {n} BETWEEN {EPOCH_SECONDS_MIN} AND {EPOCH_SECONDS_MAX} THEN timestamp_seconds({n}) "
            f"WHEN {n} BETWEEN {EPOCH_MILLIS_MIN} AND {EPOCH_MILLIS_MAX} THEN timestamp_millis({n}) END END")


def _iso_value_sql(t: str) -> str:
    """ISO date or date-time, completed with seconds and a zone (UTC if none) before the cast."""
    with_time = f"regexp_replace({t}, r'^(\\d{{4}}-\\d{{2}}-\\d{{2}})$', '$1T00:00:00')"
    with_secs = f"regexp_replace({with_time}, r'^(\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}})(?=$|Z|[+-]|\\s)', '$1:00')"
    zoned = f"CASE WHEN {with_secs} RLIKE r'(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$' THEN {with_secs} ELSE {with_secs} || 'Z' END"
    return f"try_cast({zoned} AS TIMESTAMP)"


def _iso_sql(t: str) -> str:
    """ISO text whose instant lies in the accepted years, in UTC."""
    value = _iso_value_sql(t)
    # The lambda looks at the parsed value twice without parsing it twice.
    in_range = (f"filter(array({value}), v -> v >= TIMESTAMP '{YEAR_MIN}-01-01 00:00:00Z' "
                f"AND v < TIMESTAMP '{YEAR_MAX + 1}-01-01 00:00:00Z')")
    return (f"CASE WHEN {t} RLIKE r'{EDGE_ISO_RE}' THEN get({in_range}, 0) "
            f"WHEN {t} RLIKE r'{ISO_RE}' THEN {value} END")


def _any_year_iso_sql(t: str) -> str:
    return f"CASE WHEN {t} RLIKE r'{ANY_YEAR_ISO_RE}' THEN {_iso_value_sql(t)} END"


def iso_sql(x: str) -> str:
    """SQL for ISO-8601 text of any year as a UTC timestamp (null when it is not ISO or not a real instant)."""
    return _any_year_iso_sql(trim_sql(x))


def _pattern_sql(t: str, regex: str, *formats: str) -> str:
    parses = ", ".join(f"try_to_timestamp({t} || ' +0000', '{f} XX')" for f in formats)
    return f"CASE WHEN {t} RLIKE r'{regex}' THEN coalesce({parses}) END"


def timestamp_sql(x: str, trimmed: bool = False) -> str:
    t = x if trimmed else trim_sql(x)
    parsed = (f"coalesce({_epoch_sql(t)}, {_iso_sql(t)}, "
              f"{_pattern_sql(t, MDY_HMS_RE, 'M/d/yyyy H:m:s', 'd/M/yyyy H:m:s')}, "
              f"{_pattern_sql(t, MDY_RE, 'M/d/yyyy', 'd/M/yyyy')}, "
              f"{_pattern_sql(t, YMD_SLASH_RE, 'yyyy/M/d')}, {_pattern_sql(t, DMY_DASH_RE, 'd-M-yyyy')})")
    return f"CASE WHEN {x} IS NULL OR {_null_word_sql(t)} THEN CAST(NULL AS TIMESTAMP) ELSE {parsed} END"


def utc_date_sql(ts: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_micros({ts}) / {_MICROS_PER_DAY}) AS INT))"


def leading_date_sql(t: str) -> str:
    """The leading date part of trimmed text when a time follows it, else the text itself."""
    return f"CASE WHEN {t} RLIKE r'{LEADING_DATE_RE}' THEN regexp_extract({t}, r'{LEADING_DATE_RE}', 1) ELSE {t} END"


def date_sql(x: str, trimmed: bool = False, lead: str | None = None) -> str:
    t = x if trimmed else trim_sql(x)
    lead = lead or leading_date_sql(t)
    parsed = (f"coalesce({_epoch_sql(t)}, {_pattern_sql(t, YMD_RE, 'yyyy-MM-dd')}, "
              f"{_pattern_sql(lead, MDY_RE, 'M/d/yyyy', 'd/M/yyyy')}, {_iso_sql(t)}, "
              f"{_pattern_sql(lead, YMD_SLASH_RE, 'yyyy/M/d')}, {_pattern_sql(lead, DMY_DASH_RE, 'd-M-yyyy')})")
    return (f"CASE WHEN {x} IS NULL OR {_null_word_sql(t)} THEN CAST(NULL AS DATE) "
            f"ELSE {utc_date_sql(parsed)} END")


def double_sql(x: str, trimmed: bool = False) -> str:
    t = x if trimmed else trim_sql(x)
    return f"CASE WHEN CAST({t} AS STRING) RLIKE r'{DECIMAL_RE}' THEN try_cast({t} AS DOUBLE) END"


def bigint_sql(x: str, trimmed: bool = False) -> str:
    return f"try_cast({double_sql(x, trimmed)} AS BIGINT)"


def flag_sql(x: str, trimmed: bool = False) -> str:
    t = f"lower({x if trimmed else trim_sql(x)})"
    return (f"CASE WHEN {t} IN ({_words(TRUE_WORDS)}) THEN true "
            f"WHEN {t} IN ({_words(FALSE_WORDS)}) THEN false ELSE CAST(NULL AS BOOLEAN) END")


def coerce_timestamp(x: str, trimmed: bool = False) -> Column:
    """Raw text to a UTC timestamp (microseconds kept), or null.

    Accepts, after trimming: ISO-8601 with ``T`` or a space, optional
    seconds and fraction and an optional ``Z`` or numeric offset (no zone
    means UTC); ``M/d/yyyy H:m:s`` (day first when the month is out of
    range); the plain date forms at midnight; all-digit epoch seconds or
    milliseconds. Blank and null words give null; years outside 1900–2100
    give null.
    """
    return F.expr(timestamp_sql(x, trimmed))


def coerce_date(x: str, trimmed: bool = False, lead: str | None = None) -> Column:
    """Raw text to a UTC calendar date, or null.

    Forms in order: yyyy-MM-dd, M/d/yyyy, d/M/yyyy, ISO date-times (their
    UTC date), yyyy/M/d, d-M-yyyy; only the leading date part is read when a
    time follows. All-digit text is epoch seconds or milliseconds.
    """
    return F.expr(date_sql(x, trimmed, lead))


def coerce_double(x: str, trimmed: bool = False) -> Column:
    """Raw text or number to double; blank, NaN and unparseable give null."""
    return F.expr(double_sql(x, trimmed))


def coerce_bigint(x: str, trimmed: bool = False) -> Column:
    """Raw text or number to bigint through a double, truncating toward zero."""
    return F.expr(bigint_sql(x, trimmed))


def coerce_flag(x: str, trimmed: bool = False) -> Column:
    """Raw flag to boolean by the true/false words, ignoring case and spaces."""
    return F.expr(flag_sql(x, trimmed))


def conversion_failed(x: str, value_sql: str) -> Column:
    """True when non-blank input that is not a null word converted to null."""
    t = trim_sql(x)
    return F.expr(f"coalesce(NOT ({x} IS NULL OR {_null_word_sql(t)}) AND ({value_sql}) IS NULL, false)")


def number_failed(x: str) -> Column:
    """True when trimmed non-blank text is not a number (NaN counts as a number)."""
    t = trim_sql(x)
    return F.expr(f"coalesce({t} <> '' AND lower({t}) <> 'nan' AND ({double_sql(t, True)}) IS NULL, false)")


def flag_failed(x: str) -> Column:
    """True for non-blank text that is not a flag word."""
    t = f"lower({trim_sql(x)})"
    return F.expr(f"coalesce({t} <> '' AND NOT {t} IN ({_words(TRUE_WORDS + FALSE_WORDS)}), false)")


def is_blank(x: str) -> Column:
    """True for null, empty or white-space-only text."""
    return F.expr(f"({x} IS NULL OR {trim_sql(x)} = '')")


def clean_double(c: Column) -> Column:
    """A double column with NaN turned into null."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def format_utc(ts: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> Column:
    """Format a timestamp as text in UTC, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


_NORM_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
_NORM_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
_NORM_DATE = r"^\d{4}-\d{2}-\d{2}$"
_NORM_MDY_HMS = r"^\d{1,2}/\d{1,2}/\d{4}[ T]\d{1,2}:\d{1,2}:\d{1,2}$"


def normalize_datetime(x: str) -> Column:
    """Rewrite known date-time text to ``yyyy-MM-ddTHH:mm:ssZ`` in UTC (whole seconds).

    Known: ISO with ``Z`` (fraction optional), ISO with ``T`` or a space and
    no zone (read as UTC), ``M/d/yyyy H:m:s`` and an ISO date (midnight).
    Empty text gives null; any other text is returned unchanged.
    """
    t = f"CAST({x} AS STRING)"
    parsed = (f"CASE WHEN {t} RLIKE r'{_NORM_ISO_Z}' OR {t} RLIKE r'{_NORM_ISO_LOCAL}' OR {t} RLIKE r'{_NORM_DATE}' "
              f"THEN {_any_year_iso_sql(t)} WHEN {t} RLIKE r'{_NORM_MDY_HMS}' "
              f"THEN try_to_timestamp({t} || ' +0000', 'M/d/yyyy H:m:s XX') END")
    text = (f"date_format(convert_timezone(current_timezone(), 'UTC', CAST({parsed} AS TIMESTAMP_NTZ)), "
            "\"yyyy-MM-dd'T'HH:mm:ss'Z'\")")
    return F.expr(f"CASE WHEN {t} IS NULL OR {t} = '' THEN CAST(NULL AS STRING) "
                  f"WHEN ({parsed}) IS NOT NULL THEN {text} ELSE {t} END")
