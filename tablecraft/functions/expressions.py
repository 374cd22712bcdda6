"""Column expressions used across the reports.

Every helper returns a native Spark ``Column``, so it runs inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a whole number: an optional minus sign and digits.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed count of minute boundaries crossed from ``start`` to ``end``.

    Days between the calendar dates count 1440 each, then the hour and minute
    fields are differenced; seconds are ignored, so 08:00:50 -> 08:01:10 is 1 and
    08:00:00 -> 08:00:59 is 0. Negative spans are kept. NULL if either is NULL.
    Works on zone-less timestamps without touching the session time zone.
    """
    s, e = col(start), col(end)
    return (
        F.datediff(F.to_date(e), F.to_date(s)) * 1440
        + (F.hour(e) - F.hour(s)) * 60
        + (F.minute(e) - F.minute(s))
    ).cast("int")


def blank_to_null(text: str | Column) -> Column:
    """Trimmed text, NULL when it is empty or only spaces."""
    t = F.trim(col(text))
    return F.when(t != F.lit(""), t)


def is_whole_number_text(text: str | Column) -> Column:
    """True when trimmed text is an optional minus sign followed by digits."""
    return F.trim(col(text)).rlike(WHOLE_NUMBER_PATTERN)


def parse_count(text: str | Column, strict: bool = False) -> Column:
    """Parse count text into a 64-bit integer.

    Trimmed; empty or blank text is NULL; an optional minus sign and digits is
    read as a whole number. Any other text is NULL, or, with ``strict=True``,
    raises at run time (ANSI cast of the trimmed text).
    """
    t = blank_to_null(text)
    if strict:
        return t.cast("bigint")
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def is_bad_count_text(text: str | Column) -> Column:
    """True when the text is non-blank but not a whole number of 64 bits (never NULL)."""
    return blank_to_null(text).isNotNull() & parse_count(text).isNull()


def to_decimal18(value: str | Column) -> Column:
    """Whole decimal of up to 18 digits; halves round away from zero."""
    return col(value).cast("decimal(18,0)")


def percentage(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` as a double, NULL on a NULL or zero denominator."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double")) * F.lit(100.0)


def trimmed_length(text: str | Column) -> Column:
    """Length of text without its trailing spaces."""
    return F.length(F.rtrim(col(text)))


def part_from_right(text: str | Column, n: int, separators: str = ".") -> Column:
    """The n-th part counted from the right of text cut at any of ``separators``.

    Mirrors a dotted-name splitter: a missing or empty part is NULL, and text
    with more than four parts gives NULL for every n. Parts are not trimmed.
    """
    t = col(text)
    for sep in separators[1:]:
        t = F.replace(t, F.lit(sep), F.lit(separators[0]))
    parts = F.split(t, "[" + _regex_class_escape(separators[0]) + "]", -1)
    return F.when(
        F.size(parts) <= 4,
        F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit("")),
    )


def _regex_class_escape(ch: str) -> str:
    return "\\" + ch if ch in "\\]^-[" else ch


def split_first(text: str | Column, sep: str = ",") -> tuple[Column, Column]:
    """(before, after) the first ``sep``; untrimmed. No separator: (text, NULL)."""
    t = col(text)
    pos = F.locate(sep, t)
    before = F.when(pos > 0, F.substr(t, F.lit(1), pos - 1)).otherwise(t)
    after = F.when(pos > 0, F.substr(t, pos + len(sep), F.length(t)))
    return before, after


def lower_ascii(text: Column) -> Column:
    """Text with the capitals A to Z lowered; all other letters stay."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def contains_word(text: str | Column, word: str, case_sensitive: bool = False) -> Column:
    """Substring test; NULL text never matches (returns False, not NULL).

    Only the capitals A to Z are read as small letters: accented letters are letters of their own.
    """
    t = col(text)
    if case_sensitive:
        hit = t.contains(word)
    else:
        hit = lower_ascii(t).contains(word.translate(str.maketrans(ascii_uppercase, ascii_lowercase)))
    return F.coalesce(hit, F.lit(False))


def any_keyword(columns_words: Mapping[str, Iterable[str]], case_sensitive: bool = False) -> Column:
    """True when any listed word occurs in its column."""
    cond = F.lit(False)
    for c, words in columns_words.items():
        for w in words:
            cond = cond | contains_word(c, w, case_sensitive)
    return cond


def frequency_band(freq: str | Column) -> Column:
    """Weekday frequency band: above 12 High, 6 to 12 inclusive Medium, else (NULL too) Low."""
    f = col(freq)
    return F.when(f > 12, "High").when(f.between(6, 12), "Medium").otherwise("Low")


def route_type(is_normal: str | Column) -> Column:
    """'Normal' when the flag is 1, otherwise 'Express' (NULL included)."""
    return F.when(col(is_normal) == 1, "Normal").otherwise("Express")


def recode(value: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches from ``mapping``; everything else, NULL included, is kept."""
    v = col(value)
    out = None
    for old, new in mapping.items():
        out = F.when(v == old, F.lit(new)) if out is None else out.when(v == old, F.lit(new))
    return v if out is None else out.otherwise(v)


def midnight(ts: str | Column) -> Column:
    """Same calendar day at 00:00:00, keeping the zone-less timestamp type."""
    return col(ts).cast("date").cast("timestamp_ntz")


def year_start(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))


def in_years(d: str | Column, years: Sequence[int]) -> Column:
    """Year membership written as a half-open date range plus the list test.

    The range is what Parquet can push down; the ``isin`` keeps gaps exact.
    """
    c = col(d)
    lo, hi = min(years), max(years)
    rng = (c >= year_start(lo)) & (c < year_start(hi + 1))
    years = sorted(set(years))
    if years == list(range(lo, hi + 1)):
        return rng
    return rng & F.year(c).isin(*years)


def utc_instant(ts: str | Column) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as a zone-aware timestamp.

    Built from the value's own fields, so the session time zone never enters:
    differences and watermarks on the result follow wall-clock time exactly.
    """
    c = col(ts)
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.extract(F.lit("SECOND"), c), F.lit("UTC")
    )


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (zone-less timestamps).

    Built from differences of the calendar day and the clock fields, so no time
    zone is involved and no intermediate timestamp is constructed.
    """
    s, e = col(start), col(end)
    seconds = F.extract(F.lit("SECOND"), e) - F.extract(F.lit("SECOND"), s)
    return (
        F.datediff(F.to_date(e), F.to_date(s)).cast("long") * F.lit(86_400_000_000)
        + (F.hour(e) - F.hour(s)).cast("long") * F.lit(3_600_000_000)
        + (F.minute(e) - F.minute(s)).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def hour_start(ts: str | Column) -> Column:
    """The zone-less timestamp truncated to its hour, still zone-less."""
    c = col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
