"""Text expressions, all JVM-side built-ins applied to whole columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.rules import (
    AGENCY_RULES,
    EXPORT_MAX_CHARS,
    REDACT_PLACEHOLDER,
    REDACT_WORD,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else is kept as written."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def recode_by_rules(c: Column | str, rules: Sequence[tuple[str, str]] = AGENCY_RULES) -> Column:
    """First matching case-sensitive regex rule gives the value; no match keeps it."""
    c = _col(c)
    out = None
    for pattern, value in rules:
        cond = c.rlike(pattern)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return c if out is None else out.otherwise(c)


def secret_hash(c: Column | str) -> Column:
    """Upper-case hex SHA-256 of the UTF-8 text with trailing spaces removed."""
    return F.upper(F.sha2(F.rtrim(_col(c)), 256))


def sanitize_text(c: Column | str, max_chars: int = EXPORT_MAX_CHARS) -> Column:
    """Export cleaning, in order: cut, redact, trim white space, '&' to 'and', drop newlines.

    Lengths count Unicode code points. Empty results become NULL.
    """
    c = _col(c)
    cut = F.substring(c, 1, max_chars)
    redacted = F.when(cut.contains(REDACT_WORD), F.lit(REDACT_PLACEHOLDER)).otherwise(cut)
    trimmed = F.regexp_replace(redacted, r"^\s+|\s+$", "")
    amp = F.replace(trimmed, F.lit("&"), F.lit("and"))
    no_newline = F.replace(amp, F.lit("\n"), F.lit(""))
    return blank_to_null(no_newline)


def flip_person_name(c: Column | str) -> Column:
    """'Last, First' becomes 'First Last'; a name without ', ' stays unchanged."""
    c = _col(c)
    pos = F.instr(c, ", ")
    before = F.substring_index(c, ", ", 1)
    after = F.substr(c, pos + F.lit(2))
    return F.when(pos > 0, F.concat(after, F.lit(" "), before)).otherwise(c)


def institution_from_affiliation(c: Column | str) -> Column:
    """First ', '-separated part naming a university or institute, else NULL."""
    parts = F.split(_col(c), ", ")
    hits = F.filter(parts, lambda p: p.contains("University") | p.contains("Institut"))
    return F.get(hits, 0)


def strip_url_prefix(c: Column | str) -> Column:
    """Drop the leading address of an ORCID resolver, so identifiers compare without it; other links stay whole."""
    return F.regexp_replace(_col(c), r"^https?://([^/]*\.)?orcid\.[^/]+/", "")


def doi_from_url(c: Column | str) -> Column:
    """'https://doi.org/10.x/y' becomes 'doi:10.x/y'; other text passes through."""
    return F.regexp_replace(_col(c), r"^https?://(dx\.)?doi\.org/", "doi:")


def utc_date(c: Column | str) -> Column:
    """Calendar date in UTC of an ISO 8601 timestamp text; NULL when unparseable.

    Independent of the session time zone: the instant is rendered as wall time in
    the session zone and converted from there to UTC before taking the date.
    """
    ts = F.try_to_timestamp(_col(c))
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")))


def half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half up to ``scale`` decimals, exactly, as a double.

    Integer arithmetic avoids binary floating-point ties; NULL when den is 0 or NULL.
    """
    p = 10**scale
    num = num.cast("long")
    den = den.cast("long")
    a = F.lit(2 * p) * num + den
    b = F.lit(2) * den
    q = ((a - a % b) / b).cast("long")
    return F.when(den > 0, q.cast("double") / F.lit(float(p)))


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal without zone, independent of the session time zone."""
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))


def report_line(*parts: Column | str) -> Column:
    """One text line from literal text and columns, e.g. ``report_line(F.col("name"), ": ", F.col("n"))``.

    Plain strings are literal text; a NULL value prints as nothing instead of
    blanking the whole line.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat_ws("", *cols)
