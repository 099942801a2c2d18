"""Text cleaning and label decoding as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing when landed files are parsed.
NULL_TOKENS = ("", "None", "nan")

# Meaning of the provider's track status flag digits.
TRACK_STATUS_MEANING = {
    "1": "Track clear",
    "2": "Yellow flag",
    "4": "Safety Car",
    "5": "Red flag",
    "6": "VSC deployed",
    "7": "VSC ending",
}

# Compound labels that mark test or unknown tyres.
BAD_COMPOUNDS = ("TEST_UNKNOWN", "UNKNOWN", "PROTOTYPE", "NAN", "")
# Dry-weather compounds of a representative lap.
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def null_if_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """Strip text and turn missing-value tokens into null."""
    s = strip(c)
    return F.when(~s.isin(*tokens), s)


def norm_key(c: str | Column) -> Column:
    """Join key form of a name: stripped and lower-cased."""
    return F.lower(strip(c))


def clean_session(c: str | Column) -> Column:
    """Session label of the lap cleaner.

    ``practice N`` or ``fpN`` in any case, N in 1-3, becomes ``FPN``; any
    other label is upper-cased; null stays null.
    """
    s = F.lower(strip(c))
    n = F.regexp_extract(s, r"^(?:practice |fp)([1-3])$", 1)
    return F.when(n != "", F.concat(F.lit("FP"), n)).otherwise(F.upper(s))


def audit_session(c: str | Column) -> Column:
    """Session label of the audits, which accept more dialects.

    After lower-casing, turning ``-`` and ``_`` into spaces and collapsing
    spaces, ``fp N``, ``fpN``, ``pN``, ``practice N`` and ``free practice N``
    give ``FPN``; other labels are returned unchanged.
    """
    col = _col(c)
    s = F.regexp_replace(F.lower(strip(col)), r"[-_]", " ")
    s = strip(F.regexp_replace(s, r"\s+", " "))
    n = F.regexp_extract(s, r"^(?:fp ?|p|practice |free practice )([1-3])$", 1)
    return F.when(n != "", F.concat(F.lit("FP"), n)).otherwise(col)


def schedule_label(c: str | Column) -> Column:
    """Standard label of a schedule slot: ``FPN`` if it says practice N."""
    col = _col(c)
    n = F.regexp_extract(F.lower(col), r"practice ([1-3])", 1)
    return F.when(n != "", F.concat(F.lit("FP"), n)).otherwise(col)


def is_scheduled_practice(c: str | Column) -> Column:
    return F.lower(_col(c)).rlike(r"practice [1-3]")


def status_text(c: str | Column) -> Column:
    """Track status as text, stripped, with a float artefact ``.0`` removed."""
    return F.regexp_replace(strip(c), r"\.0$", "")


def decode_track_status(c: str | Column) -> Column:
    """The last known flag digit in the code decides its meaning."""
    digit = F.regexp_extract(_col(c), r"([124567])[^124567]*$", 1)
    mapping = F.create_map(*[F.lit(x) for kv in TRACK_STATUS_MEANING.items() for x in kv])
    return F.coalesce(F.element_at(mapping, digit), F.lit("Unknown"))


def session_rank(c: str | Column) -> Column:
    """N for a session exactly ``FPN`` or ``Practice N``, else null."""
    n = F.regexp_extract(_col(c), r"^(?:FP|Practice )([1-9])$", 1)
    return F.when(n != "", n.cast("int"))


def finite(c: str | Column) -> Column:
    """A double with NaN and infinities turned into null."""
    col = _col(c).cast("double")
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def parse_double(c: str | Column) -> Column:
    """Parse text as a finite double; bad text, NaN and tokens give null."""
    return finite(null_if_token(c).try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Parse text as an integer through double, so ``3.0`` reads as 3."""
    return parse_double(c).try_cast("int")


def json_value(c: str | Column) -> Column:
    """The value of a text that is one complete JSON value; null for cut-off text or anything before or after it."""
    whole = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit("]")))
    values = F.try_variant_get(whole, "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))
