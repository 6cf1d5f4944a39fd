"""Feature extraction for candidate spans, based on their format and surrounding words."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    replace,
    when,
)

from tillroll.llm.expressions import let
from tillroll.llm.pii.candidates import KINDS, extract_digits, luhn_remainder

# Context keywords for each kind of PII, in English, French, German and Spanish.
PII_KEYWORDS = {
    "email": ("contact", "correo", "courriel", "e-mail", "email", "mail", "write"),
    "ip": ("address", "client", "host", "ip", "ipv6"),
    "card": ("amex", "card", "carte", "kreditkarte", "mastercard", "tarjeta", "visa"),
    "phone": (
        "call",
        "cell",
        "fax",
        "handy",
        "mobile",
        "móvil",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("social security", "ssn", "taxpayer"),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto"),
}

# Keywords that precede a non-PII number, and units that follow one.
NON_PII_KEYWORDS = (
    "build",
    "invoice",
    "isbn",
    "item",
    "model",
    "order",
    "ref",
    "serial",
    "sku",
    "total",
    "version",
)
UNITS = (
    "%",
    "€",
    "bytes",
    "dollars",
    "eur",
    "euros",
    "kg",
    "km",
    "ms",
    "people",
    "units",
    "usd",
)

_FORMAT_PATTERNS = {
    "trunk prefix": r"^\(?0",
    "shortened IPv6": r"::",
    "holds a year": r"^(?:19|20)[0-9]{2}[ ./-]|[./-](?:19|20)[0-9]{2}(?: |$)",
    "short groups": r"^[0-9]{1,3}(?:[ .][0-9]{1,3})+$",
    "North American phone": r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    "common top-level domain": r"(?i)(?:\.|dot\W+)(?:com|de|edu|es|eu|fr|gov|info|io|net|org|uk)$",
    "single digits": r"\b[0-9] [0-9] [0-9]\b",
}


def _has_keyword(context: Column, keywords: Sequence[str]) -> Column:
    """Check whether any of `keywords` appears in the last few words before a span."""
    return context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b(?:\W++\w++){{0,3}}\W*+\z")


def _keyword_features(kind: Column, context: Column) -> Column:
    """Return two flags: whether `context` has a PII keyword for this `kind`, and whether it has a non-PII keyword."""
    has_pii_keyword = coalesce(
        *(
            when(kind == name, _has_keyword(context, keywords))
            for name, keywords in PII_KEYWORDS.items()
        )
    )
    return array(has_pii_keyword, _has_keyword(context, NON_PII_KEYWORDS))


def extract_span_features(span: Column) -> Column:
    """Return the features of a span from `find_candidate_spans` as an array of doubles."""
    kind, value, gap, after = (span[name] for name in ("kind", "value", "gap", "after"))
    digits = extract_digits(value)
    format_features = [
        *(kind == name for name in KINDS),
        length(value),
        length(digits),
        regexp_count(value, lit(r"[\p{L}\p{N}]+")),
        length(regexp_extract(value, "[0-9]+", 0)),
        *(length(value) - length(replace(value, lit(char))) for char in " -./:(+"),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS.values()),
        (length(digits) >= 13) & (luhn_remainder(digits) == 0),
    ]
    # A keyword just before the span, or before its list, takes precedence over one before an earlier match.
    fallback_flags = _keyword_features(kind, span["before"])
    keyword_flags = let(
        _keyword_features(kind, span["lead"]),
        lambda flags: when(array_contains(flags, True), flags).otherwise(
            fallback_flags
        ),
    )
    boundary_features = [
        gap.rlike(r"(?:[\p{L}\p{N}_$€£#=/]|[0-9][.,:-])\z")
        | after.rlike(r"^(?:[\p{L}_]|[.,:/-][0-9])"),
        after.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})(?![\p{{L}}%])"),
    ]
    format_array, boundary_array = (
        array(*(feature.cast("double") for feature in group))
        for group in (format_features, boundary_features)
    )
    return concat(format_array, keyword_flags.cast("array<double>"), boundary_array)
