"""PII regexes: strict patterns whose valid matches are always selected, and high-recall ones that generate candidates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    forall,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from taktline.llm.pii.spans import concat_non_null, find_matches

PII_KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(PII_KINDS))

# Possessive quantifiers and lookbehinds don't change the matches; they avoid quadratic time and stack overflows on long runs.
_STRICT_PATTERNS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) |@)"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"

# (kind, pattern, prefilter). The prefilter is a cheaper pattern that every match contains; None checks for a digit.
_CANDIDATE_PATTERNS = (
    (
        EMAIL,
        r"(?<![\pL\d._%+-])[\pL\d._%+-]{1,64}+ ?@ ?[\pL\d-]{1,63}+(?:\.[\pL\d-]{1,63}+){0,8}",
        "@",
    ),
    (
        EMAIL,
        rf"(?<![\pL\d._+-])[\pL\d._+-]{{1,64}}+{_AT_PATTERN}[\pL\d-]{{1,63}}+(?:{_DOT_PATTERN}[\pL\d-]{{1,63}}+){{1,4}}",
        rf"{_AT_PATTERN}[\pL\d-]{{1,63}}+{_DOT_PATTERN}[\pL\d-]",
    ),
    (IP, r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)", None),
    (IP, r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])", ":"),
    (CARD, r"(?<!\w)\d{13,19}(?!\w)", None),
    (CARD, r"(?<!\d)\d{4}([ ./_-]{1,3})\d{4,6}\1\d{4,5}(?:\1\d{3,4})?(?!\d)", None),
    (
        PHONE,
        r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        None,
    ),
    (
        PHONE,
        r"(?<![\w+])[+(]?\d{1,5}\)?(?:[ ./-]\(?\d{1,8}\)?){0,5}[ ./-]\d{2,8}(?!\d)",
        None,
    ),
    (PHONE, r"(?<![\w+])\+?\d{7,15}(?!\w)", None),
)

# Preceding keywords that indicate each PII kind, or a non-PII value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    EMAIL: ["mail", "email", "contact", "write", "kontakt", "courriel", "correo"],
    IP: ["ip", "host", "server", "address", "client", "adresse", "dirección"],
    CARD: [
        "card",
        "visa",
        "mastercard",
        "amex",
        "payment",
        "karte",
        "carte",
        "tarjeta",
    ],
    PHONE: [
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ],
}
NEGATIVE_KEYWORDS = [
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "tracking",
    "ref",
    "sku",
    "id",
    "total",
    "section",
]

# Each pattern yields a binary feature: whether the value, or its context, matches it.
_VALUE_PATTERNS = (
    r"^\+",
    r"^\(?0",
    r"^[2-6]",
    r"\(\d",
    r"\d\.\d",
    r"\d \d",
    r"\d-\d",
    r"::",
    r"\d{3}\D{1,2}\d{3}\D\d{4}$",
    r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d|[12]\d{3}-[12]\d{3}$)",
    r"(?<!\d)(?:25[6-9]|2[6-9]\d|[3-9]\d\d)(?!\d)",
    r"@",
    r"(?i)[\[({](?:at|dot)",
    r"(?i)(?:\.|dot\W{1,2})\pL{2,12}$",
    r"(?i)\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
)
_LEFT_CONTEXT_PATTERNS = (r"[\w.:/#=-]$", r"\d.$", r"[$€£] ?$")
_RIGHT_CONTEXT_PATTERNS = (
    r"^[.,:/-]?\w",
    r"^ \d",
    r"(?i)^ ?(?:%|[$€£]|(?:eur|usd|kg|km|units|people|bytes)\b)",
)


def find_strict_spans(text: Column, has_digit: Column) -> Column:
    """Return the strict pattern matches that pass validation for their kind. Spans of different kinds may overlap."""

    def is_valid(span: Column) -> Column:
        digits = _extract_digits(span["value"])
        has_valid_octets = forall(
            split(span["value"], r"\."),
            lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
        )
        return (
            when(span["kind"] == IP, has_valid_octets)
            .when(
                span["kind"] == CARD,
                length(digits).between(12, 19) & _passes_luhn(digits),
            )
            .when(span["kind"] == PHONE, length(digits).between(9, 15))
            .otherwise(True)
        )

    prefilters = {EMAIL: text.contains("@")}
    matches = [
        when(prefilters.get(kind, has_digit), find_matches(text, pattern, kind))
        for kind, pattern in _STRICT_PATTERNS.items()
    ]
    return F.filter(concat_non_null(matches), is_valid)


def find_candidate_spans(text: Column, has_digit: Column) -> Column:
    """Return all candidate spans, including overlapping ones, with ``kind``, ``start``, ``end`` and integer ``features``."""
    matches = [
        when(
            text.rlike(prefilter) if prefilter else has_digit,
            find_matches(text, pattern, kind),
        )
        for kind, pattern, prefilter in _CANDIDATE_PATTERNS
    ]
    return transform(
        concat_non_null(matches),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            _extract_features(span),
        ),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _extract_features(span: Column) -> Column:
    value = span["value"]
    left_context = span["before"]

    def follows_keyword(keywords: list[str]) -> Column:
        return left_context.rlike(
            rf"(?iU)\b(?:{'|'.join(keywords)})\b\W*(?:\w+\W+){{0,2}}$"
        )

    group_lengths = transform(
        regexp_extract_all(value, lit(r"[\pL\d]+"), 0), lambda group: length(group)
    )
    format_features = [
        span["kind"],
        length(value),
        length(_extract_digits(value)),
        size(group_lengths),
        get(group_lengths, 0),
        try_element_at(group_lengths, lit(-1)),
        array_max(group_lengths),
        array_min(group_lengths),
        (span["kind"] == CARD) & _passes_luhn(_extract_digits(value)),
        *map(value.rlike, _VALUE_PATTERNS),
    ]
    context_features = [
        coalesce(
            *(
                when(span["kind"] == kind, follows_keyword(keywords))
                for kind, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        follows_keyword(NEGATIVE_KEYWORDS),
        *map(left_context.rlike, _LEFT_CONTEXT_PATTERNS),
        *map(span["after"].rlike, _RIGHT_CONTEXT_PATTERNS),
    ]
    return array(
        *(coalesce(x.cast("int"), lit(0)) for x in format_features + context_features)
    ).alias("features")
