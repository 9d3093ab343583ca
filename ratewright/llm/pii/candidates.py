"""Regexes that generate candidate PII spans, and the features used to score them.

The patterns never backtrack over a run of characters more than once, so matching takes linear time on any input.
"""

from dataclasses import dataclass

from ratewright.llm.pii.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
# Size of the context window before and after a span, in characters.
_BEFORE_CHARS, _AFTER_CHARS = 32, 12


def _count(char_class: str, text_sql: str = "found") -> str:
    return f"length(regexp_replace({text_sql}, r'[^{char_class}]', ''))"


def luhn_remainder(text_sql: str) -> str:
    """Build SQL for the Luhn sum of a text's digits modulo 10, which is 0 for every valid card number."""
    return f"""aggregate(
        transform(reverse(regexp_extract_all({text_sql}, '[0-9]', 0)), (digit, place) -> int(digit) * (1 + place % 2)),
        0, (total, product) -> (total + product % 10 + int(product > 9)) % 10
    )"""


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans from the leftmost, non-overlapping matches of a regex.

    ``proof`` is a SQL predicate on the matched text, ``found``. Spans that satisfy it are certain and need no scoring.
    """

    kind: str
    pattern: str
    proof: str = "false"


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(found, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        f"{_count('0-9')} <= 19 AND {luhn_remainder('found')} = 0",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"{_count('0-9')} BETWEEN 9 AND 15"
    ),
    # Obfuscated email addresses that evade the email pattern above.
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| @ | at (?=[\w-]++ dot ))"
        r"[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}(?![\w:])"
    ),
    # Match card and phone numbers by their usual digit grouping, which also catches those adjacent to another number.
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:0[0-9](?:[ .-][0-9]{2}){4}"
        r"|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
)
# Prefilter: every pattern requires one of these, so most prose is scanned only once.
_TRIGGER_PATTERN = r"[0-9@]|:[0-9A-Fa-f]{0,4}+:|[\[(]at[\])]| dot "

# Context keywords that indicate either a type of PII or a non-sensitive number.
_CONTEXT_KEYWORDS = {
    "mail": "mail|contact|write",
    "network": "ip|ipv6|host|server|address",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|t.l.phone|tel.fono",
    "identity": "ssn|security|taxpayer",
    "bank": "iban|account|bank",
    "secret": "token|key|secret|password|bearer",
    "reference": "order|invoice|tracking|serial|isbn|part|sku|ticket|version|commit|sha[0-9]*|md5|checksum|uuid",
}
# Boolean features, each defined as (candidate field to search, regex).
_PATTERN_FEATURES = {
    "starts_with_plus": ("found", r"\A\+"),
    "starts_with_zero": ("found", r"\A0"),
    "hexadecimal": ("found", r"\A[0-9A-Fa-f-]++\z"),
    "key_prefix": ("found", r"\A(?:AKIA|gh[pousr]_|sk[-_]|xox[bpa]-|AIza)"),
    "top_level_domain": ("found", r"\W(?:com|org|net|edu|gov|[a-z]{2})\z"),
    "skipped_groups": ("found", "::"),
    "after_letter": ("before", r"[A-Za-z_]\z"),
    "after_digit_and_mark": ("before", r"[0-9A-Fa-f][.,/-]\z"),
    "after_assignment": ("before", r"[=:] ?[\x22\x27]?\z"),
    "after_currency": ("before", r"\p{Sc} ?\z"),
    "before_letter": ("after", r"\A[A-Za-z_]"),
    "before_mark_and_digit": ("after", r"\A[.,/-][0-9]"),
    "before_unit": ("after", r"(?i)\A ?(?:usd|eur|dollars|euros|bytes|people|km|ms)\b"),
    **{
        f"{name}_cue": ("before", rf"(?i)(?<![a-z])(?:{keywords})(?![a-z])")
        for name, keywords in _CONTEXT_KEYWORDS.items()
    },
}
# Character classes used for count features.
_COUNTED_CHAR_CLASSES = {
    "digits": "0-9",
    "lower": "a-z",
    "upper": "A-Z",
    "spaces": " ",
    "dashes": "-",
    "colons": ":",
}

# Maps each feature name to a SQL expression over a ``candidate`` struct.
FEATURES = {
    **{f"is_{kind}": f"candidate.kind = '{kind}'" for kind in KINDS},
    **{
        name: _count(char_class, "candidate.found")
        for name, char_class in _COUNTED_CHAR_CLASSES.items()
    },
    **{
        name: f"candidate.{field} RLIKE r'{pattern}'"
        for name, (field, pattern) in _PATTERN_FEATURES.items()
    },
    "passes_luhn": f"{luhn_remainder('candidate.found')} = 0",
    "length": "candidate.end - candidate.start",
    "marks": _count("()./-", "candidate.found"),
    "first_group": r"length(regexp_extract(candidate.found, r'\w++', 0))",
    "last_group": r"length(regexp_extract(reverse(candidate.found), r'\w++', 0))",
}
FEATURE_VECTOR = (
    f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
)


def candidate_spans_sql(text_sql: str) -> str:
    """Build SQL for the candidate spans from all generators. The text must not be null.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in both code points and bytes, the matched text
    (``found``), the context ``before`` and ``after`` it, and a ``certain`` flag.
    """
    spans_sql = f"concat({', '.join(_generator_spans_sql(generator, 'document') for generator in GENERATORS)})"
    return let(
        f"if(document RLIKE r'{_TRIGGER_PATTERN}', {spans_sql}, array())",
        document=text_sql,
    )


def _generator_spans_sql(generator: CandidateGenerator, text_sql: str) -> str:
    """Build SQL for one generator's spans. Spark returns only matches and gaps, so offsets come from prefix sums."""
    spans_sql = f"""transform(matches, (found, i) -> struct(
        '{generator.kind}' AS kind,
        ends[i] - length(found) AS start,
        ends[i] AS end,
        byte_ends[i] - octet_length(found) AS byte_start,
        byte_ends[i] AS byte_end,
        {generator.proof} AS certain,
        found AS found,
        right(gaps[i], {_BEFORE_CHARS}) AS before,
        left(gaps[i + 1], {_AFTER_CHARS}) AS after
    ))"""
    return let(
        spans_sql,
        matches=f"regexp_extract_all({text_sql}, r'{generator.pattern}', 0)",
        gaps=f"if(size(matches) = 0, array(), split({text_sql}, r'{generator.pattern}'))",
        lengths="transform(matches, (found, i) -> length(gaps[i]) + length(found))",
        byte_lengths="transform(matches, (found, i) -> octet_length(gaps[i]) + octet_length(found))",
        ends=prefix_scan("lengths", "{} + {}"),
        byte_ends=prefix_scan("byte_lengths", "{} + {}"),
    )
