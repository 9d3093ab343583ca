"""Synthetic training data for when real texts can't be used: random values in real PII formats, plus hard negatives."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratewright.llm.pii.arrays import let
from ratewright.llm.pii.candidates import luhn_remainder

# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "%": "0123456789abcdef",
    "*": ascii_letters + digits,
}
# Placeholder for the Luhn check digit at the end of a template.
_CHECK_DIGIT = "&"


class _TemplateFamily(NamedTuple):
    """Value templates (``shapes``) and prefixes (``lead_ins``) labelled as ``kind``; "" marks negative examples."""

    kind: str
    shapes: tuple[str, ...]
    lead_ins: tuple[str, ...] = ("",)


_CARD_TEMPLATES = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_VALID_CARD_TEMPLATES = tuple(
    template[:-1] + _CHECK_DIGIT for template in _CARD_TEMPLATES
)
_PHONE_TEMPLATES = (
    "+# (###) ###-####",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
_PLAIN_NUMBER_TEMPLATES = ("#" * 8, "#" * 9, "#" * 10, "#" * 11, "### ### ###")
_DIGEST_TEMPLATES = ("%" * 32, "%" * 40, "%" * 64)
_REFERENCE_PREFIXES = (
    "order ",
    "Order no. ",
    "invoice ",
    "tracking number: ",
    "serial ",
    "part ",
    "SKU ",
    "ticket ",
)
_NUMERIC_PREFIXES = ("###### ", "#" * 16 + " ", "###-###-#### ")
_PHONE_PREFIXES = ("phone: ", "Tel. ", "call me on ", "mobile ", "fax ", "Telefon ")

_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        "email",
        (
            "????? [at] ?????? [dot] com",
            "????.???(at)?????.org",
            "?????## at ????? dot net",
            "???? @ ?????.de",
        ),
        ("", "mail ", "contact: "),
    ),
    _TemplateFamily("", ("look at the dot ???????", "meet @ ????.?????", "## @ ##.##")),
    _TemplateFamily(
        "ip",
        (
            ":".join(["%%%%"] * 8),
            "2001:%%%::%%%%",
            "fe80::%%%%:%%%:%%%%",
            "1##.##.1##.#",
        ),
        ("", "host "),
    ),
    _TemplateFamily(
        "",
        ("##:##:##", "#:##:##", "##:##:##:##", "9#.#.4###.###"),
        ("", "at ", "version "),
    ),
    # A Luhn-valid card needs the model only when adjacent to another number. A mistyped one needs a context keyword.
    _TemplateFamily("card", _VALID_CARD_TEMPLATES, _NUMERIC_PREFIXES),
    _TemplateFamily("card", _CARD_TEMPLATES, ("card ", "Visa: ", "card number ")),
    _TemplateFamily("", _CARD_TEMPLATES, ("", "", "", *_NUMERIC_PREFIXES)),
    _TemplateFamily("", _CARD_TEMPLATES, _REFERENCE_PREFIXES),
    _TemplateFamily(
        "",
        (
            "978" + "#" * 10,
            "978-#-###-#####-#",
            "1" + "#" * 12,
            "#." + "#" * 16,
            "#" * 18,
        ),
        ("", "ISBN "),
    ),
    _TemplateFamily("phone", _PHONE_TEMPLATES),
    _TemplateFamily(
        "phone", (*_PHONE_TEMPLATES, *_PLAIN_NUMBER_TEMPLATES), _PHONE_PREFIXES
    ),
    _TemplateFamily(
        "",
        (*_PLAIN_NUMBER_TEMPLATES, "##.###.###", "19##-20##", "19## 20##"),
        ("", "", "$", "about "),
    ),
    _TemplateFamily(
        "",
        (*_PLAIN_NUMBER_TEMPLATES, "###-###-####", "###-##-####"),
        _REFERENCE_PREFIXES,
    ),
    _TemplateFamily("ssn", ("###-##-####",)),
    _TemplateFamily(
        "ssn",
        ("###-##-####", "### ## ####", "#" * 9),
        ("SSN ", "social security number: "),
    ),
    _TemplateFamily(
        "iban",
        ("DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14, "FR" + "#" * 25),
        ("", "IBAN "),
    ),
    _TemplateFamily("", ("^^##^^^^####", "^^##" + "#" * 9), ("", *_REFERENCE_PREFIXES)),
    _TemplateFamily(
        "secret",
        (*_DIGEST_TEMPLATES, "*" * 24, "*" * 40),
        ('token = "', "api_key: ", "password=", "Bearer ", "secret "),
    ),
    _TemplateFamily(
        "secret", ("AKIA##" + "^" * 14, "ghp_#" + "*" * 35, "sk-#" + "*" * 31)
    ),
    _TemplateFamily(
        "",
        (*_DIGEST_TEMPLATES, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        ("", "commit ", "sha256: ", "uuid "),
    ),
    _TemplateFamily(
        "",
        (
            "com/?????/20##/##/??????-????",
            "??????_?????_????_v#_???",
            "???????-?????-20##-?????",
        ),
    ),
)
_FILLER_TEMPLATES = (
    "",
    "??? ????? ",
    "?????, ?? ???? ",
    "^???? ??? ??????. ",
    "????? ?? ??????? ???? ??? ???? ",
    "???$$$ ",
    "\n",
)
_SUFFIXES = (" ", " ", ". ", ", ", '" ', "!! ", "\n")
_VALUES_PER_TEXT = 3
# One in every N texts is converted to uppercase.
_UPPERCASE_ONE_IN = 10


def _array_sql(values: tuple[str, ...]) -> str:
    return f"array({', '.join(map(repr, values))})"


def _random_choice_sql(options: str, *salts: str) -> str:
    return f"{options}[int(pmod(xxhash64(draw, {', '.join(salts)}), size({options})))]"


def _fill_template_sql(templates: str, salt: str) -> str:
    """Build SQL that picks a random template and fills in its placeholders."""
    cases = " ".join(
        f"WHEN '{placeholder}' THEN substring('{alphabet}', int(pmod(xxhash64(draw, {salt}, i), {len(alphabet)})) + 1, 1)"
        for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
    )
    return f"array_join(transform(split({_random_choice_sql(templates, salt)}, ''), (c, i) -> CASE c {cases} ELSE c END), '')"


def _with_check_digit(value_sql: str) -> str:
    remainder = luhn_remainder(f"replace(filled, '{_CHECK_DIGIT}', '0')")
    return let(
        f"replace(filled, '{_CHECK_DIGIT}', string(pmod(-{remainder}, 10)))",
        filled=value_sql,
    )


def generate_labelled_examples(
    spark: SparkSession, n_texts: int, seed: int = 1
) -> DataFrame:
    """Generate rows with a ``text`` containing a few synthetic values, and ``spans`` labelling the PII and secrets."""
    families_sql = ", ".join(
        f"struct('{kind}' AS kind, {_array_sql(templates)} AS shapes, {_array_sql(prefixes)} AS lead_ins)"
        for kind, templates, prefixes in _TEMPLATE_FAMILIES
    )
    segments = spark.range(n_texts * _VALUES_PER_TEXT).selectExpr(
        f"id div {_VALUES_PER_TEXT} AS text_id", "id", f"xxhash64({seed:d}, id) AS draw"
    )
    segments = segments.selectExpr(
        "*", f"{_random_choice_sql(f'array({families_sql})', '0')} AS family"
    ).selectExpr(
        "text_id",
        "id",
        "family.kind",
        f"concat({_fill_template_sql(_array_sql(_FILLER_TEMPLATES), '1')}, {_fill_template_sql('family.lead_ins', '2')}) AS opening",
        f"{_with_check_digit(_fill_template_sql('family.shapes', '3'))} AS value",
        f"{_random_choice_sql(_array_sql(_SUFFIXES), '4')} AS ending",
    )
    segments = segments.selectExpr(
        "*", "concat(opening, value, ending) AS part"
    ).selectExpr(
        "*",
        "int(sum(length(part)) OVER (PARTITION BY text_id ORDER BY id)) - length(ending) AS stop",
    )
    texts = segments.groupBy("text_id").agg(
        expr("array_join(sort_array(collect_list(struct(id, part))).part, '') AS text"),
        expr(
            "collect_list(if(kind = '', NULL, struct(kind, stop - length(value) AS start, stop AS end))) AS spans"
        ),
    )
    return texts.selectExpr(
        f"if(text_id % {_UPPERCASE_ONE_IN} = 0, upper(text), text) AS text", "spans"
    )
