"""Test rule-based PII spans against reference regexes, and model-predicted spans on held-out examples.

All addresses, numbers and keys in this file are synthetic test data.
"""

import hashlib
import random
import re

import pytest

from ratewright.llm import jobs
from ratewright.llm.pii.examples import generate_labelled_examples
from ratewright.llm.pii.model import default_span_model, fit_span_model
from ratewright.llm.pii.redaction import find_personal_data, redact
from ratewright.llm.tables import read_table
from tests.llm.frames import (
    collect_by_doc_id,
    documents,
    extra_columns_unchanged,
    get_physical_plan,
)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_validated_pii_spans(text: str | None) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def test_rule_based_spans_match_reference_regexes(spark, model):
    fragments = "a@b.c _d@e.f @ . - + ( ) 1 25 256 0007 1.2.3.4 4111111111111111 4111-1111 +49 555 é 😀 x".split()
    fragments += [" ", "\n"]
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=14)) for _ in range(1500)),
    ]
    actual = collect_by_doc_id(
        find_personal_data(documents(spark, texts), model), "spans"
    )
    for text, spans in zip(texts, actual, strict=True):
        assert sorted((s.kind, s.start, s.end) for s in spans if s.certain) == sorted(
            find_validated_pii_spans(text)
        ), text


def test_model_has_high_recall_and_precision_on_held_out_examples(spark, model):
    examples = generate_labelled_examples(spark, 600, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    n_correct = n_expected = n_predicted = 0
    for row in find_personal_data(examples, model).collect():
        expected = set(map(tuple, row.truth))
        predicted = {(s.kind, s.start, s.end) for s in row.spans if not s.certain}
        expected -= set(find_validated_pii_spans(row.text))
        n_correct = n_correct + len(expected & predicted)
        n_expected = n_expected + len(expected)
        n_predicted = n_predicted + len(predicted)
    assert n_correct / n_expected > 0.95 and n_correct / n_predicted > 0.9


def test_redaction_uses_format_and_context(spark, model):
    cases = {
        None: None,
        "": "",
        "Née à 12:30:45 on 2021-03-04, she paid $1250.50.": "Née à 12:30:45 on 2021-03-04, she paid $1250.50.",
        "Licensed under CC BY-NC 4.0.": "Licensed under CC BY-NC 4.0.",
        "😀 ann@example.org é 10.0.0.1": "😀 [EMAIL] é [IP]",
        "write to ann [at] example [dot] org now": "write to [EMAIL] now",
        "phone: 5550123456 today": "phone: [PHONE] today",
        "invoice 5550123456 today": "invoice 5550123456 today",
        f'token = "{"3f9a" * 10}" and': 'token = "[SECRET]" and',
        f"commit {'3f9a' * 10} and": f"commit {'3f9a' * 10} and",
        "so +1 (826) 555-4081 190.137.223.204 on": "so [PHONE] [IP] on",
        "4111111111111111@example.org": "[EMAIL]",
    }
    redacted = redact(documents(spark, [*cases, *cases]), model)
    assert collect_by_doc_id(redacted, "text") == [*cases.values()] * 2
    assert extra_columns_unchanged(redacted)


def test_card_redaction_requires_valid_checksum_or_context_keyword(spark, model):
    valid = "4111111111111111"
    invalid = "4111111111111112"
    cases = {
        f"then {invalid} came": f"then {invalid} came",
        f"THEN!! {invalid}!! CAME": f"THEN!! {invalid}!! CAME",
        f"my card number {invalid} failed": "my card number [CARD] failed",
        f"then {invalid} {valid} came": f"then {invalid} [CARD] came",
        f"then {valid} {valid} came": "then [CARD] [CARD] came",
    }
    assert collect_by_doc_id(redact(documents(spark, cases), model), "text") == [
        *cases.values()
    ]


def test_long_pathological_texts_are_fully_scanned(spark, model):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "x@" + "a." * 150_000,
        "é b@c.de" * 20_000,
    ]
    redacted = collect_by_doc_id(
        redact(
            documents(spark, [f"{prefix} z z@example.org" for prefix in prefixes]),
            model,
        ),
        "text",
    )
    assert all(text.endswith(" z [EMAIL]") for text in redacted)
    assert redacted[-1] == "é [EMAIL]" * 20_000 + " z [EMAIL]"


def test_detection_uses_no_shuffle_or_udf_and_handles_empty_input(spark, model):
    result_df = find_personal_data(
        spark.range(0).selectExpr("string(id) AS text"), model
    )
    assert not re.search("Exchange|Python|Arrow|UDF", get_physical_plan(result_df))
    assert result_df.count() == 0


def test_training_requires_candidate_spans(spark):
    with pytest.raises(ValueError, match="no candidate"):
        fit_span_model(generate_labelled_examples(spark, 0))


def test_job_hashes_rule_based_spans(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    for row in jobs.personal_data(spark, medium_dir).collect():
        expected = find_validated_pii_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            map([kind for kind, *_ in expected].count, ("email", "ip", "card", "phone"))
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans
