"""Detect and redact spans of personally identifiable information (PII) in documents."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.vectors import sql_double
from ratewright.llm.pii.arrays import let, prefix_scan
from ratewright.llm.pii.candidates import KINDS, candidate_spans_sql
from ratewright.llm.pii.model import SpanModel

# Minimum probability for accepting a span, by kind. It is lower for the kinds that are most harmful if leaked.
THRESHOLDS = MappingProxyType(
    dict.fromkeys(KINDS, 0.5) | dict.fromkeys(("card", "ssn", "iban", "secret"), 0.3)
)


def _detected_spans_sql(model: SpanModel, thresholds: Mapping[str, float]) -> str:
    cutoffs = ", ".join(
        f"'{kind}', {sql_double(thresholds.get(kind, THRESHOLDS[kind]))}"
        for kind in KINDS
    )
    fields = ", ".join(
        f"candidate.{name}"
        for name in ("kind", "start", "end", "byte_start", "byte_end", "certain")
    )
    return let(
        "filter(ordered, (span, i) -> span.certain OR span.end > coalesce(get(reach, i - 1), 0))",
        proposed=candidate_spans_sql("coalesce(text, '')"),
        scored=f"""transform(proposed, candidate ->
            struct({fields}, if(candidate.certain, 1D, {model.probability()}) AS score))""",
        taken=f"filter(scored, span -> span.certain OR span.score >= map({cutoffs})[span.kind])",
        ordered="sort_array(transform(taken, span -> struct(span.start, -span.end, -span.score, span AS span))).span",
        stops="ordered.end",
        reach=prefix_scan("stops", "greatest({}, {})"),
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in the full ``text``, sorted by ``start``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the equivalent byte offsets, and a
    ``score``. Spans marked ``certain`` by a check digit or strict format are always included and may overlap. Other
    spans are included if they meet the threshold for their kind and are not contained in another included span. For
    identical offsets, the higher score wins.

    Null and empty texts have no spans, and duplicate rows get identical spans. Texts may be any length, and empty
    input produces empty output. An existing ``spans`` column is overwritten, and all other columns are unchanged.
    """
    return docs.withColumn("spans", expr(_detected_spans_sql(model, thresholds)))


def redact(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including nulls, are unchanged.
    """
    segments_sql = """transform(spans, (span, i) -> if(span.byte_start < done[i], '', concat(
        string(substring(bytes, done[i] + 1, span.byte_start - done[i])), '[', upper(span.kind), ']'
    )))"""
    # Slice by byte offset, because slicing by character has to scan from the start of the string.
    replacement_sql = let(
        f"concat(array_join({segments_sql}, ''), string(substring(bytes, element_at(done, -1) + 1)))",
        bytes="binary(text)",
        stops="spans.byte_end",
        done=f"array_prepend({prefix_scan('stops', 'greatest({}, {})')}, 0)",
    )
    redacted_sql = let(
        f"if(size(spans) = 0, text, {replacement_sql})",
        spans=_detected_spans_sql(model, thresholds),
    )
    return docs.withColumn("text", expr(redacted_sql))
