"""Detect and redact PII and secrets using gradient boosting over candidate spans.

High-recall regexes generate overlapping candidate spans (``candidates``). Gradient-boosted trees score them on format
and context (``model``, trained on ``examples`` unless you supply labelled texts), and thresholds on the calibrated
scores select the spans to redact (``redaction``). Everything runs as one SQL expression per document, with no shuffle.
"""
