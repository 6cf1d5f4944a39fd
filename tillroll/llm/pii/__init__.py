"""PII detection and redaction using gradient-boosted trees over candidate spans.

Strict patterns with validation find the definite matches. Looser patterns generate many more candidates, which overlap
and are often false positives. The trees score each candidate by format and context, and it is accepted if it reaches
the threshold for its PII kind. Thresholds are calibrated on held-out examples.

The trees are compiled into a column expression, so detection and redaction run in the JVM without a shuffle.
"""
