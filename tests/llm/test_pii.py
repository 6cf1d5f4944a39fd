"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, inline

from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.pii.candidates import find_candidate_spans
from tillroll.llm.pii.examples import generate_synthetic_examples
from tillroll.llm.pii.model import (
    PiiDetector,
    find_min_cost_threshold,
    default_detector,
)
from tillroll.llm.pii.redaction import find_pii, redact_pii


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def strict_spans(row):
    return [span[:3] for span in row.spans if span.strict]


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def test_strict_spans_match_reference_patterns(spark, detector):
    rng = random.Random(0)
    fragments = [*"a@.+-_( \n😀é10", "a@b.c", "255", "256", "0000000000001", ".1.2."]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-", "+4111111111111"]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4@5.6.7.8", "😀 1.1.1.1 " * 700]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    rows = by_id(find_pii(make_documents_df(spark, texts), detector))
    assert list(map(strict_spans, rows)) == list(map(plain_spans, texts))


def test_long_character_runs_do_not_overflow_or_hang(spark, detector):
    runs = ["a" * 500_000, "1" * 500_000, "1 " * 30_000, "a@" + "b." * 200_000 + "c"]
    rows = by_id(
        find_pii(
            make_documents_df(spark, [f"{run}, jo@example.org" for run in runs]),
            detector,
        )
    )
    assert [strict_spans(row)[-1] for row in rows] == [
        ("email", len(run) + 2, len(run) + 16) for run in runs
    ]


def test_redacts_non_strict_spans_by_format_and_context(spark, detector):
    expected_redactions = {
        "You can call me on 5550123987 after six.": "You can call me on [PHONE] after six.",
        "Our office, (212) 555-0147, opens at nine.": "Our office, [PHONE], opens at nine.",
        "Téléphone : 01 99 00 12 34": "Téléphone : [PHONE]",
        "Ask jane.roe [at] example [dot] org about it": "Ask [EMAIL] about it",
        "It is jane dot roe at example dot com, I think": "It is [EMAIL], I think",
        "SSN 219-09-9999 was used.": "SSN [SSN] was used.",
        "Paid with 4111 1111 1111 1111 12/29 yesterday": "Paid with [CARD] 12/29 yesterday",
        "Visa 4111 1111 1111 1112 was mistyped": "Visa [CARD] was mistyped",
        "IBAN: DE00 1234 5678 9012 3456 78.": "IBAN: [IBAN].",
        "Seen from 2001:db8::8a2e:370:7334 twice": "Seen from [IP] twice",
    }
    non_pii_texts = [
        "Your order 5550123987 has shipped.",
        "From 2023-04-15 10:30:00 to 16.04.2023.",
        "It lasted 1939-1945 and cost 12 500 000 dollars.",
        "ISBN 978-3-16-148410-0, pi is 3.1415926.",
        "Install left-pad@latest first.",
        "Look at the dot on it and count 1 2 3 4 5 6 7 8 9 10 aloud.",
        "The figure 4111111111111112 means nothing.",
    ]
    rows = by_id(
        redact_pii(
            make_documents_df(spark, [*expected_redactions, *non_pii_texts]), detector
        )
    )
    assert [row.text for row in rows] == [*expected_redactions.values(), *non_pii_texts]


def test_preceding_context_includes_earlier_matches(spark):
    rng = random.Random(1)
    fragments = [
        "Call ",
        "5550123987",
        " or ",
        ",",
        "12",
        "😀",
        "é" * 45,
        "a@b.c",
        "\n",
        "(212) 555-0147",
    ]
    texts = ["12," * 300, *("".join(rng.choices(fragments, k=30)) for _ in range(100))]
    spans = (
        make_documents_df(spark, texts)
        .select("text", inline(find_candidate_spans(col("text"))))
        .collect()
    )
    assert spans and [span.before for span in spans] == [
        span.text[: span.start][-40:] for span in spans
    ]


def test_nearest_context_keyword_applies_to_entire_list(spark, detector):
    # These numbers are synthetic test data.
    expected_redactions = {
        "Call 5550123987 or 5550123988": "Call [PHONE] or [PHONE]",
        "Call 5550123987 or else 5550123988": "Call [PHONE] or else [PHONE]",
        "Call "
        + ", ".join(str(5550123000 + n) for n in range(300)): "Call "
        + ", ".join(["[PHONE]"] * 300),
        "Tel 5550123987 (home), 5550123988 (work) und 5550123989": "Tel [PHONE] (home), [PHONE] (work) und [PHONE]",
        "Visa 4111 1111 1111 1112 and 4111 1111 1111 1113": "Visa [CARD] and [CARD]",
        "212-555-0147,212-555-0148": "[PHONE],[PHONE]",
        "Order 5550123987, phone 5550123988": "Order 5550123987, phone [PHONE]",
        "Call 5550123987, order 5550123988 or 5550123989": "Call [PHONE], order 5550123988 or 5550123989",
        "Call 5550123987. The counter then read 5550123988": "Call [PHONE]. The counter then read 5550123988",
    }
    rows = by_id(
        redact_pii(make_documents_df(spark, list(expected_redactions)), detector)
    )
    assert [row.text for row in rows] == list(expected_redactions.values())


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, copies=2, seed=1).collect()
    predictions = by_id(
        find_pii(
            make_documents_df(spark, [example.text for example in examples]), detector
        )
    )
    outcomes = [
        (bool(truth.spans), bool(row.spans))
        for truth, row in zip(examples, predictions)
        if not strict_spans(row)
    ]
    tp = outcomes.count((True, True))
    assert (
        tp / (tp + outcomes.count((True, False))) > 0.95
        and tp / (tp + outcomes.count((False, True))) > 0.95
    )


def test_detector_save_load_round_trip(spark, detector, tmp_path):
    detector.save(spark, f"{tmp_path}/detector.json")
    assert PiiDetector.load(spark, f"{tmp_path}/detector.json") == detector


def test_threshold_minimizes_misclassification_cost():
    score_counts = [(0.1, 0, 50), (0.4, 2, 3), (0.8, 40, 0)]
    assert find_min_cost_threshold(score_counts, miss_cost=1) == pytest.approx(0.6)
    assert find_min_cost_threshold(score_counts, miss_cost=2) == pytest.approx(0.25)
    assert find_min_cost_threshold(score_counts, miss_cost=1.5) == pytest.approx(
        0.25
    ), "a tie goes to the safer cut"
    assert find_min_cost_threshold([], miss_cost=3) == 0.25


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, detector):
    texts = ["\ufeff😀 a@b.cd\ufeffé 1.2.3.4@5.6.7.8!", "a@b.cd", "a@b.cd", "", None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[1, 2, 2, 3, None])
    )
    result = redact_pii(docs, detector)
    expected = ["\ufeff😀 [EMAIL]\ufeffé [EMAIL]!", "[EMAIL]", "[EMAIL]", "", None]
    assert [(row.text, row.n_chars) for row in by_id(result)] == list(
        zip(expected, [21, 7, 7, 0, None])
    )
    assert_conflicting_columns_preserved(result, docs)
    assert (
        find_pii(docs, detector).count() == 5
        and redact_pii(make_documents_df(spark, []), detector).isEmpty()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result))


def test_query_matches_reference_on_sample_data(spark, data_root):
    docs = sorted(read_sample_rows(data_root), key=lambda row: row["doc_id"])
    for doc, row in zip(
        docs, by_id(queries.personal_data(spark, f"{data_root}/sf0.01")), strict=True
    ):
        spans = plain_spans(doc["text"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[:6] == (
            doc["doc_id"],
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", doc["text"]) or row.spans == ""
