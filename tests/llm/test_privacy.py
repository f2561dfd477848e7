"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import re
from random import Random

import pytest

from flowtally.llm import queries
from flowtally.llm.privacy import DisclosurePolicy, find_disclosing_terms, sanitise
from tests.helpers import assert_same_rows, collect_dicts, read_input
from tests.llm.corpus import assert_no_python_udfs, documents, with_edge_case_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_base_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_detected_entities_match_reference_patterns(spark):
    rng = Random(0)
    fragments = [
        *"a_@.+- ()\né\U0001f600",
        "x@y.z",
        "1.2.3.",
        "0255",
        "256",
        "4111111111111111",
        "+1 (555) 010-0199",
        "42",
    ]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    )
    result = sanitise(
        documents(spark, rows, "row terms entities text_key spans"),
        DisclosurePolicy(min_texts=10**6),
    )
    assert_no_python_udfs(result)
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "terms",
        "entities",
        "text_key",
        "spans",
        "sanitised_text",
    ]
    result_rows = result.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.spans == reference_base_spans(row.text)
        assert (row.sanitised_text == (row.text or "")) == (not row.spans)


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 10**6 + " @",
        "1 " * 10**5 + "7" * 10**6 + ".",
        "x@" + "y." * 10**5 + "z",
        "é a@b.c " * 20_000,
    ]
    result = sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    assert [row.sanitised_text for row in result.collect()] == [
        *texts[:2],
        "[email]",
        "[removed] [email] " * 20_000,
    ]


def test_terms_are_redacted_or_generalised_by_disclosure_score(spark):
    filler = "write to us " * 30
    texts = [
        f"Quillon of Tarn: ann@example.com {filler}Quillon",
        "write to Quillon in Tarn at ANN@example.com",
        "Tarn is a town",
        "Oddment at 10.0.0.1, at +4111111111111111@example.com",
        *(f"write to us of example com in {i} at" for i in range(196)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    disclosure_scores = {
        row.term: row.disclosure
        for row in find_disclosing_terms(docs, DisclosurePolicy(min_texts=2)).collect()
    }
    assert disclosure_scores == pytest.approx(
        {"Quillon": 1, "Tarn": math.log((2 / 3) / (2 / 200)) / math.log(200 / 2)}
    )

    rows = sanitise(docs).orderBy("doc_id").collect()
    assert rows[1].spans == [
        ("email", 28, 43),
        ("revealing", 9, 16),
        ("suggestive", 20, 24),
    ]
    assert [row.sanitised_text for row in rows] == [
        f"[removed] of [name]: [email] {filler}[removed]",
        "write to [removed] in [name] at [email]",
        "Tarn is a town",
        "[removed] at [ip], at [email]",
        *texts[4:],
    ]


def sanitise_in_corpus(spark, texts: list[str], background_text: str) -> list[str]:
    docs = documents(spark, list(enumerate([*texts, *[background_text] * 100])))
    return [
        row.sanitised_text for row in sanitise(docs).orderBy("doc_id").take(len(texts))
    ]


def test_context_window_spans_other_matches_and_includes_boundary_code_point(spark):
    card = "4111 1111 1111 1111"
    gap = ", 12 " + "\U0001f600" * 191
    cases = {
        f"{card}, exp 12/27, holder Quillon": "[card], exp 12/27, holder [removed]",
        f"Tarn{gap}{card}{gap}Wren": f"[removed]{gap}[card]{gap}[removed]",
        f"Sedge{gap}{card}{gap}Brume": f"Sedge{gap}[card]{gap}Brume",
        "Oddment, desk@example.com, ann@example.com": "[removed], [email], [email]",
    }
    assert sanitise_in_corpus(
        spark, [*cases], "exp 12/27, holder desk@example.com"
    ) == [*cases.values()]


def test_distant_terms_are_redacted_when_cooccurring_with_entity_in_two_distinct_texts(
    spark,
):
    filler = "write to us " * 30
    cases = [
        (f"Quillon {filler}ann@example.com", f"[removed] {filler}[email]"),
        (f"Quillon, {filler}ann@example.com", f"[removed], {filler}[email]"),
        ("Tarn bo@example.com", "[removed] [email]"),
        (f"Tarn {filler}bo@example.com", f"[removed] {filler}[email]"),
        *[(f"Oddment {filler}cy@example.com", f"Oddment {filler}[email]")] * 2,
        (
            f"Wren {filler}di@example.com ed@example.com",
            f"[removed] {filler}[email] [email]",
        ),
        (
            f"Wren di@example.com {filler}ed@example.com",
            f"[removed] [email] {filler}[email]",
        ),
    ]
    texts, expected = map(list, zip(*cases))
    assert sanitise_in_corpus(spark, texts, "write to us example com") == expected


@pytest.mark.parametrize(
    "texts",
    [[], ["one a@b.c", "one two a@b.c"]],
    ids=["no rows", "an entity in every row"],
)
def test_uninformative_corpus_yields_only_base_spans(spark, texts):
    result = sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    assert [row.spans for row in result.collect()] == [
        reference_base_spans(text) for text in texts
    ]


def test_query_reports_base_spans_first(spark, sample_dir):
    result = queries.personal_data(spark, sample_dir).toArrow()
    expected = []
    base_spans_by_doc = {}
    for doc in read_input(sample_dir, "documents"):
        spans = reference_base_spans(doc["text"])
        base_spans_by_doc[doc["doc_id"]] = serialised_spans = ",".join(
            ":".join(map(str, span)) for span in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
            )
        )
    assert_same_rows(result.drop_columns("spans"), expected)
    assert all(
        row["spans"].startswith(base_spans_by_doc[row["doc_id"]])
        for row in collect_dicts(result)
    )
    ids_with_extra_spans = [
        row["doc_id"]
        for row in collect_dicts(result)
        if row["spans"] != base_spans_by_doc[row["doc_id"]]
    ]
    assert ids_with_extra_spans and all(
        map(base_spans_by_doc.get, ids_with_extra_spans)
    )
