"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from ordermill.llm.pii import find_entities, sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)


def is_luhn_valid(digits):
    return (
        sum(
            int(char)
            for i, digit in enumerate(digits[::-1])
            for char in str(int(digit) << i % 2)
        )
        % 10
        == 0
    )


def brute_force_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 10 <= len(digits) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if rules[kind][1](match[0], re.sub(r"\D", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entities_match_reference_regexes():
    rng = random.Random(6)
    fragments = [
        *"aé_@.. -(",
        "@x.y",
        ".1",
        ".255",
        ".256",
        "007",
        "+1",
        "4111",
        "1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    assert [find_entities(text) for text in texts] == [
        brute_force_pii_spans(text) for text in texts
    ]
    assert {span[0] for text in texts for span in find_entities(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_character_runs_are_scanned_in_linear_time():
    text = (
        "a" * 500_000 + " " + "9" * 500_000 + ".1.1.1 " + " @x.y" * 100_000 + " b@x.y"
    )
    assert find_entities(text) == [("email", len(text) - 5, len(text))]


def test_identifying_terms_are_generalised_or_redacted(spark):
    rng = random.Random(7)
    texts = ["😀 Ask Kowalczyk of Zyxwv at JK@example.com today"]
    texts += ["kowalczyk, zyxwv: jk@example.com or Ann10.0.0.1 lonely"]
    texts += [f"😀 ask of at today or kowtow {random_text(rng, 5)}" for _ in range(50)]
    result = {
        row.doc_id: row
        for row in sanitise(make_docs_df(spark, enumerate(texts))).collect()
    }
    assert result[0].sanitised_text == "😀 Ask Kow* of [TERM] at [EMAIL] today"
    assert result[0].spans == [("term", 6, 15), ("term", 19, 24), ("email", 28, 42)]
    assert result[1].sanitised_text == "kow*, [TERM]: [EMAIL] or [TERM][IP] [TERM]"
    assert all(
        row.sanitised_text == row.text and not row.spans
        for doc_id, row in result.items()
        if doc_id > 1
    )


@pytest.mark.parametrize("min_texts", [1, 2])
def test_disclosure_matches_brute_force(spark, min_texts):
    rng = random.Random(8)
    entities = [rng.choice([None, None, *range(6)]) for _ in range(300)]
    bodies = [
        random_text(rng, 8, 400).split() + [f"hint{rng.choice([entity, entity, 0])}"]
        for entity in entities
    ]
    texts = [
        " ".join(body + [f"p{entity}@example.org"] * (entity is not None))
        for body, entity in zip(bodies, entities)
    ]

    def is_identifying(term, entity):
        term_entities = [
            doc_entity for body, doc_entity in zip(bodies, entities) if term in body
        ]
        prior = entities.count(entity) / len(entities)
        cooccurrences = term_entities.count(entity)
        return (
            cooccurrences >= min_texts
            and math.log(cooccurrences / len(term_entities) / prior, 1 / prior) >= 0.7
        )

    result = (
        sanitise(
            make_docs_df(spark, enumerate(texts)), threshold=0.7, min_texts=min_texts
        )
        .orderBy("doc_id")
        .collect()
    )
    masked = [
        [row.text[span.start : span.end] for span in row.spans if span.kind == "term"]
        for row in result
    ]
    expected = [
        [term for term in body if entity is not None and is_identifying(term, entity)]
        for body, entity in zip(bodies, entities)
    ]
    assert masked == expected and any(masked)


def masked_terms(spark, texts, **kwargs):
    """Return the masked terms for each text, padding the corpus with 200 documents of common words."""
    docs = make_docs_df(spark, enumerate(texts + ["word and so on"] * 200))
    result = sanitise(docs, **kwargs).orderBy("doc_id").take(len(texts))
    return [
        [row.text[span.start : span.end] for span in row.spans if span.kind == "term"]
        for row in result
    ]


def test_masks_name_far_from_email_address(spark):
    # Synthetic texts, each containing a unique rare word.
    texts = [f"Kowalczyk chance{i} {'word ' * 400}jk@example.com" for i in range(2)]
    assert masked_terms(spark, texts) == [["Kowalczyk"]] * 2


@pytest.mark.parametrize("far_texts", [1, 9])
def test_counts_distant_mentions_for_name_with_one_nearby_mention(spark, far_texts):
    # Synthetic texts.
    texts = [f"Kowalczyk {'word ' * (300 + i)}jk@example.com" for i in range(far_texts)]
    assert masked_terms(spark, [*texts, "Kowalczyk jk@example.com"]) == [
        ["Kowalczyk"]
    ] * (far_texts + 1)


@pytest.mark.parametrize(("min_far_texts", "masked"), [(2, []), (1, ["Zyxwv"])])
def test_duplicate_texts_count_once_toward_distant_term_support(
    spark, min_far_texts, masked
):
    # Synthetic text.
    duplicates = [f"Zyxwv {'word ' * 300}jk@example.com"] * 5
    assert masked_terms(spark, duplicates, min_far_texts=min_far_texts) == [masked] * 5


def test_name_inside_email_address_does_not_prevent_masking(spark):
    # Synthetic name and email address.
    texts = ["Kowalczyk kowalczyk@example.com"] + ["word kowalczyk@example.com"] * 9
    assert masked_terms(spark, texts) == [["Kowalczyk"]] + [[]] * 9


def test_masks_names_in_large_near_duplicate_address_lists(spark):
    # Synthetic list in which all names precede all email addresses.
    names = [f"name{i}" for i in range(5000)]
    address_list = " ".join(names + [f"p{i}@example.org" for i in range(5000)])
    assert (
        masked_terms(
            spark, [f"{address_list} {suffix}" for suffix in ("and", "so", "on")]
        )
        == [names] * 3
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    overlapping = "+4111111111111111@example.com x"
    long_text = f"{'word ' * 100_000}1.2.3.4"
    texts = [*EDGE_CASE_TEXTS, overlapping, overlapping, long_text]
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in texts]),
        "spans",
        "content",
        "revealing",
    )
    sanitised_df = sanitise(docs, min_texts=2)
    expected = [text or "" for text in EDGE_CASE_TEXTS] + [
        "[EMAIL] x",
        "[EMAIL] x",
        long_text.replace("1.2.3.4", "[IP]"),
    ]
    assert collect_row_counts(sanitised_df, "sanitised_text", "content") == Counter(
        (text, "mine") for text in expected
    )


@pytest.mark.parametrize("texts", [[], ["one a@b.c x", "two a@b.c x"]])
def test_empty_table_or_entity_in_every_document(spark, texts):
    result = collect_row_counts(
        sanitise(make_docs_df(spark, enumerate(texts))), "sanitised_text"
    )
    assert result == Counter((text.replace("a@b.c", "[EMAIL]"),) for text in texts)
