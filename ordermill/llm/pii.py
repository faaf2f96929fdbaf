"""Mask PII and the terms that disclose it (Sanchez and Batet, "C-sanitized", 2016).

Regular expressions detect the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers.
Masking those is not enough if another term, such as a surname, rarely occurs without one of them. Over all documents,

    disclosure(entity, term) = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

is the fraction of the entity's information that the term reveals. A term at or above the threshold is generalised to
its stem (its first few letters) if the stem's own disclosure is below the threshold, and is redacted otherwise.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import count_values
from ordermill.llm.frames import (
    PassthroughColumns,
    Columns,
    digest,
    iter_text_slices,
    add_computed_columns,
)
from ordermill.llm.texts import ALPHANUMERIC, Texts
from ordermill.operators.joins import prefilter_for_join
from ordermill.operators.skew import salted_lookup
from ordermill.storage import Scratch, materialize

Span = tuple[str, int, int]

ENTITY_KINDS = ("email", "ip", "card", "phone")
PII_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
VOCABULARY_SCHEMA = "terms array<string>, nearby map<string, array<string>>"

# E-mail addresses are matched outwards from the "@", and IP addresses only from the start of a number, to avoid
# rescanning long runs of letters or digits.
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]*")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

STEM_LENGTH = 3
COUNTING_SLICE_BYTES = 4 << 20


def sanitise(
    docs: DataFrame,
    threshold: float = 0.9,
    context: int = 10,
    min_texts: int = 1,
    min_far_texts: int = 2,
) -> DataFrame:
    """Add ``spans`` (all masked spans) and ``sanitised_text``, replacing any columns with those names.

    A span has a ``kind`` (one of ``ENTITY_KINDS`` or ``term``) and code-point offsets, end exclusive. Spans are
    sorted by start and then kind, and spans of different entity kinds may overlap. A term co-occurs with an entity
    if a document contains both, at any distance, and a revealing term is masked throughout every such document.

    Most people are mentioned only once, so by default one text is enough support for a term that ever occurs within
    ``context`` words of the entity; raise ``min_texts`` to require more. Any other term must also co-occur with the
    entity in ``min_far_texts`` distinct texts, which avoids masking rare words that co-occur by chance. Documents
    without entities are never changed.

    A null text is treated as empty, and texts are never truncated. Duplicate rows all count towards the probabilities
    and get the same result. The threshold is inclusive. Ids are not read, so they may be null. An entity that occurs
    in every document has no information to reveal. Empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, "text")
    scanned_df = add_computed_columns(
        passthrough.docs, _scan, f"spans {PII_SPANS_TYPE}"
    )
    pii_df = materialize(
        scanned_df.filter(F.size("spans") > 0).withColumn("content", digest("text"))
    )
    terms_df = _find_revealing_terms(
        passthrough.docs.select("text"),
        pii_df,
        threshold,
        context,
        min_texts,
        min_far_texts,
    )
    masked_df = add_computed_columns(
        salted_lookup(pii_df, terms_df, "content"),
        _mask,
        f"spans {PII_SPANS_TYPE}, sanitised_text string",
    )
    clean_df = scanned_df.filter(F.size("spans") == 0).withColumn(
        "sanitised_text", F.coalesce("text", F.lit(""))
    )
    return passthrough.restore(
        clean_df.unionByName(masked_df.select(*clean_df.columns)),
        "spans",
        "sanitised_text",
    )


def find_entities(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind. Substrings of invalid matches are not retried."""
    spans = [("email", *span) for span in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    search_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        local_part_length = EMAIL_LOCAL_PART_PATTERN.match(
            text[search_start : domain.start()][::-1]
        ).end()
        if local_part_length:
            yield domain.start() - local_part_length, domain.end()
        search_start = domain.end() if local_part_length else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def _scan(batch: pa.RecordBatch) -> Columns:
    candidate_mask = pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()
    return [
        [
            find_entities(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(batch["text"], candidate_mask)
        ]
    ]


def _find_revealing_terms(
    texts: DataFrame,
    pii_df: DataFrame,
    threshold: float,
    context: int,
    min_texts: int,
    min_far_texts: int,
) -> DataFrame:
    """Return the terms and stems that reach the disclosure threshold, for each ``content`` that has any."""
    with Scratch(texts.sparkSession) as scratch:
        cooccurrences = scratch.store(
            _build_cooccurrences(pii_df, context, min_texts, min_far_texts, scratch)
        )
        pair_counts = cooccurrences.groupBy("cohort", "with_entity", "term").agg(
            F.sum("count").alias("with_both"),
            F.count("*").alias("texts"),
            F.bool_or("is_near").alias("is_near"),
        )
        min_support = F.when(F.col("is_near"), min_texts).otherwise(
            max(min_texts, min_far_texts)
        )
        pair_counts = scratch.store(pair_counts.filter(F.col("texts") >= min_support))

        candidate_terms = scratch.store(pair_counts.select("term").distinct())
        partial_counts = prefilter_for_join(
            texts.mapInArrow(_count_terms, "term string, docs bigint"),
            candidate_terms,
            "term",
        )
        doc_frequencies = scratch.store(
            partial_counts.groupBy("term").agg(F.sum("docs").alias("with_term"))
        )
        information_content = F.log(F.lit(texts.count()) / F.col("with_entity"))
        disclosure = 1 + F.try_divide(
            F.log(F.col("with_both") / F.col("with_term")), information_content
        )
        revealing_pairs = (
            salted_lookup(pair_counts, doc_frequencies, "term")
            .filter(disclosure >= threshold)
            .select("cohort", "term")
        )
        matched_df = salted_lookup(
            cooccurrences, revealing_pairs, ["cohort", "term"], "left_semi"
        )
        return materialize(
            matched_df.groupBy("content").agg(F.collect_set("term").alias("revealing"))
        )


def _build_cooccurrences(
    pii_df: DataFrame,
    context: int,
    min_texts: int,
    min_far_texts: int,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per distinct text, ``cohort`` and ``term``, with the ``count`` of documents that have that text.

    Entities that occur in exactly the same texts have identical co-occurrence counts. They are scored once, as a
    cohort, so that multiple versions of a long address list do not produce a cross product of addresses and names.
    """
    distinct_df = pii_df.groupBy("content").agg(
        F.count("*").alias("count"),
        F.first("text").alias("text"),
        F.first("spans").alias("spans"),
    )
    vocabulary_df = scratch.store(
        add_computed_columns(
            distinct_df, partial(_extract_vocabulary, context), VOCABULARY_SCHEMA
        ).drop("text", "spans")
    )
    exploded_df = vocabulary_df.select(
        "content", "count", F.explode("nearby").alias("value", "near")
    )
    mentions = exploded_df.withColumn("entity", digest("value")).drop("value")

    cohort = digest(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "content")) for seed in range(2))
    )
    entities = mentions.groupBy("entity").agg(
        cohort.alias("cohort"),
        F.sum("count").alias("with_entity"),
        F.count("*").alias("texts"),
    )
    supported_mentions = salted_lookup(
        mentions, entities.filter(F.col("texts") >= min_texts), "entity", "inner"
    )
    near_terms = F.array_distinct(F.flatten(F.collect_list("near")))
    cohorts = supported_mentions.groupBy(
        "content", "cohort", "with_entity", "texts"
    ).agg(near_terms.alias("near"))

    # If a cohort has only one text, its far terms cannot be near elsewhere, so they matter only if min_far_texts <= 1.
    include_far_terms = F.col("texts") >= min(min_far_texts, 2)
    ordered_terms = F.when(
        include_far_terms, F.concat("near", F.array_except("terms", "near"))
    ).otherwise(F.col("near"))
    joined_df = cohorts.join(vocabulary_df, "content").withColumn(
        "n_near", F.size("near")
    )
    cooccurrences = joined_df.select(
        "*", F.posexplode(ordered_terms).alias("at", "term")
    )
    return cooccurrences.select(
        "content",
        "count",
        "cohort",
        "with_entity",
        "term",
        F.expr("at < n_near AS is_near"),
    )


def _stem(term: str) -> str:
    return f"{term[:STEM_LENGTH]}*"


def _extract_terms(text: str, entities: Sequence[Span]) -> list[re.Match]:
    """Tokenise the text outside the entity spans, lowercasing ASCII letters only."""
    return list(
        TERM_PATTERN.finditer(_blank_entities(text, entities).encode().lower().decode())
    )


def _blank_entities(text: str, entities: Sequence[Span]) -> str:
    return _replace(text, [(start, end, None) for _, start, end in entities])


def _replace(text: str, replacements: Sequence[tuple[int, int, str | None]]) -> str:
    """Replace spans, which must be sorted by start. None fills a span with spaces; earlier spans take precedence."""
    parts, offset = [], 0
    for start, end, replacement in replacements:
        if end > offset:
            parts += [
                text[offset:start],
                replacement or " " * (end - max(start, offset)),
            ]
            offset = end
    return "".join([*parts, text[offset:]])


def _iter_text_entities(batch: pa.RecordBatch) -> Iterator[tuple[str, list[Span]]]:
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        yield text, [(span["kind"], span["start"], span["end"]) for span in spans]


def _extract_vocabulary(context: int, batch: pa.RecordBatch) -> Columns:
    """Return each document's terms and stems, and a map from each normalised entity to those near its mentions."""

    def add_stems(terms: set[str]) -> list[str]:
        return sorted(terms | set(map(_stem, terms)))

    vocabularies, entity_contexts = [], []
    for text, entities in _iter_text_entities(batch):
        terms, nearby_terms = _extract_terms(text, entities), defaultdict(set)
        for kind, start, end in entities:
            value = (
                text[start:end].lower()
                if kind in ("email", "ip")
                else re.sub("[^0-9]", "", text[start:end])
            )
            index = bisect_left(terms, start, key=re.Match.start)
            nearby_terms[f"{kind}:{value}"].update(
                term[0] for term in terms[max(index - context, 0) : index + context]
            )
        vocabularies.append(add_stems({term[0] for term in terms}))
        entity_contexts.append(
            [
                (value, add_stems(context_terms))
                for value, context_terms in nearby_terms.items()
            ]
        )
    return vocabularies, entity_contexts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term and stem per corpus slice, excluding entity spans."""
    for batch in iter_text_slices(batches, COUNTING_SLICE_BYTES):
        (entities,) = _scan(batch)
        blanked_texts = [
            _blank_entities(text or "", spans)
            for text, spans in zip(batch["text"].to_pylist(), entities)
        ]
        words = (
            Texts.of(pa.array(blanked_texts, batch["text"].type))
            .lowered()
            .words(ALPHANUMERIC)
        )
        terms = words.to_arrow().cast(pa.string()).dictionary_encode()
        prefixes = pc.utf8_slice_codeunits(terms.dictionary, 0, STEM_LENGTH)
        stems = pc.binary_join_element_wise(prefixes, "*", "").dictionary_encode()
        doc_term_keys, _ = count_values(words.owners() << 32 | terms.indices.to_numpy())
        doc_stem_keys, _ = count_values(
            doc_term_keys >> 32 << 32
            | stems.indices.to_numpy()[doc_term_keys & 0xFFFFFFFF]
        )
        for vocabulary, packed_keys in (
            (terms.dictionary, doc_term_keys),
            (stems.dictionary, doc_stem_keys),
        ):
            yield pa.record_batch(
                [vocabulary, np.bincount(packed_keys & 0xFFFFFFFF)], ["term", "docs"]
            )


def _mask(batch: pa.RecordBatch) -> Columns:
    all_spans, masked_texts = [], []
    for (text, spans), term_list in zip(
        _iter_text_entities(batch), batch["revealing"].to_pylist()
    ):
        revealing_terms = set(term_list or ())
        masks = {span: f"[{span[0].upper()}]" for span in spans}
        for term in _extract_terms(text, spans) if revealing_terms else ():
            if term[0] in revealing_terms:
                stem_is_safe = (
                    len(term[0]) > STEM_LENGTH and _stem(term[0]) not in revealing_terms
                )
                masks[("term", *term.span())] = (
                    _stem(text[term.start() : term.end()]) if stem_is_safe else "[TERM]"
                )
        all_spans.append(sorted(masks, key=lambda span: span[1]))
        masked_texts.append(
            _replace(text, [(*span[1:], masks[span]) for span in all_spans[-1]])
        )
    return all_spans, masked_texts
