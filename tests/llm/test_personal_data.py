"""Tests for pattern- and context-based PII detection. All addresses and numbers are fictitious."""

from hypothesis import given, settings
from hypothesis import strategies as st

from solerow.llm.identifiers import find_known_spans, find_mentions, find_seed_spans
from solerow.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.comparison import assert_same_rows
from tests.llm import models
from tests.llm.corpora import (
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"@@...  +-(\né😀a0",
    "255",
    "256",
    "1.2.3",
    "x@y.z",
    "+1 (555) 010",
    CARD_NUMBER,
    "000000000000",
]


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seed_spans_match_reference(text):
    assert find_seed_spans(text) == models.personal_spans(text)


def test_splits_adjacent_phone_and_card_numbers():
    text = f"+1 (555) 010-0199 {CARD_NUMBER.replace(' ', '')}, 12 4111111111111112"
    assert find_seed_spans(text) == []
    assert find_known_spans(text) == [
        ("adjoining_phone", 0, 17),
        ("adjoining_card", 18, 34),
    ]


def test_long_runs_are_scanned_in_linear_time():
    text = f"{'a' * 300_000} {'a.' * 100_000} {'7' * 300_000} {'1' * 5_000}.1.1.1 me@a.example"
    assert [(mention.kind, mention.value) for mention in find_mentions(text)] == [
        ("email", "me@a.example")
    ]


def test_bootstrap_expands_seeds_only_through_high_confidence_patterns(
    corpus, monkeypatch
):
    texts = [f"Reach me: user{i}@mail.example today" for i in range(30)]
    texts += [f"reach me, handle{i}x. My badge handle{i}x" for i in range(8)]
    texts += ["my badge ZX-99-1234", "Lost: ZX-99-1234."]
    texts += [f"the cat saw the dog at the 10.0.0.{i} and the bird" for i in range(9)]
    texts += ["the order-55555", *["write to a@b.example", "write to lone-77777"] * 9]

    def find_identifiers(config):
        rows = find_personal_data(corpus(texts), config).collect()
        spans = [
            (doc_id, span)
            for doc_id, spans in rows
            for span in spans
            if span.kind == "identifier"
        ]
        return sorted(texts[doc_id][span.start : span.end] for doc_id, span in spans)

    handles = sorted([f"handle{i}x" for i in range(8)] * 2)
    assert find_identifiers(BootstrapConfig(min_confidence=0.5, max_steps=1)) == handles
    monkeypatch.setattr("solerow.llm.joins.SCREEN_WORDS", 1)
    assert (
        find_identifiers(BootstrapConfig(min_confidence=0.5))
        == ["ZX-99-1234"] * 2 + handles
    )
    redacted_df = redact_personal_data(
        corpus(texts), BootstrapConfig(min_confidence=0.5)
    )
    assert redacted_df.filter("doc_id = 39").first().text == "Lost: <IDENTIFIER>."


def test_edge_case_corpus_matches_reference(corpus, split_keys):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.example"),
        (3, "1.2.3.4"),
        (3, "1.2.3.4"),
        (3, CARD_NUMBER),
    ]
    rows += [
        (4, generate_text(1, 30_000) + " +1 (555) 010-0199"),
        (5, "+1.22.33.44 55"),
    ]
    result_df = find_personal_data(with_conflicting_columns(corpus(rows)))
    assert_same_rows(
        result_df, [(doc_id, models.personal_spans(text)) for doc_id, text in rows]
    )


def test_redaction_replaces_each_span_and_preserves_all_rows(corpus):
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "version 2.0", "version 2.0"),
        (None, "😀 a@b.example, é 1.2.3.4!", "😀 <EMAIL>, é <IP>!"),
        (4, "+1.22.33.44 55", "<PHONE>"),
        (4, "+1.22.33.44 55", "<PHONE>"),
        (4, f"{CARD_NUMBER} 17.65.244.2", "<CARD> <IP>"),
    ]
    redacted_df = redact_personal_data(
        with_conflicting_columns(corpus([case[:2] for case in cases]))
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, expected in cases],
    )
    assert conflicting_columns_preserved(redacted_df)


def test_empty_corpus(corpus):
    assert find_personal_data(corpus([])).collect() == []
