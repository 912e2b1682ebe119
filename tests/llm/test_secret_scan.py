"""Tests for pattern- and entropy-based secret detection. All credentials are fictitious."""

import random

import pytest
from pyspark.sql.functions import col

from solerow.llm.secret_scan import CHARACTER_CLASSES, find_secrets, max_window_entropy
from tests.comparison import assert_same_rows
from tests.llm import models
from tests.llm.corpora import generate_text, with_conflicting_columns

RANDOM_BASE64 = "q8Zr3LmX0vTn5KpYc7WdHs2J"
RANDOM_HEX = "9f3a7c1e5b8d2046fa93"


def test_known_patterns_match_reference(corpus):
    rng = random.Random(1)
    fragments = [
        *"  ==:\"'\n😀é",
        "ToKeN",
        "api_key",
        "ſecret",
        "passwd=",
        "AKIA",
        "ZZ99ZZ",
        "0a" * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_500)]
    texts += [None, "", generate_text(1, 30_000) + " é token=12345678" * 700]
    rows = [*enumerate(texts), (None, "0a" * 16), (0, "0a" * 16), (0, "0a" * 16)]
    result_df = find_secrets(with_conflicting_columns(corpus(rows)), classes=())
    assert_same_rows(
        result_df, [(doc_id, models.secret_spans(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_entropy_matches_reference(corpus, characters):
    rng, width = random.Random(1), characters.window
    alphabets = [characters.alphabet[-rng.randint(1, 66) :] for _ in range(60)] + ["A"]
    texts = [
        "".join(rng.choices(alphabet, k=width + rng.randrange(40)))
        for alphabet in alphabets
    ]
    entropy_df = corpus(texts).select(
        "text", max_window_entropy(col("text"), characters)
    )
    for text, entropy in entropy_df.collect():
        assert entropy == pytest.approx(
            models.reference_peak_entropy(text, width), abs=1e-6
        )


def test_reports_high_entropy_spans_unless_allowlisted_or_nested(corpus):
    cases = {
        f"é {RANDOM_BASE64}.": [("entropy_base64", 2, 26)],
        f"{'0' * 99}{RANDOM_BASE64}{'Z' * 99}": [
            ("hex", 0, 99),
            ("entropy_base64", 0, 222),
        ],
        f"id {RANDOM_HEX}": [("entropy_hex", 3, 23)],
        "KQ3V7ZP2MXD5RW6TJB4N": [("entropy_base32", 0, 20)],
        f"token={RANDOM_BASE64}": [("assign", 0, 30)],
        "password=example-value": [("assign", 0, 22)],
        f"{RANDOM_BASE64}EXAMPLE": [],
        "3f9c2a71-8b4e-4d06-a5c3-7e1f0b9d6248": [],
        "src/quickBrownFoxJumpsOverLazyDog_v2": [],
        "31415926535897932384626": [],
        "Ab1" * 20: [],
        "ab_" * 30_000: [],
        "Z" * 50_000 + RANDOM_BASE64: [("entropy_base64", 0, 50_024)],
    }
    assert_same_rows(find_secrets(corpus(list(cases))), enumerate(cases.values()))
    assert (
        find_secrets(corpus([RANDOM_BASE64]), allow_list=["^q8Zr"]).first().spans == []
    )


def test_plan_has_no_python_udf_or_shuffle(corpus):
    plan = (
        find_secrets(corpus(["a"]).coalesce(1))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert find_secrets(corpus([])).collect() == []
