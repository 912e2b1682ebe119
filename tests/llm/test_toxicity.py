"""Tests for the multiple-instance toxicity model. Toxic terms are synthetic nonsense words."""

import numpy as np
import pytest

from solerow.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import values
from tests.llm.corpora import (
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
MODEL = ToxicityModel({"grumblex ": 14.0}, bias=-12.0)


def generate_sentences(seed: int, count: int) -> str:
    return "".join(f"{generate_text((seed, i), 8)}. " for i in range(count))


def test_learns_to_locate_toxic_sentences_from_document_labels(corpus, table):
    toxic_ids = range(0, 200, 4)
    insults = {
        n: f"{generate_text(n, 3)} grumblex{'aeiou'[n % 5]} {generate_text(-n, 2)}! "
        for n in toxic_ids
    }
    texts = [
        generate_sentences(n, n % 7) + insults.get(n, "") + generate_sentences(-n, 3)
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (500, 1),
    ]
    edge_case_rows = [(0, texts[0]), (None, "x"), (500, None)]
    docs = with_conflicting_columns(corpus([*enumerate(texts), *edge_case_rows]))
    model = train_toxicity(docs, table(labels, LABEL_SCHEMA))

    prefix = "É 😀. " + generate_sentences(1_000, 5)
    unseen_insult = "Fi (GRUMBLEXUM), go?\n"
    test_docs = corpus(
        [
            prefix + unseen_insult + generate_sentences(1_001, 5),
            generate_sentences(1_002, 3_000),
        ]
    )
    toxic, clean = score_toxicity(test_docs, model).orderBy("doc_id").collect()
    assert [span[:2] for span in toxic.offending] == [
        (len(prefix), len(prefix + unseen_insult))
    ]
    assert toxic.score > 0.9 and clean.score < 0.3 and clean.offending == []


def test_short_stem_generalizes_to_unseen_suffixes(corpus, table):
    insults = {n: f" zox{chr(ord('a') + n // 4)}" for n in range(0, 100, 4)}
    texts = [generate_sentences(n, 3) + insults.get(n, "") for n in range(100)]
    labels_df = table([(n, int(n in insults)) for n in range(100)], LABEL_SCHEMA)
    model = train_toxicity(corpus(texts), labels_df)
    assert values(
        drop_toxic(corpus(["You zoxzi!", generate_sentences(-1, 9)]), model), "doc_id"
    ) == [1]


def test_sentence_scores_combine_by_noisy_or(corpus):
    scored_df = score_toxicity(
        corpus(["grumblex", "Grumblex! Fine. ... grumblex"]), MODEL
    )
    toxic_score = 1 / (1 + np.exp(-2.0))
    clean_score = 1 / (1 + np.exp(12.0))
    assert values(scored_df, "score") == pytest.approx(
        [toxic_score, 1 - (1 - toxic_score) ** 2 * (1 - clean_score)], 1e-12
    )


def test_edge_case_rows_are_scored_independently(corpus):
    rows = [(1, None), (2, ""), (3, " ?! "), (None, "fine"), (4, "fine"), (4, "fine")]
    docs = with_conflicting_columns(
        corpus([*rows, (4, generate_text(1, 50_000) + " grumblex")])
    )
    assert values(score_toxicity(docs, MODEL).filter("score = 0"), "doc_id") == [
        1,
        2,
        3,
    ]
    assert values(drop_toxic(docs, MODEL), "doc_id") == [1, 2, 3, 4, 4, None]
    assert conflicting_columns_preserved(drop_toxic(docs, MODEL))


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(corpus, table, labels):
    docs = corpus([generate_sentences(1, 20_000)])
    model = train_toxicity(docs, table(labels, LABEL_SCHEMA))
    assert drop_toxic(docs, model).count() == 1
    assert score_toxicity(corpus([]), model).collect() == []
