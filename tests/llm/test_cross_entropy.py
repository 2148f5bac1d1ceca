"""Test cross-entropy difference scoring against a token-by-token reference implementation."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sample_data_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

PRIOR = 5.0


def reference_cross_entropy(
    texts: list[str | None], target_ids: set[int]
) -> list[tuple]:
    doc_words = [
        re.findall(rb'[^\s.,;:!?"()]+', (text or "").encode().lower()) for text in texts
    ]
    target_counts = Counter(word for doc_id in target_ids for word in doc_words[doc_id])
    vocab_size = sum(count >= 2 for count in target_counts.values()) + 2
    doc_bigrams = [
        list(
            pairwise(
                [
                    "|",
                    *(word if target_counts[word] >= 2 else "?" for word in words),
                    "|",
                ]
            )
        )
        for words in doc_words
    ]

    def compute_entropies(train_ids) -> list[float]:
        bigram_counts = Counter(
            bigram for doc_id in train_ids for bigram in doc_bigrams[doc_id]
        )
        unigram_counts = Counter(word for _, word in bigram_counts.elements())
        num_tokens = unigram_counts.total()
        scale = (
            sum(len(doc_bigrams[doc_id]) for doc_id in target_ids) / num_tokens
            if target_ids
            else 1
        )

        def estimate_probability(prev_word, word, leave_one_out: bool) -> float:
            unigram_prob = (scale * (unigram_counts[word] - leave_one_out) + 1) / (
                scale * (num_tokens - leave_one_out) + vocab_size
            )
            return (
                scale * (bigram_counts[prev_word, word] - leave_one_out)
                + PRIOR * unigram_prob
            ) / (scale * (unigram_counts[prev_word] - leave_one_out) + PRIOR)

        return [
            -np.mean(
                [
                    math.log2(estimate_probability(*bigram, doc_id in train_ids))
                    for bigram in bigrams
                ]
            )
            for doc_id, bigrams in enumerate(doc_bigrams)
        ]

    entropy_pairs = zip(
        compute_entropies(target_ids), compute_entropies(range(len(texts)))
    )
    return [
        (
            doc_id,
            doc_id in target_ids,
            len(doc_bigrams[doc_id]),
            target_entropy,
            corpus_entropy,
            target_entropy - corpus_entropy,
        )
        for doc_id, (target_entropy, corpus_entropy) in enumerate(entropy_pairs)
    ]


@pytest.mark.parametrize(
    ("target", "shipped"), [(range(3, 30), 10**6), (range(3, 30), 9), ([], 0)]
)
def test_scores_match_reference_for_any_shipped_features_limit(spark, target, shipped):
    rng = random.Random(0)
    synthetic_texts = [
        " ".join(f"W{int(rng.paretovariate(0.6))}," for _ in range(80))
        for _ in range(50)
    ]
    texts = [*EDGE_CASE_TEXTS, *synthetic_texts]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "in_target rare ids score"
    )
    target_df = make_df(
        spark, [(doc_id,) for doc_id in [*target, *target, None, 999]], "doc_id BIGINT"
    )
    scores_df = cross_entropy_difference(
        docs_df, target_df, prior=PRIOR, shipped_features=shipped
    )
    assert np.allclose(
        collect_sorted_rows(scores_df),
        reference_cross_entropy(texts, set(target)),
        rtol=0,
        atol=1e-4,
    )


def test_merges_rows_with_same_doc_id_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    assert collect_sorted_rows(
        cross_entropy_difference(docs_df, docs_df).select("doc_id", "n_tokens", "score")
    ) == [(1, 6, 0)]
    assert cross_entropy_difference(docs_df.limit(0), docs_df).isEmpty()


def test_low_quality_documents_score_worse_outside_target_set(spark):
    scores = {
        row[0]: row[-1]
        for row in collect_sorted_rows(queries.quality_scores(spark, sample_data_dir()))
        if not row[1]
    }
    high_quality_scores, low_quality_scores = (
        np.array(
            [
                scores[row["doc_id"]]
                for row in read_sample_rows("labels")
                if row["doc_id"] in scores and row["quality"] == quality
            ]
        )
        for quality in (1, 0)
    )
    assert (high_quality_scores[:, None] < low_quality_scores).mean() >= 0.85
