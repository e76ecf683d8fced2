import re
from collections import Counter, defaultdict
from itertools import groupby
from math import log
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from keepstep.llm import kneser_ney, queries
from keepstep.llm.arrays import pack
from keepstep.llm.kneser_ney import score, train
from keepstep.llm.quality import classify_quality, select_training_texts
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    create_df,
)


def tokenize(text, order):
    runs = groupby(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    words = [
        (word, max(index - 1, 0)) for word, run in runs for index, _ in enumerate(run)
    ]
    return ["begin"] * (order - 1) + words + ["end"]


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney, using the recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            can_fit = all(n[count] for count in (1, 2, 3, 4))
            fitted = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if can_fit
            ]
            self.discounts[length] = [
                0,
                *(fitted if can_fit and min(fitted) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.following.items()
        }

    def grams(self, text):
        tokens = tokenize(text, self.order)
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        lower_order = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.following[()]) + 1)
        )
        if ngram[:-1] not in self.masses:
            return lower_order
        (total, discount_mass), count = self.masses[ngram[:-1]], self.following[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order
        ) / total

    def probability_without(self, ngram):
        """Return the leave-one-out probability of `ngram`, holding the discounts and vocabulary fixed."""
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = Counter(self.following[ngram[:-1]]) - Counter(ngram[-1:])
        lower_order = (
            self.probability
            if counts[ngram[-1]] and len(ngram) > 1
            else self.probability_without
        )(ngram[1:])
        discounts = Counter(
            {word: self.discounts[len(ngram)][min(n, 3)] for word, n in counts.items()}
        )
        return (
            (counts[ngram[-1]] - discounts[ngram[-1]] + discounts.total() * lower_order)
            / counts.total()
            if counts
            else lower_order
        )


@pytest.mark.parametrize(
    ("order", "shards", "n_texts"), [(3, 16, 150), (2, 1, 150), (4, 3, 2)]
)
def test_sharded_scores_match_reference_model(spark, order, shards, n_texts):
    rng = Random(6)
    training_texts = [
        random_text(rng, rng.randrange(1, 200)) for _ in range(n_texts)
    ] + [""]
    reference = ReferenceKneserNey(training_texts, order)
    context = reference.grams(training_texts[0])[-1][:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.following[()], "unseen"]
    ) == pytest.approx(1)

    rows = (
        list(
            enumerate(
                [
                    *training_texts[:5],
                    *(random_text(rng, 80) for _ in range(30)),
                    "kakaka " * 9,
                ]
            )
        )
        + edge_case_rows()
    )
    expected, n_tokens = Counter(), Counter()
    for doc_id, text in rows:
        expected[doc_id] += sum(
            log(reference.probability(ngram)) for ngram in reference.grams(text)
        )
        n_tokens[doc_id] += len(reference.grams(text))
    scores = score(
        documents(spark, rows),
        train(documents(spark, enumerate(training_texts)), order, shards),
    ).collect()
    assert {row.doc_id: row.n_tokens for row in scores} == n_tokens
    # A token's score is the sum of 2 * order weights, each rounded to a multiple of 2 ** -20.
    for row in scores:
        assert row.log_probability == pytest.approx(
            expected[row.doc_id], abs=row.n_tokens * order * 2**-20
        )


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, sample_folder
):
    folder = Path(sample_folder).with_name("sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")
    train_labels_df = labels_df.where("doc_id % 3 > 0")
    test_labels_df = labels_df.where("doc_id % 3 = 0")
    classified_df = classify_quality(
        queries.read_table(spark, folder, "documents"), train_labels_df
    ).join(test_labels_df, "doc_id")
    keep_rates = dict(
        classified_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_explicit_quantiles_apply_per_language(spark):
    rng = Random(7)
    rows = [
        (
            doc_id,
            random_text(rng, 40) + " ?" * (doc_id % 2) * 20,
            ["en", "de"][doc_id % 2],
        )
        for doc_id in range(400)
    ]
    labels_df = create_df(
        spark, "doc_id quality", [(doc_id, 1) for doc_id in range(0, 60, 2)]
    )
    classified_df = classify_quality(
        create_df(spark, "doc_id text lang", rows),
        labels_df,
        quantiles={"en": 0.5, "de": 0.8},
    )
    for lang, quantile in (("en", 0.5), ("de", 0.8)):
        kept_flags = [
            row.kept
            for row in classified_df.where(f"lang = '{lang}'")
            .orderBy("perplexity")
            .collect()
        ]
        assert kept_flags == sorted(kept_flags, reverse=True)
        assert quantile <= sum(kept_flags) / 200 < quantile + 0.03


def test_classifies_every_edge_case_row(spark):
    rows = [
        (doc_id, text, None if index % 3 else "en")
        for index, (doc_id, text) in enumerate(edge_case_rows())
    ]
    labels = [
        (9001, 1),
        (9005, 1),
        (9005, 1),
        (9008, 1),
        (9007, 1),
        (9007, 0),
        (None, 1),
        (9002, None),
        (77, 1),
    ]
    classified = classify_quality(
        create_df(spark, "doc_id text lang", rows),
        create_df(spark, "doc_id quality", labels),
    ).collect()
    assert to_multiset((row.doc_id, row.lang) for row in classified) == to_multiset(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    assert all(row.perplexity >= 1 and row.kept is not None for row in classified)
    assert (
        len(
            {
                row.perplexity
                for row in classified
                if row.doc_id in (9001, 9002, 9003, 9004)
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b", "en"), (2, "c", "en"), (3, None, None)]]
)
def test_keeps_all_documents_without_training_data(spark, rows):
    classified_df = classify_quality(
        create_df(spark, "doc_id text lang", rows),
        create_df(spark, "doc_id quality", []),
    )
    assert [row.kept for row in classified_df.collect()] == [True] * len(rows)


def test_training_texts_match_trusted_documents(spark):
    docs_df = documents(
        spark, [(doc_id, "x" * 99) for doc_id in range(100)] + [(100, "x" * 5000)]
    )
    for trusted_df, expected_count in (
        (docs_df.where("doc_id < 7"), 7),
        (docs_df.where("doc_id > 90"), 10),
        (docs_df, 101),
    ):
        texts = select_training_texts(docs_df, trusted_df).collect()
        assert len(texts) == expected_count
        assert sorted(texts) == sorted(trusted_df.select("doc_id", "text").collect())


def test_model_is_trained_on_all_trusted_documents(spark):
    rng = Random(8)
    rows = [(doc_id, random_text(rng, 30), "en") for doc_id in range(60)]
    labels_df = create_df(
        spark, "doc_id quality", [(doc_id, 1) for doc_id in range(40)]
    )
    reference = ReferenceKneserNey([text for _, text, _ in rows[:40]], 3)
    classified = sorted(
        classify_quality(
            create_df(spark, "doc_id text lang", rows), labels_df
        ).collect()
    )
    for row, (_, text, _) in zip(classified, rows, strict=True):
        expected = (
            -sum(log(reference.probability(ngram)) for ngram in reference.grams(text))
            / row.n_tokens
        )
        assert log(row.perplexity) == pytest.approx(expected, abs=3 * 2**-20)


def test_full_and_leave_one_out_scores_match_reference_with_small_head_and_multiple_waves(
    spark,
):
    rng = Random(9)
    texts = [random_text(rng, 40) for _ in range(25)]
    texts += [texts[0], "", "so so so so"]
    docs_df = documents(spark, enumerate(texts))
    reference = ReferenceKneserNey(texts, 3)
    scores_df = score(docs_df, train(docs_df, 3, shards=5, waves=2), head_size=10)
    for row, text in zip(sorted(scores_df.collect()), texts, strict=True):
        for actual, probability_fn in (
            (row.log_probability, reference.probability),
            (row.left_out_log_probability, reference.probability_without),
        ):
            expected = sum(
                log(probability_fn(ngram)) for ngram in reference.grams(text)
            )
            assert actual == pytest.approx(expected, abs=row.n_tokens * 3 * 2**-20)


@pytest.mark.parametrize("shards", [1, 40])
def test_task_emits_one_row_per_bucket_regardless_of_shard_count(shards):
    ids = np.arange(-250, 250)
    columns = {
        "doc_ids": pack(ids),
        "weights": pack(np.stack([ids * 2**33, -ids])),
        "n_tokens": pack(ids % 7),
    }
    requests = [pa.record_batch({"is_request": [True], **columns})] * shards
    responses = list(kneser_ney._score_tail(4, iter(requests)))
    assert sum(batch.num_rows for batch in responses) == 4
    (totals,) = kneser_ney._aggregate_document_scores(iter(responses))
    expected = [
        (n, n * 2**33 * shards, -n * shards, n % 7 * shards) for n in range(-250, 250)
    ]
    assert [tuple(row.values()) for row in totals.to_pylist()] == expected


def test_sum_by_document_preserves_totals_when_input_exceeds_limit():
    chunks = [
        np.stack([np.arange(start, start + 9) % 50, np.full(9, start)])
        for start in range(200)
    ]
    actual, expected = Counter(), Counter()
    for totals, arrays in (
        (actual, kneser_ney._sum_by_document(iter(chunks), limit=40)),
        (expected, chunks),
    ):
        for sums in arrays:
            assert sums.shape[1] < 40 + 9
            totals.update(dict(sums.T.tolist()))
    assert actual == expected


def test_scoring_avoids_python_broadcasts_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    rng = Random(10)
    docs_df = documents(spark, [(doc_id, random_text(rng, 60)) for doc_id in range(6)])
    model = train(docs_df, 3, shards=2)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("a Python broadcast stays on disk"),
    )
    assert sorted(score(docs_df.coalesce(1), model).collect()) == sorted(
        score(docs_df.repartition(8), model).collect()
    )


def test_each_task_reads_full_head_without_broadcast_or_shuffle(spark, capsys):
    docs_df = spark.range(30, numPartitions=3).selectExpr("id AS doc_id")
    with_head_df = kneser_ney._with_head(
        docs_df, spark.range(40, numPartitions=2).selectExpr("id AS shard")
    )
    with_head_df.explain()
    assert not re.search("Subquery|Broadcast|Exchange", capsys.readouterr().out)
    rows = with_head_df.collect()
    assert [row.doc_id for row in rows if row.head is None] == list(range(30))
    actual = sorted(
        (row.doc_id, entry.shard) for row in rows for entry in row.head or []
    )
    assert actual == [
        (first_doc_id, shard) for first_doc_id in (0, 10, 20) for shard in range(40)
    ]


@pytest.mark.parametrize("size", [1, 2, 7])
def test_reads_head_across_batches_without_dropping_rows(size):
    table = pa.table({"place": range(7), "is_first": [True] * 4 + [False] * 3})
    batches = iter(table.to_batches(size))
    head_batch = kneser_ney._read_head_batches(batches)
    assert head_batch["is_first"].true_count == 4
    assert pa.Table.from_batches([head_batch, *batches]) == table
