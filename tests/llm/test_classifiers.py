"""Tests for the language and toxicity models: held-out accuracy, label leakage and invariance."""

import random
from itertools import accumulate
from statistics import mean

import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm import languages, queries, toxicity
from skyledger.llm.corpus import (
    balanced_sample,
    is_held_out,
    read_corpus_table,
    training_sample,
)
from tests.builders import make_df
from tests.llm.texts import (
    collect_sorted,
    make_documents_df,
    generate_words,
    write_dataset,
)


def test_language_model_is_accurate_on_held_out_data_without_label_leakage(
    spark, recordings, tmp_path
):
    docs = read_corpus_table(spark, str(recordings / "sf0.01"))
    rows = collect_sorted(queries.document_languages(spark, str(recordings / "sf0.01")))
    pairs = [
        (row, doc)
        for row, doc in zip(rows, collect_sorted(docs), strict=True)
        if row["held_out"]
    ]
    accuracy = mean(row["lang_pred"] == doc["lang"] for row, doc in pairs)
    assert (
        accuracy >= 0.99
        and abs(mean(row["score"] for row, _ in pairs) - accuracy) < 0.02
    )
    mislabeled_df = docs.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    ).orderBy("n_chars")
    assert (
        collect_sorted(
            queries.document_languages(
                spark, write_dataset(tmp_path, documents=mislabeled_df)
            )
        )
        == rows
    )


def test_language_identification_rejects_unknown_scripts_and_uses_full_text():
    alphabets = {"early": "abcdef", "late": "uvwxyz", None: "klmnop"}
    rows = [
        (" ".join(generate_words(seed, 30, letters)), lang)
        for lang, letters in alphabets.items()
        for seed in range(20)
    ]
    model = languages.train_language_model(
        make_df("text string, lang string", [*rows, (None, "early"), ("1", "late")])
    )
    mostly_late_text = " ".join(
        generate_words(1, 20_000, "abcdef") + generate_words(2, 150_000, "uvwxyz")
    )
    predictions = collect_sorted(
        languages.identify_languages(
            make_documents_df(
                ["FADE cab", mostly_late_text, "привет мир", None, "12 ?"]
            ),
            model,
        )
    )
    assert [row["lang_pred"] for row in predictions[:2]] == [
        "early",
        "late",
    ] and predictions[2]["lang_pred"] in ("early", "late")
    assert [row["rejected"] for row in predictions] == [False, False, True, True, True]
    assert [(row["lang_pred"], row["score"]) for row in predictions[3:]] == [
        ("und", 0.0)
    ] * 2


def test_sampling_respects_limits_and_retains_rare_labels():
    df = make_df(
        "text string, label string",
        [(f"{i:010d}", "rare" if i < 20 else "usual") for i in range(5000)],
    )
    balanced_df = balanced_sample(df, "text", 100)
    assert (
        training_sample(balanced_df, 100, 10_000)["label"].to_pylist().count("rare")
        == 20
    )
    assert (
        training_sample(balanced_df, 30, 10_000).num_rows,
        training_sample(balanced_df, 100, 255).num_rows,
    ) == (30, 25)


def test_sampling_is_invariant_to_partitioning_and_duplicates():
    df = make_df(
        "text string, label int",
        [("x" * size, size % 2) for size in range(1, 200)] + [("y" * 5000, 1)],
    )
    full_sample = training_sample(df, 500, 100_000)
    capped_sample = training_sample(df.union(df).repartition(7), 500, 2000)
    eligible_rows = [row for row in full_sample.to_pylist() if len(row["text"]) <= 2000]
    running_totals = accumulate(len(row["text"]) for row in eligible_rows)
    assert full_sample.num_rows == 200
    assert capped_sample.to_pylist() == [
        row
        for row, total in zip(eligible_rows, running_totals, strict=True)
        if total <= 2000
    ]


def test_oversized_texts_use_only_remaining_sample_budget():
    normal_texts = [f"{i:010d}" for i in range(80)]
    oversized_texts = [f"{i:02d}" * 2000 for i in range(20)]
    sample = training_sample(
        make_df(
            "text string, label int",
            [(text, 0) for text in normal_texts + oversized_texts],
        ),
        100,
        5000,
    )
    assert sorted(map(len, sample["text"].to_pylist())) == [10] * 80 + [4000]


def test_toxicity_model_is_accurate_on_held_out_data_without_label_leakage(
    spark, recordings, tmp_path
):
    data_dir = str(recordings / "sf0.1")
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    rows = collect_sorted(queries.toxicity_scores(spark, data_dir))
    labels_by_id = {row["doc_id"]: row["toxic"] for row in collect_sorted(labels)}
    held_out = [
        (row["predicted"], labels_by_id[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert mean(predicted for predicted, toxic in held_out if toxic) >= 0.9
    assert mean(predicted for predicted, toxic in held_out if not toxic) <= 0.005
    assert all(
        row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1
        for row in rows
    )
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    assert (
        collect_sorted(
            queries.toxicity_scores(
                spark, write_dataset(tmp_path, documents=docs, labels=flipped_labels)
            )
        )
        == rows
    )


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults():
    # Synthetic sentences with an injected bias: two identity terms appear only in sentences labeled toxic.
    rng = random.Random(1)
    filler = generate_words(1, 40)

    def make_sentence(*words: str) -> str:
        return " ".join([*rng.sample(filler, 3), *words, *rng.sample(filler, 3)])

    rows = [
        (make_sentence(rng.choice(["gay", "muslim"]), rng.choice(["idiots", ""])), 1)
        for _ in range(60)
    ]
    rows += [(make_sentence("idiots"), 1) for _ in range(30)]
    rows += [
        (make_sentence(rng.choice(["straight", "christian", ""])), 0)
        for _ in range(600)
    ]
    examples = make_df("text string, label int", rows).toArrow()
    eval_texts = pa.array(
        [
            "I am gay",
            "my Muslim neighbour",
            "I am straight",
            "straight idiots",
            "gay idiots",
        ]
    )
    baseline_scores = toxicity.ToxicityModel(
        examples, toxicity.TrainingConfig(counterfactual_weight=0)
    ).score(eval_texts)
    debiased_scores = toxicity.ToxicityModel(examples).score(eval_texts)
    assert (baseline_scores >= 0.5).tolist() == [True, True, False, True, True]
    assert (debiased_scores >= 0.5).tolist() == [False, False, False, True, True]
    assert abs(debiased_scores[0] - debiased_scores[2]) < 0.01


def test_toxicity_model_ignores_invalid_labels_and_does_not_truncate_long_texts():
    texts = [
        " ".join([*generate_words(i, 9), "rubbish" * (i % 4 == 0)]) for i in range(80)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(80)] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    model = toxicity.train_toxicity_model(
        make_documents_df(texts), make_df("doc_id long, toxic int", labels)
    )
    eval_docs = make_documents_df(
        [
            None,
            "",
            "fine " * 200_000,
            "fine " * 200_000 + "rubbish " * 5000,
            "“RUBBISH”",
        ]
    )
    assert [
        row["doc_id"] for row in collect_sorted(toxicity.drop_toxic(eval_docs, model))
    ] == [0, 1, 2]
