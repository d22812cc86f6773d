"""End-to-end pipeline test on a corpus with one injected case per stage."""

from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm.queries import ENCODING_TOKENIZER
from skyledger.llm.vocabulary import tokenizer_path
from tests.builders import make_df
from tests.llm.texts import (
    collect_sorted,
    make_documents_df,
    generate_words,
    write_dataset,
)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [" ".join(generate_words(seed, 60)) for seed in range(40)]
    benchmark_text = " ".join(generate_words(99, 20))
    toxic_texts = [
        " ".join(generate_words(seed, 60)) + " rubbish" * 3 for seed in range(40, 55)
    ]
    # The password is synthetic.
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[3].upper(),
        f"as they say, {benchmark_text}",
        "log in with password=made-up-value please",
    ]
    data_dir = write_dataset(
        tmp_path,
        documents=make_documents_df(texts),
        labels=make_df(
            "doc_id long, toxic int", [(i, int(i >= 40)) for i in range(52)]
        ),
        benchmark=make_df("item_id long, text string", [(0, benchmark_text)]),
    )
    rows = collect_sorted(corpus_pipeline.run(spark, data_dir))
    tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    assert [row["text"] for row in rows] == [
        *clean_texts,
        "log in with password=[SECRET] please",
    ]
    assert all(
        row["token_ids"] == tokenizer.encode(row["text"], add_special_tokens=False).ids
        for row in rows
    )
