"""Tests for BPE encoding, decoding and token counting against the `tokenizers` library."""

import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import bpe, queries
from skyledger.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from skyledger.llm.token_counts import CountingTransducer
from skyledger.llm.vocabulary import Vocabulary, tokenizer_path
from tests.builders import make_df, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_words,
    read_document_texts,
    write_dataset,
)

FRAGMENTS = [
    *(
        "'s",
        "'t",
        "'re",
        "'ll",
        "'",
        "s",
        "re",
        "ing",
        "the",
        "a",
        "aa",
        "1",
        "23",
        "²",
        "!",
        "-",
        "=",
        "😀",
        "中文",
    ),
    *(" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "\x00", "\ufeff"),
    *("É", "İ", "Σ", "ẞ", "é", "가", "\u11a8", "\u0338", "Å"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module")
def texts(recordings) -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    unicode_chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    unicode_texts = [
        "".join(unicode_chars[i : i + 64]) for i in range(0, len(unicode_chars), 64)
    ]
    long_runs = [
        "a" * 5001,
        "ab" * 3000,
        "=" * 9000,
        " " * 700,
        "\n" * 999,
        "".join(generate_words(1, 5000)),
        " a" * 512,
        " a" * 513,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *unicode_texts,
        *long_runs,
        " ".join(generate_words(2, 200_000)),
        *read_document_texts(recordings / "sf0.001"),
    ]


def run_reference_tokenizer(
    name: str, texts: list[str | None]
) -> tuple[list[list[int]], list[str]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return ids, tokenizer.decode_batch(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [ENCODING_TOKENIZER, COUNTING_TOKENIZER])
def test_token_ids_and_decoded_texts_match_reference_tokenizer(name, texts):
    rows = collect_sorted(
        bpe.decode(
            bpe.encode(make_documents_df(texts), tokenizer_path(name)),
            tokenizer_path(name),
        )
    )
    assert (
        [row["token_ids"] for row in rows],
        [row["decoded"] for row in rows],
    ) == run_reference_tokenizer(name, texts)


def test_token_digests_match_reference_tokenizer(spark, texts, tmp_path):
    rows = collect_sorted(
        queries.token_digests(
            spark, write_dataset(tmp_path, documents=make_documents_df(texts))
        )
    )
    for row, ids, decoded in zip(
        rows, *run_reference_tokenizer(ENCODING_TOKENIZER, texts), strict=True
    ):
        digests = (
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids),
            *digests,
        )


def test_token_counts_match_reference_tokenizer(spark, texts, tmp_path):
    rows = collect_sorted(
        queries.token_counts(
            spark, write_dataset(tmp_path, documents=make_documents_df(texts))
        )
    )
    for row, text, ids in zip(
        rows, texts, run_reference_tokenizer(COUNTING_TOKENIZER, texts)[0], strict=True
    ):
        assert list(row.values())[1:] == [
            len((text or "").encode()),
            len(ids),
            len(ids) > 512,
        ]


def test_transducer_state_eviction_does_not_change_counts():
    transducer = CountingTransducer(
        Vocabulary(tokenizer_path(COUNTING_TOKENIZER)), max_states=10
    )
    samples = [" ".join(generate_words(seed, 300)) for seed in range(4)]
    counts = [transducer.count(pa.array([text]))[0] for text in samples]
    assert counts == [
        len(ids) for ids in run_reference_tokenizer(COUNTING_TOKENIZER, samples)[0]
    ]


def test_trie_stores_shared_prefixes_once():
    trie = bpe.build_trie(
        pa.array([b"car", b"card", b"care", b"cat", b"do"]), marks_word_ends=False
    )
    assert bytes(trie.symbols.tolist()) == b"cardetdo"
    assert trie.parent_depths.tolist() == [0, 1, 2, 3, 3, 2, 0, 1]


def test_decode_skips_null_and_unknown_token_ids():
    [ids], _ = run_reference_tokenizer(ENCODING_TOKENIZER, ["Hello Wörld"])
    df = make_df(
        "token_ids array<long>", [(None,), ([],), ([None, -5, 2**40, 49408, *ids],)]
    )
    decoded_df = bpe.decode(df, tokenizer_path(ENCODING_TOKENIZER), readable=True)
    assert values(decoded_df, "decoded") == ["", "", "hello wörld "]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_path(COUNTING_TOKENIZER)).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(str(tmp_path / "other.json"))
