"""Tests that results are independent of chunk boundaries and memory doesn't grow with text length. All texts are synthetic."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import bpe, decontamination, simhash, toxicity
from skyledger.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from skyledger.llm.stretches import iter_text_chunks
from skyledger.llm.token_counts import CountingTransducer
from skyledger.llm.vocabulary import Vocabulary, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, generate_words

FRAGMENTS = [
    *"a b A é 中 😀 7 ? 's ' Σ <|endoftext|>".split(),
    *"   \n\t\x0b\x1f\x85\xa0\u0301\u3000",
    "a ",
    "b ",
]
BENCHMARK_ITEMS = pa.table(
    {"item_id": ["1", "2", "3", "4"], "text": ["a b a a b b a", "é", "b a", "b b b b"]}
)
SIZES = (1, 7, 60)


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([2, 6, 12, 90]))) for _ in range(60)
    ]
    contaminated_texts = [" ".join(rng.choices("aabbé中?", k=40)) for _ in range(10)]
    return pa.array(
        [
            *EDGE_CASE_TEXTS[1:],
            *random_texts,
            *contaminated_texts,
            "two   words" + " " * 99,
            "",
        ]
    )


@pytest.mark.parametrize("size", SIZES)
def test_chunks_concatenate_to_original_text(texts, size):
    reassembled = [""] * len(texts)
    for row_slice, chunk_texts, _ in iter_text_chunks(texts, size):
        reassembled[row_slice] = map(
            str.__add__, reassembled[row_slice], chunk_texts.to_pylist()
        )
    assert reassembled == texts.to_pylist()


def test_chunking_does_not_split_words_whitespace_or_special_tokens():
    chunks = iter_text_chunks(pa.array(["one\u3000 two <x y> three"]), 1, [b"<x y>"])
    assert [chunk.texts[0].as_py() for chunk in chunks] == [
        "one\u3000 two",
        " <x y>",
        " three",
    ]
    assert not list(iter_text_chunks(pa.array([], pa.string())))


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("shingle_words", [1, 4])
def test_chunking_does_not_change_fingerprints(texts, size, shingle_words):
    chunked = simhash._compute_fingerprints(texts, shingle_words, size)
    unchunked = simhash._compute_fingerprints(texts, shingle_words)
    assert pa.table(chunked) == pa.table(unchunked)


@pytest.mark.parametrize("size", SIZES)
def test_benchmark_passages_are_found_across_chunk_boundaries(texts, size):
    index = decontamination._BenchmarkIndex(BENCHMARK_ITEMS, 4)
    assert pa.table(index.scan(texts, size)) == pa.table(index.scan(texts))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER])
def test_chunked_token_ids_and_counts_match_reference_tokenizer(texts, name):
    vocabulary = Vocabulary(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    codec = bpe._Codec(vocabulary, False)
    assert all(codec.encode(texts, size).to_pylist() == expected for size in SIZES)
    if name == COUNTING_TOKENIZER:
        assert CountingTransducer(vocabulary).count(texts, 7).tolist() == list(
            map(len, expected)
        )


def test_toxicity_aggregates_word_counts_across_chunks():
    model = toxicity.ToxicityModel(
        pa.table({"text": ["rubbish", "fine"] * 9, "label": [1, 0] * 9})
    )
    filler = "fine " * 300_000
    insults = "rubbish " * 700
    split_score, contiguous_score, half_count_score = model.score(
        pa.array([insults + filler + insults, insults * 2 + filler, insults + filler])
    )
    assert split_score == contiguous_score > half_count_score


def test_peak_memory_does_not_grow_with_text_length():
    index = decontamination._BenchmarkIndex(BENCHMARK_ITEMS, 4)
    passage = " ".join(generate_words(1, 1000, "cdefgh")) + " "

    def measure_peak_memory(repeats: int) -> int:
        text = pa.array([passage * repeats])
        tracemalloc.start()
        try:
            index.scan(text)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(4000) < 1.2 * measure_peak_memory(500)
