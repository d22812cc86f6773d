"""Finding, merging and replacing spans with built-in functions."""

import re

from pyspark.sql import functions as F

from skyledger.llm.spans import (
    find_matches,
    merge_overlapping_spans,
    replace_spans,
    select_span_fields,
)
from tests.builders import make_df
from tests.llm.texts import collect_sorted, make_documents_df


def test_matches_are_placed_in_code_points_however_many_there_are():
    texts = [
        "",
        "none",
        "1",
        *("😀é 12 \ufeff" * count for count in (1, 127, 128, 129, 256, 20_000)),
    ]
    spans = find_matches(F.col("text"), "[0-9]+", "number")
    blanked = replace_spans(F.col("text"), spans, lambda span: span.kind)
    rows = collect_sorted(
        make_documents_df(texts).select(
            "doc_id", select_span_fields(spans).alias("spans"), blanked.alias("blanked")
        )
    )
    for text, row in zip(texts, rows, strict=True):
        assert [tuple(span.values()) for span in row["spans"]] == [
            m.span() for m in re.finditer("[0-9]+", text)
        ]
        assert row["blanked"] == re.sub("[0-9]+", "number", text)


def test_overlapping_spans_become_one_and_touching_ones_stay_two():
    spans = [(5, 6, "d"), (1, 4, "a"), (2, 3, "b"), (3, 5, "c")]
    rows = make_df(
        "text string, spans array<struct<start: int, end: int, kind: string>>",
        [("012345\ufeff7", spans)],
    )
    row = rows.select(
        merge_overlapping_spans(F.col("spans")),
        replace_spans(F.col("text"), F.col("spans"), lambda s: s.kind),
    ).first()
    assert [tuple(span) for span in row[0]] == [(1, 5, "a"), (5, 6, "d")]
    assert row[1] == "0ad\ufeff7"
