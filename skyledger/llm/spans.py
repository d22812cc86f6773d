"""Finds and edits text spans using only built-in Spark functions.

A span is a struct whose first fields are `start` and `end`: zero-based code point offsets, end exclusive. No
function here rescans the text for each span, so long texts with many matches are handled efficiently.
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import let
from skyledger.plans.joins import join_lookup

# Spark copies an array on every append, so prefix scans are computed in blocks of this length.
_BLOCK_SIZE = 128


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of an array, starting from zero and with the overall result appended."""

    def scan(items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def scan_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: scan(F.slice(items, start, _BLOCK_SIZE))
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(block, 1, _BLOCK_SIZE), lambda value: combine(carry, value)
            )

        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return let(let(numbers, scan_blocks), merge_blocks)


def find_matches(
    text: Column,
    pattern: str,
    kind: str,
    prefilter: Column | None = None,
    context_chars: int = 0,
) -> Column:
    """Return the leftmost non-overlapping matches as spans with `kind`, `value`, `before` and `after`.

    `before` and `after` hold up to `context_chars` surrounding characters and stop at a neighbouring match.
    `prefilter` is a cheap condition that must be true whenever the pattern can match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_span(value: Column, idx: Column, offsets: Column) -> Column:
            return F.struct(
                (offsets[idx + 1] - F.length(value)).alias("start"),
                offsets[idx + 1].alias("end"),
                F.lit(kind).alias("kind"),
                value.alias("value"),
                F.right(gaps[idx], F.lit(context_chars)).alias("before"),
                F.left(gaps[idx + 1], F.lit(context_chars)).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, idx: F.length(gaps[idx]) + F.length(value)
        )
        return let(
            _prefix_scan(offset_deltas, operator.add),
            lambda offsets: F.transform(
                values, lambda value, idx: build_span(value, idx, offsets)
            ),
        )

    def matches_to_spans(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        matches if prefilter is None else F.when(prefilter, matches), matches_to_spans
    )


def select_span_fields(spans: Column, *fields: str) -> Column:
    """Project each span to `start`, `end` and the given fields."""
    return F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", *fields)]
        ),
    )


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort spans and merge each overlapping group into its first span by extending that span's `end`."""

    def merge_groups(sorted_spans: Column, max_ends: Column) -> Column:
        def extend_first_spans(group_starts: Column) -> Column:
            def get_group_end(group_idx: Column) -> Column:
                return max_ends[
                    F.coalesce(F.get(group_starts, group_idx + 1), F.size(sorted_spans))
                ]

            return F.transform(
                group_starts,
                lambda idx, group_idx: sorted_spans[idx].withField(
                    "end", get_group_end(group_idx)
                ),
            )

        indices = F.transform(sorted_spans, lambda _, idx: idx)
        return let(
            F.filter(indices, lambda idx: sorted_spans[idx]["start"] >= max_ends[idx]),
            extend_first_spans,
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            _prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_groups(sorted_spans, max_ends),
        )

    return let(F.sort_array(spans), merge_sorted)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text after merging overlaps. Text without spans is returned unchanged, even if null."""

    def rebuild_text(utf32: Column, merged_spans: Column) -> Column:
        # UTF-32 is fixed-width, so positions map directly to offsets. Prepend a BOM so decoding can't strip the text's own.
        def decode_gap(idx: Column, end: Column) -> Column:
            start = F.coalesce(F.get(merged_spans, idx - 1)["end"], F.lit(0))
            return F.decode(
                F.concat(
                    F.lit(BOM_UTF32_BE), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        parts = F.transform(
            merged_spans,
            lambda span, idx: F.concat(
                decode_gap(idx, span["start"]), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            decode_gap(F.size(merged_spans), F.shiftright(F.length(utf32), 2)),
        )

    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    edited = let(
        encoded,
        lambda utf32: let(
            merge_overlapping_spans(spans),
            lambda merged_spans: rebuild_text(utf32, merged_spans),
        ),
    )
    return F.when(F.size(spans) > 0, edited).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def join_spans(
    df: DataFrame, column: str, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Inner-join the spans in `column` to `lookup` on `join_key`, adding the other lookup columns as span fields.

    Rows need no primary key: identical span arrays share one result, which is joined back on a content hash.
    """
    keyed = df.withColumn("_digest", F.md5(F.to_json(column)))
    spans = keyed.select("_digest", F.inline(column))
    matched = join_lookup(spans, lookup, [join_key], spread_by=F.spark_partition_id())
    span = F.struct(*spans.columns[1:], *lookup.drop(join_key).columns)
    spans_by_digest = matched.groupBy("_digest").agg(
        F.sort_array(F.collect_set(span)).alias(column)
    )
    rows_with_spans = keyed.filter(F.size(column) > 0).drop(column)
    rows_with_spans = join_lookup(
        rows_with_spans,
        spans_by_digest,
        ["_digest"],
        "left",
        spread_by=F.spark_partition_id(),
    ).drop("_digest")
    combined = rows_with_spans.unionByName(
        df.filter(F.size(column) == 0).drop(column), allowMissingColumns=True
    )
    return combined.withColumn(column, F.coalesce(column, F.array()))
