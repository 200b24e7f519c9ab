"""Column expressions for finding text spans by regex and replacing them.

Spans are zero-based, end-exclusive code point ranges. All expressions operate within a row, use only built-in
functions, and run in near-linear time in the text length, regardless of the number of spans.
"""

import codecs
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not re-evaluate it for every array element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling. Appending results one by one would copy the array each time."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the leftmost non-overlapping matches of each pattern, in pattern order.

    Each match is a struct of ``kind`` (the pattern name), ``start``, ``end``, ``value``, and the ``before`` and
    ``after`` context.
    """

    def locate_matches(search: Column) -> Column:
        values = search["values"]

        def build_spans(gaps: Column) -> Column:
            ends = prefix_scan(
                F.transform(
                    values, lambda value, i: F.length(gaps[i]) + F.length(value)
                ),
                operator.add,
            )
            return F.transform(
                ends,
                lambda end, i: F.struct(
                    search["kind"].alias("kind"),
                    (end - F.length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        return let(F.split(text, search["pattern"]), build_spans)

    searches = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(pattern).alias("pattern"),
            matches.alias("values"),
        )
        for kind, pattern in patterns.items()
        for matches in [F.regexp_extract_all(text, F.lit(pattern), 0)]
    )
    return F.flatten(
        F.transform(
            F.filter(F.array(*searches), lambda search: F.size(search["values"]) > 0),
            locate_matches,
        )
    )


def with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Call ``body`` with ``spans`` and the running maximum end offset before each span and after the last.

    ``spans`` must already be sorted by start.
    """

    def apply_body(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest),
            lambda max_ends: body(sorted_spans, max_ends),
        )

    return let(spans, apply_body)


def replace(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the first."""
    sorted_spans = F.array_sort(
        F.transform(
            spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )

    # UTF-32 uses four bytes per code point, so substrings can be sliced by offset without scanning the text.
    def rebuild_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substr(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def join_segments(span_array: Column, max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                placeholder = F.format_string("[%s]", F.upper(span["kind"]))
                return F.when(
                    span["start"] >= max_ends[i],
                    F.concat(slice_text(max_ends[i], span["start"]), placeholder),
                )

            suffix = slice_text(
                F.element_at(max_ends, -1), F.shiftright(F.length(utf32_bytes), 2)
            )
            return F.concat(
                F.array_join(F.transform(span_array, build_segment), ""), suffix
            )

        return with_running_max_end(sorted_spans, join_segments)

    return let(F.encode(text, "UTF-32"), rebuild_text)
