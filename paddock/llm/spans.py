"""Where patterns match in texts, and what to do with the places found: DataFrame functions only.

A span is ``struct<kind string, start int, end int>`` in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
BLOCK = 64


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The items, of which there is one at least, in arrays of BLOCK."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                       lambda b: F.slice(items, b * BLOCK + 1, BLOCK))


def sweep(items: Column, start: Column, step: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column],
          kind: str) -> Column:
    """``emit(state, item)`` for each item in order, where ``step`` leads from one state to the next.

    An array that grows item by item is copied each time. So states are first carried from block
    to block, and then each block makes its own short array: twice the work, but in proportion to the items.
    """
    def carried(blocks: Column) -> Column:
        states = F.aggregate(blocks, F.array(start), lambda known, block: F.concat(
            known, F.array(F.aggregate(block, F.element_at(known, -1), step))))

        def add(so_far: Column, item: Column) -> Column:
            return F.struct(step(so_far["state"], item).alias("state"),
                            F.concat(so_far["out"], F.array(emit(so_far["state"], item))).alias("out"))

        return F.flatten(F.zip_with(blocks, F.slice(states, F.lit(1), F.size(blocks)), lambda block, state: F.aggregate(
            block, F.struct(state.alias("state"), F.array().cast(kind).alias("out")), add, lambda s: s["out"])))

    return bind(items, lambda i: F.when(F.size(i) > 0, bind(_blocks(i), carried)).otherwise(F.array().cast(kind)))


def matches(text: Column, kind: str, pattern: str, hint: str, keep: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that pass ``keep``, with their text as ``value``.

    Spark returns the matched strings but not their places, so each match also takes the
    text since the previous one; the lengths then add up to the positions. ``\\G`` ties a
    match to the end of the previous one, which keeps the search linear. Texts without
    the much cheaper pattern ``hint`` are not searched.
    """
    search = F.lit(rf"\G((?s:.*?))({pattern})")
    found = F.arrays_zip(F.regexp_extract_all(text, search, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, search, F.lit(2)).alias("value"))

    def span(at: Column, match: Column) -> Column:
        start = at + F.length(match["gap"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match["value"])).alias("end"),
                        match["value"].alias("value"))

    every = sweep(found, F.lit(0), lambda at, m: at + F.length(m["gap"]) + F.length(m["value"]), span, SPANS)
    return F.when(text.rlike(hint), F.filter(every, lambda s: keep(s["value"]))).otherwise(F.array().cast(SPANS))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping ones, replaced by the first one's kind in angle brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    # A piece is the text kept before a span, from where the spans before it end; a span that overlaps them has none.
    piece = lambda at, s: F.struct(at.alias("start"), s["start"].alias("end"), s["kind"].alias("kind"))
    pieces = F.filter(sweep(ordered, F.lit(0), lambda at, s: F.greatest(at, s["end"]), piece, "array<struct<start:int,end:int,kind:string>>"),
                      lambda p: p["start"] <= p["end"])

    def written_out(block: Column) -> Column:
        first = block[0]["start"]
        near = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)  # cut once, as every cut counts characters from the start
        return bind(near, lambda part: F.array_join(F.transform(block, lambda p: F.concat(
            F.substring(part, p["start"] - first + 1, p["end"] - p["start"]), F.lit("<"), p["kind"], F.lit(">"))), ""))

    cut = bind(pieces, lambda p: F.array_join(F.transform(_blocks(p), written_out), ""))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(cut, rest)).otherwise(text)
