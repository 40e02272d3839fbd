"""Find which parts of documents stand in another place of the corpus too.

A document is a sequence of symbols, words or bytes. Wanted is every window of
``window`` symbols that also starts elsewhere. Each window marks the smallest
hash among its runs of ``gram`` symbols, so two equal windows mark the same
run, an anchor. Only anchors that occur more than once can lie in a repeated
window; most text ends there.

The context of an anchor holds all windows that can mark it. Occurrences with
equal contexts form a class and settle one another. Classes that share an
anchor but differ in context, mostly at the ends of a repeated passage, are
packed into shards of bounded size, each searched by an index of its own. An
anchor whose contexts exceed a shard is settled by grouping the hashes of its
windows instead, which Spark combines before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportflow.llm.hashing import BYTE_VALUES, Texts, mix, pieces, prefix_sums, run_hash, split_words
from reportflow.llm.storage import keep, release_memory

#: Most bytes of contexts in a shard; its search takes about 150 times as much memory.
SHARD_BYTES = 1 << 21
TEXTS = "doc long, text_key long, text string"
CONTEXTS = "anchor long, context long, doc long, text_key long, at long, copies long, before int, content binary"


@dataclass(frozen=True)
class Measure:
    """What counts as a repeated window; ``earlier``: only one that starts in a document with a smaller id."""

    window: int
    gram: int
    words: bool
    earlier: bool

    @property
    def reach(self) -> int:
        """Symbols that a window can extend beyond its anchor on either side."""
        return self.window - self.gram

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the symbols and each text's bounds in them."""
        if self.words:
            words = split_words(texts)
            return words.hashes, words.bounds
        return BYTE_VALUES[texts.data], texts.offsets


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:len(values) - step], values[step:])
        done += step
    return values


def mark_anchors(values: np.ndarray, bounds: np.ndarray, measure: Measure) -> tuple[np.ndarray, ...]:
    """Text, place, hash and context hash of the anchors of some texts."""
    window, gram, n = measure.window, measure.gram, len(values)
    none = np.zeros(0, np.int64)
    if n < window:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = prefix_sums(values)
    place = np.arange(n - gram + 1)
    runs = run_hash(sums, place, place + gram)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)  # symbols from here to the end of the text
    lowest = _slide(runs, measure.reach + 1, np.minimum)
    lowest[left[:len(lowest)] < window] = 0
    edge = np.zeros(measure.reach, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, lowest, edge]), measure.reach + 1, np.maximum) == runs)
    text = np.searchsorted(bounds, at, "right") - 1
    start = np.maximum(bounds[text], at - measure.reach)
    end = np.minimum(bounds[text + 1], at + window)
    context = run_hash(sums, start, end) + (at - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return text, at - bounds[text], runs[at], mix(context ^ (end - start).astype(np.uint64))


def _anchor_rows(measure: Measure) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column("text")):
                text, at, anchor, context = mark_anchors(*measure.symbols(texts), measure)
                own = pa.array(text + texts.first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").take(own), batch.column("text_key").take(own), pa.array(at),
                    pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64))],
                    ["doc", "text_key", "at", "anchor", "context"])
        release_memory()
    return rows


def _cut_contexts(measure: Measure) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the contexts listed in a row's ``marks`` out of its text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, text, marks in zip(*(batch.column(c).to_pylist() for c in ("doc", "text_key", "text", "marks")), strict=True):
                symbols = text.encode()
                symbols = symbols.split() if measure.words else symbols
                out = []
                for m in marks:
                    start = max(0, m["at"] - measure.reach)
                    content = symbols[start:m["at"] + measure.window]
                    out.append((m["anchor"], m["context"], doc, key, m["at"], m["copies"], m["at"] - start,
                                b" ".join(content) if measure.words else content))
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (*[pa.int64()] * 6, pa.int32(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "context", "doc", "text_key", "at", "copies", "before", "content"])
        release_memory()
    return rows


def _window_rows(measure: Measure) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Two hashes of every window of each context, and where it starts from the anchor."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column("content")):
                values, bounds = measure.symbols(texts)
                size = np.maximum(0, np.diff(bounds) - measure.window + 1)
                text = np.repeat(np.arange(len(size)), size)
                start = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + bounds[text]
                one, two = (run_hash(prefix_sums(v), start, start + measure.window).view(np.int64) for v in (values, mix(values)))
                own = pa.array(text + texts.first)
                shift = start - bounds[text] - batch.column("before").to_numpy()[text + texts.first]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(own) for c in ("anchor", "context", "doc", "text_key", "at", "copies")), pa.array(shift.astype(np.int32)),
                     pa.array(one), pa.array(two)],
                    ["anchor", "context", "doc", "text_key", "at", "copies", "shift", "one", "two"])
        release_memory()
    return rows


def pack_anchors(contexts: DataFrame, most: int) -> DataFrame:
    """The shard of every anchor: no shard holds more than ``most`` bytes of contexts.

    Anchors that need over half a shard get one alone, and those that exceed it
    have a null shard. The others are lined up within buckets of about a
    hundred shards and cut where each half shard is full.
    """
    sizes = keep(contexts.groupBy("anchor").agg(F.sum(F.octet_length("content").cast("long")).alias("bytes")), "anchor-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bucket = F.when(F.col("bytes") * 2 <= most, F.pmod(F.xxhash64("anchor"), F.lit(total // (50 * most) + 1)))
    before = F.sum("bytes").over(Window.partitionBy("bucket").orderBy("anchor")) - F.col("bytes")
    packed = sizes.withColumn("bucket", bucket).where("bucket is not null").select("anchor", F.xxhash64("bucket", F.floor(before * 2 / most)).alias("shard"))
    alone = sizes.where(F.col("bytes") * 2 > most).select("anchor", F.when(F.col("bytes") <= most, F.xxhash64("anchor")).alias("shard"))
    return packed.union(alone)


def repeated_spans(texts: DataFrame, measure: Measure, search: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Spans of symbols, from ``start`` to before ``stop``, that repeated windows cover in each text.

    ``texts`` has doc, text_key and text, none of them null; equal (doc,
    text_key) mean one text. ``search`` gets the classes of a shard, with the
    columns of CONTEXTS, and returns the row, first and past-the-last symbol of
    the parts of the contexts that repeated windows cover. The result has one
    row per text with such spans: doc, text_key and the array ``spans``, whose
    entries can overlap.
    """
    found = keep(texts.mapInArrow(_anchor_rows(measure), "doc long, text_key long, at long, anchor long, context long"), "anchors")
    apart = F.min("doc") < F.max("doc") if measure.earlier else F.count("*") > 1
    repeated = keep(found.groupBy("anchor").agg(apart.alias("apart")).where("apart").select("anchor"), "repeated-anchors")
    hits = keep(found.join(repeated, "anchor"), "hits")

    classes = keep(hits.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "text_key", "at")).alias("first")), "classes")
    unsettled = F.lit(True) if measure.earlier else F.min("copies") == 1  # windows of a class with copies all stand elsewhere too
    sizes = (classes.groupBy("anchor").agg(F.count("*").alias("classes"), unsettled.alias("unsettled"))
             .where("classes > 1 and unsettled").drop("unsettled"))
    open_classes = keep(classes.join(keep(sizes, "class-counts"), "anchor"), "open-classes")
    marks = (open_classes.select("first.doc", "first.text_key", F.struct("first.at", "anchor", "context", "copies").alias("mark"))
             .groupBy("doc", "text_key").agg(F.collect_list("mark").alias("marks")))
    contexts = keep(texts.join(marks, ["doc", "text_key"]).dropDuplicates(["doc", "text_key"])
                    .select("doc", "text_key", "text", "marks").mapInArrow(_cut_contexts(measure), CONTEXTS), "contexts")
    dealt = contexts.join(keep(pack_anchors(contexts, SHARD_BYTES), "shards"), "anchor")

    def settle(table: pa.Table) -> pa.Table:
        row, start, stop = search(table)
        release_memory()
        before = table.column("before").to_numpy()[row]
        return pa.table({"anchor": table.column("anchor").take(pa.array(row)), "context": table.column("context").take(pa.array(row)),
                         "start": pa.array((start - before).astype(np.int32)), "stop": pa.array((stop - before).astype(np.int32))})

    settled = dealt.where("shard is not null").groupBy("shard").applyInArrow(settle, "anchor long, context long, start int, stop int")
    by_window = keep(dealt.where("shard is null").drop("shard").mapInArrow(
        _window_rows(measure), "anchor long, context long, doc long, text_key long, at long, copies long, shift int, one long, two long"), "windows")
    place = F.struct("doc", "text_key", F.col("at") + F.col("shift"))
    same = by_window.groupBy("one", "two").agg(F.min("doc").alias("least"), ((F.min(place) < F.max(place)) | (F.max("copies") > 1)).alias("again"))
    again = F.col("least") < F.col("doc") if measure.earlier else F.col("again")
    grouped = (by_window.join(keep(same, "equal-windows"), ["one", "two"]).where(again)
               .select("anchor", "context", F.col("shift").alias("start"), (F.col("shift") + measure.window).alias("stop")))
    covered = keep(settled.union(grouped), "covered").groupBy("anchor", "context").agg(F.collect_set(F.struct("start", "stop")).alias("parts"))

    whole = F.col("doc") > F.col("first.doc") if measure.earlier else F.col("copies") > 1
    own = hits.join(keep(classes.join(covered, ["anchor", "context"], "left"), "outcomes"), ["anchor", "context"])
    everything = F.array(F.struct(F.lit(-measure.reach).alias("start"), F.lit(measure.window).alias("stop")))
    parts = F.when(whole, everything).otherwise(F.col("parts"))
    return (own.select("doc", "text_key", "at", F.explode(parts).alias("part"))
            .groupBy("doc", "text_key").agg(F.collect_list(F.struct((F.col("at") + F.col("part.start")).alias("start"), (F.col("at") + F.col("part.stop")).alias("stop"))).alias("spans")))


def merge_spans(spans: list[dict], size: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, cut to a text of ``size`` symbols, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((max(0, s["start"]), min(size, s["stop"])) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out
