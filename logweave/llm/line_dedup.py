"""Line deduplication: drop lines that repeat an earlier one, up to one edited word in five.

Lines are compared as word sequences.  Two lines match if one word inserted,
removed or replaced turns one into the other.  Each distinct line emits hashed
keys of itself and of every variant with one word left out; matching lines
share a key.  Each line is then held against the earliest line of each of its
keys, and a pair counts once its edit distance is verified.  Any line that an
earlier one matches is dropped; earlier means a smaller doc_id, then a smaller
place in the text.

Only a line that shares its first or its last half with another line can have
a match one edit away, so only such lines emit variants.

The bound on edits is a fifth of a line's words, rounded down, and one at most: a line
of fewer than ``FEWEST_WORDS`` words has to be equal.  Lines without words always
stay.  A doc_id stands for one document, so rows that share one lose the same
lines; rows without an id and null texts stay as they are.  The time for a text
grows with its length only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tables import SLICE_BYTES, flagged, key_flags, settle, text_slices
from logweave.llm.text_arrays import mix, power_tables, run_hashes, runs, split_words, text_bytes
from logweave.sources.tables import read_table

FEWEST_WORDS = 5
REPLACED, REMOVED, WHOLE = 0, 1, 2


def text_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that have words: word hashes of all texts, where each line's begin and end, its text and its place."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, words.starts)
    line = before + words.text
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])[:len(line)])
    ends = np.append(first[1:], len(line))[:len(first)]
    text = words.text[first]
    return words.hashes(), first, ends, text, before[first] - np.searchsorted(breaks, offsets[text])


def half_keys(hashes: np.ndarray, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Four keys per line, of which lines one edit apart share at least one.

    Of two such lines, the longer with m words, the first or the last half of
    m - 1 words (rounded up) is the same.  A line may be the longer or the shorter one.
    """
    keys = []
    for longest in (ends - first, ends - first + 1):
        half = longest // 2
        for side, (a, b) in enumerate(((first, first + half), (ends - half, ends))):
            keys.append(mix(run_hashes(hashes, a, b) + (2 * longest + side).astype(np.uint64)))
    return np.stack(keys, axis=1).view(np.int64)


def _occurrences(documents: DataFrame) -> DataFrame:
    """(doc_id, line, key, halves) of every line; a task gives the halves of each distinct line with enough words once."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for part in text_slices(batches, "text", SLICE_BYTES):
            hashes, first, ends, text, place = text_lines(part.column("text"))
            keys = run_hashes(hashes, first, ends).view(np.int64)
            new, long = np.zeros(len(keys), bool), ends - first >= FEWEST_WORDS
            new[long] = [k not in met and not met.add(k) for k in keys[long].tolist()]
            halves = half_keys(hashes, first[new], ends[new])
            bounds = pa.array(np.concatenate([[0], np.cumsum(4 * new)]), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), pa.array(place, pa.int32()), pa.array(keys),
                                              pa.ListArray.from_arrays(bounds, pa.array(halves.ravel()))], ["doc_id", "line", "key", "halves"])

    return documents.mapInArrow(find, "doc_id long, line int, key long, halves array<long>")


def _line_words(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, words) with the word hashes of each wanted line."""
    shared = documents.sparkSession.sparkContext.broadcast(key_flags(wanted))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for part in text_slices(batches, "text", SLICE_BYTES):
            hashes, first, ends, _, _ = text_lines(part.column("text"))
            keys = run_hashes(hashes, first, ends)
            kept = np.flatnonzero(flagged(shared.value, keys) & (ends - first >= FEWEST_WORDS))
            keys = keys.view(np.int64)
            kept = kept[[k not in met and not met.add(k) for k in keys[kept].tolist()]]
            sizes = (ends - first)[kept]
            words = hashes.view(np.int64)[runs(first[kept], sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(words))], ["key", "words"])

    return documents.mapInArrow(find, "key long, words array<long>").join(wanted, "key").dropDuplicates(["key"])


def deletion_keys(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of each line: the hash of the line without it, and its place in the line."""
    up, down = power_tables(len(words) + 2)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)])
    first, ends = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    word = np.arange(len(words))
    return mix((sums[word] - sums[first]) * down[first] + (sums[ends] - sums[word + 1]) * down[first + 1]), word - first


def _variants(lines: DataFrame) -> DataFrame:
    """Rows (match, kind, doc_id, line, key) of every line and of its variants with one word left out."""

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                lists = part.column("words")
                words, sizes = np.asarray(lists.flatten()).view(np.uint64), np.asarray(lists.value_lengths()).astype(np.int64)
                starts = np.cumsum(sizes) - sizes
                rest, place = deletion_keys(words, starts, sizes)
                matches = np.concatenate([mix(rest + place.astype(np.uint64) + np.uint64(1)), rest, run_hashes(words, starts, starts + sizes)])
                owner = np.repeat(np.arange(len(part)), sizes)
                rows = pa.array(np.concatenate([owner, owner, np.arange(len(part))]))
                kinds = np.repeat(np.array([REPLACED, REMOVED, WHOLE], np.int32), [len(owner), len(owner), len(part)])
                yield pa.RecordBatch.from_arrays([pa.array(matches.view(np.int64)), pa.array(kinds), *(part.column(c).take(rows) for c in ("doc_id", "line", "key"))],
                                                 ["match", "kind", "doc_id", "line", "key"])

    return lines.select("doc_id", "line", "key", "words").mapInArrow(emit, "match long, kind int, doc_id long, line int, key long")


def one_edit_apart(one: Column, two: Column) -> Column:
    """Whether inserting, removing or replacing one word makes two word arrays equal."""
    long = F.when(F.size(one) >= F.size(two), one).otherwise(two)
    short = F.when(F.size(one) >= F.size(two), two).otherwise(one)
    same = F.zip_with(F.slice(long, 1, F.size(short)), short, lambda a, b: a == b)
    differs = F.array_position(same, F.lit(False)).cast("int")
    at = F.when(differs == 0, F.size(short) + 1).otherwise(differs)
    more = F.size(long) - F.size(short)
    return (more <= 1) & (F.slice(long, at + 1, F.size(long)) == F.slice(short, at + 1 - more, F.size(long)))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line) of every line that an earlier line matches."""
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    occurrences = settle(_occurrences(documents), "text-lines")
    lines = settle(occurrences.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.max("halves").alias("halves"))
                   .select("key", "first.*", "halves"), "distinct-lines")

    halves = lines.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("half")
    open_lines = settle(halves.join(shared, "half", "left_semi").select("key").distinct().join(lines.drop("halves"), "key"), "open-lines")
    words = settle(_line_words(documents, open_lines), "line-words")

    earliest = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct("doc_id", "line", "key"))).over(Window.partitionBy("match"))
    matched = _variants(words).select("*", earliest(REPLACED).alias("replaced"), earliest(REMOVED).alias("removed"), earliest(WHOLE).alias("whole"))
    other = F.when(F.col("kind") == REPLACED, F.col("replaced")).when(F.col("kind") == REMOVED, F.col("whole")).otherwise(F.col("removed"))
    pairs = (matched.select("key", F.struct("doc_id", "line", "key").alias("own"), other.alias("other")).where("other < own")
             .select("key", F.col("other.key").alias("earlier")).distinct())
    near = (pairs.join(words.select("key", F.col("words").alias("one")), "key")
            .join(words.select(F.col("key").alias("earlier"), F.col("words").alias("two")), "earlier")
            .where(one_edit_apart(F.col("one"), F.col("two"))).select("key").distinct())

    verdict = lines.select("key", F.struct("doc_id", "line").alias("first")).join(near.withColumn("near", F.lit(True)), "key", "left")
    return (occurrences.select("doc_id", "line", "key").join(verdict, "key")
            .where(F.col("near").isNotNull() | (F.struct("doc_id", "line") != F.col("first"))).select("doc_id", "line"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines that ``_dropped`` numbers, a few megabytes at a time."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        at = part.schema.get_field_index("text")
        texts, dropped = part.column(at), part.column("_dropped")
        shorter = []
        for row in np.flatnonzero(np.asarray(dropped.is_valid())).tolist():
            numbers = set(dropped[row].as_py())
            shorter.append("\n".join(line for i, line in enumerate(texts[row].as_py().split("\n")) if i not in numbers))
        yield part.set_column(at, "text", pc.replace_with_mask(texts, dropped.is_valid(), pa.array(shorter, texts.type)))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, and the columns n_lines and n_dropped."""
    dropped = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("line").alias("_dropped"))
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped", "_dropped", "_missing")]
    joined = documents.select(*(F.col(f"`{c}`") for c in names)).join(dropped, "doc_id", "left").select(
        *(F.col(f"`{c}`") for c in names), F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"), F.col("text").isNull().alias("_missing"), "_dropped")
    cut = joined.mapInArrow(_cut, joined.schema)
    return cut.select(*(F.when(~F.col("_missing"), F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in names), "n_lines", "n_dropped")


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without repeated lines."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
