"""Near-duplicate texts: a Jaccard join on word shingles with adaptive multi-match prefixes.

Every text is the set of its distinct shingles.  All sets share one order of
shingles, rare ones first.  Bucketed counts over the whole corpus tell the most
frequent ones; in a large corpus every bucket is full, so the shingles that
would then come first are counted one by one, and the common ones of them are
moved back.  Otherwise each would bring together all texts that hold it, and
the pairs would grow by the square.  The order decides how many pairs are
looked at, never which ones are found.  Two similar sets must then share a shingle among the first few of
each; a text whose prefix would meet many others takes a longer prefix and in
return demands as many more common shingles (at most ``MOST_MATCHES``) before a
pair is verified on its whole sets.

Equal sets count as one.  Groups of near copies would make pairs by the
square, and their components need only a spanning set of links.  So each
prefix shingle first links its texts to one hub text; a second join then looks
only for pairs whose ends are still in different components.  No link between
components is lost: any similar pair is either joined already or found there.

Shingles are 44-bit hashes and sets 64-bit ones.  Texts without words have an
empty set, link with nothing and form a component of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.tables import SLICE_BYTES, flagged, key_flags, settle, settle_and_clean, text_slices
from logweave.llm.text_arrays import LOWER, mix, shingles, split_words, text_bytes
from logweave.sources.tables import read_table

TOKEN_BITS, CLASS_BITS = 44, 6
TOKEN_MASK = (1 << TOKEN_BITS) - 1
#: Buckets of the shingle counts: a fixed size, whatever the corpus.
BUCKETS = 1 << 18
#: Texts from which on a shingle is common, and how many common ones are told apart at most: 8 MB of hashes.
COMMON_TEXTS, MOST_COMMON = 16, 1 << 20
#: Classes of common shingles, two for each doubling of their texts; those of full buckets follow.
COMMON_CLASSES = 24
MOST_MATCHES = 4
#: Texts that a rare shingle is expected to share by chance.
CHANCE = 0.2
#: Sets from which on shortened hashes may meet by chance, so that their size is counted on whole ones.
LONG_SET = 1 << 14
#: Text numbers that fit above a shingle and its class in a signed 64-bit key.
SLICE_TEXTS = 1 << (63 - TOKEN_BITS - CLASS_BITS)


def text_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles, repeats included, and the number of the text of each.

    A text of fewer than ``size`` words has one shingle, its whole word sequence.
    """
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets)
    hashes = words.hashes()
    tokens, owners = shingles(hashes, words.text, size)
    short = np.flatnonzero(words.counts[words.text] < size)
    if len(short):
        first = np.flatnonzero(np.append(True, words.text[short][1:] != words.text[short][:-1]))
        place = np.arange(len(short)) - np.repeat(first, np.diff(np.append(first, len(short))))
        whole = np.add.reduceat(mix(hashes[short] + place.astype(np.uint64)), first)
        tokens = np.concatenate([tokens, mix(whole)])
        owners = np.concatenate([owners, words.text[short][first]])
    return tokens, owners


def count_classes(counts: np.ndarray) -> np.ndarray:
    """Logarithmic classes of bucket counts; buckets near the median are class 0."""
    usual = max(float(np.median(counts)), 1.0)
    steps = np.floor(4 * np.log2(np.maximum(counts, 1) / usual))
    return np.clip(np.where(counts > 1.5 * usual + 4, steps, 0), 0, (1 << CLASS_BITS) - 1 - COMMON_CLASSES).astype(np.uint8)


@dataclass
class ShingleOrder:
    """What puts rare shingles before frequent ones: classes of buckets and of single common shingles.

    ``excess`` is how far each bucket's count lies above the median, ``common``
    the sorted hashes of common shingles and ``common_classes`` their classes.
    """

    buckets: np.ndarray
    excess: np.ndarray
    common: np.ndarray
    common_classes: np.ndarray
    flags: np.ndarray

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        """Class of each shingle: 0 for rare ones, then common ones, then those of full buckets."""
        found = self.buckets[tokens % BUCKETS].astype(np.int64)
        found[found > 0] += COMMON_CLASSES
        if len(self.common):
            likely = np.flatnonzero((found == 0) & flagged(self.flags, tokens.view(np.uint64)))
            at = np.minimum(np.searchsorted(self.common, tokens[likely]), len(self.common) - 1)
            there = self.common[at] == tokens[likely]
            found[likely[there]] = self.common_classes[at[there]]
        return found

    def others(self, keys: np.ndarray) -> np.ndarray:
        """About how many other texts have each shingle, from its class and hash."""
        classes = keys >> TOKEN_BITS
        single = COMMON_TEXTS * 2.0 ** ((classes - 1) / 2)
        return np.where(classes == 0, 0, np.where(classes <= COMMON_CLASSES, single, np.maximum(self.excess[keys % BUCKETS], 0)))


def text_sets(tokens: np.ndarray, owners: np.ndarray, shingle_order: ShingleOrder | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text and the number of its text, ordered by text, class and hash.

    Takes the shingles of at most ``SLICE_TEXTS`` texts.
    """
    tokens = (tokens >> np.uint64(64 - TOKEN_BITS)).astype(np.int64)
    keys = owners << (TOKEN_BITS + CLASS_BITS) | tokens
    if shingle_order is not None:
        keys |= shingle_order.classes(tokens) << TOKEN_BITS
    keys = np.sort(keys)
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    return keys & ((1 << (TOKEN_BITS + CLASS_BITS)) - 1), keys >> (TOKEN_BITS + CLASS_BITS)


def set_marks(tokens: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text's set and a hash of the set."""
    sizes = np.bincount(owners, minlength=texts)
    marks = np.zeros(texts, np.uint64)
    held = np.flatnonzero(sizes)
    if len(held):
        marks[held] = np.add.reduceat(mix((tokens & TOKEN_MASK).astype(np.uint64) + np.uint64(1)), np.searchsorted(owners, held))
    return sizes, mix(marks + sizes.astype(np.uint64)).view(np.int64)


def _describe(documents: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, n, mark) of every text, and rows (bucket, n) with each task's shingle counts."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        names = ["doc_id", "n", "mark", "bucket"]
        for part in text_slices(batches, "text", SLICE_BYTES, SLICE_TEXTS):
            tokens, owners = text_sets(*text_shingles(part.column("text"), size))
            counts += np.bincount(tokens % BUCKETS, minlength=BUCKETS)
            n, marks = set_marks(tokens, owners, len(part))
            for text in np.flatnonzero(n > LONG_SET):
                n[text] = len(np.unique(text_shingles(part.column("text").slice(text, 1), size)[0]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(marks), pa.nulls(len(part), pa.int32())], names)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.int64()), pa.array(counts[used]), pa.nulls(len(used), pa.int64()), pa.array(used, pa.int32())], names)

    return documents.mapInArrow(describe, "doc_id long, n long, mark long, bucket int")


def _fewest_common(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of each size shares with a similar one at least."""
    return -(-percent * n // 100)


def _shingle_order(documents: DataFrame, size: int, percent: int, counts: np.ndarray) -> ShingleOrder:
    """Order the shingles by bucket counts, and those that would come first in a text by their own counts."""
    none = np.zeros(0, np.int64)
    by_bucket = ShingleOrder(count_classes(counts), counts - np.median(counts), none, none, np.zeros(1, np.uint64))
    # BUCKETS bytes and as many counts.
    shared = documents.sparkSession.sparkContext.broadcast(by_bucket)

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for part in text_slices(batches, "text", SLICE_BYTES, SLICE_TEXTS):
            tokens, owners = text_sets(*text_shingles(part.column("text"), size), shared.value)
            n, marks = set_marks(tokens, owners, len(part))
            new = np.array([m not in met and not met.add(m) for m in marks.tolist()], bool)
            at = np.arange(len(tokens)) - np.searchsorted(owners, np.arange(len(part)))[owners]
            # Twice as many as a prefix has, since others take the places of common ones.
            reach = 2 * (n - _fewest_common(n, percent) + MOST_MATCHES)
            found, texts = np.unique(tokens[new[owners] & (tokens <= TOKEN_MASK) & (at < reach[owners])], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(texts, pa.int32())], ["key", "texts"])

    counted = (documents.select("text").mapInArrow(emit, "key long, texts int").repartition("key")
               .groupBy("key").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= COMMON_TEXTS))
    common = settle_and_clean(counted, "common-shingles")
    if common.count() > MOST_COMMON:
        common = common.orderBy(F.desc("texts"), "key").limit(MOST_COMMON)
    found = common.toArrow().sort_by("key")
    classes = np.floor(2 * np.log2(found.column("texts").to_numpy() / COMMON_TEXTS)).astype(np.int64) + 1
    return ShingleOrder(by_bucket.buckets, by_bucket.excess, found.column("key").to_numpy(), np.minimum(classes, COMMON_CLASSES), key_flags(common))


def _prefixes(documents: DataFrame, size: int, percent: int, shingle_order: ShingleOrder) -> DataFrame:
    """Prefix entries (token, mark, n, at, need) of each distinct set that a task meets."""
    # At most MOST_COMMON hashes with their classes and flags, beside the buckets.
    shared = documents.sparkSession.sparkContext.broadcast(shingle_order)

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for part in text_slices(batches, "text", SLICE_BYTES, SLICE_TEXTS):
            tokens, owners = text_sets(*text_shingles(part.column("text"), size), shared.value)
            n, marks = set_marks(tokens, owners, len(part))
            new = np.array([m not in met and not met.add(m) for m in marks.tolist()], bool)
            first = np.searchsorted(owners, np.arange(len(part)))
            at = np.arange(len(tokens)) - first[owners]
            fewest = _fewest_common(n, percent)
            base = n - fewest + 1
            # Texts that each prefix shingle may meet: some chance ones, and those of a frequent one.
            others = np.where(at < base[owners], CHANCE + shared.value.others(tokens), 0)
            cost = np.bincount(owners, weights=others, minlength=len(part))
            need = np.minimum(1 + np.minimum(np.log2(1 + cost), MOST_MATCHES - 1).astype(np.int64), np.maximum(fewest, 1))
            kept = new[owners] & (at < (base + need - 1)[owners])
            owner = owners[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[kept] & TOKEN_MASK), pa.array(marks[owner]), pa.array(n[owner], pa.int32()), pa.array(at[kept], pa.int32()), pa.array(need[owner], pa.int32())],
                ["token", "mark", "n", "at", "need"])

    return documents.select("text").mapInArrow(emit, "token long, mark long, n int, at int, need int")


def _sets(documents: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """(mark, tokens) with the whole set of each wanted mark, and of a few others.

    Flags tell the tasks which sets to return, so the texts are read where they
    lie and not shuffled.
    """
    shared = documents.sparkSession.sparkContext.broadcast(key_flags(wanted.withColumnRenamed("mark", "key")))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for part in text_slices(batches, "text", SLICE_BYTES, SLICE_TEXTS):
            tokens, owners = text_sets(*text_shingles(part.column("text"), size))
            n, marks = set_marks(tokens, owners, len(part))
            kept = np.array([f and m not in met and not met.add(m) for f, m in zip(flagged(shared.value, marks.view(np.uint64)).tolist(), marks.tolist())], bool)
            ends = np.concatenate([[0], np.cumsum(n[kept])])
            yield pa.RecordBatch.from_arrays([pa.array(marks[kept]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[kept[owners]]))], ["mark", "tokens"])

    found = documents.select("text").mapInArrow(collect, "mark long, tokens array<long>")
    return settle(found.join(wanted, "mark", "left_semi").dropDuplicates(["mark"]), "candidate-sets")


def _fewest_shared(n: Column, other_n: Column, percent: int) -> Column:
    """Shingles that two similar sets of these sizes have in common at least."""
    return F.ceil(percent * (n + other_n) / (100 + percent))


def _with_earlier(entries: DataFrame) -> DataFrame:
    """Add to each entry how many shared shingles come before it in its text, and 64 bits that tell which.

    Each shingle flips one bit, so the bits of two texts differ in at most as
    many places as there are shingles that only one of them has.
    """
    before = Window.partitionBy("mark").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    bit = F.expr("shiftleft(1L, cast(pmod(token, 64) as int))")
    return (entries.withColumn("earlier", F.count("*").over(before))
            .withColumn("earlier_bits", F.coalesce(F.bit_xor(bit).over(before), F.lit(0))))


def _enough_left(x: str, y: str, percent: int) -> Column:
    """Whether two texts that meet at a shingle can be similar, given what they may share before it and what follows.

    Many texts may hold the same passage and still differ too much.  This keeps
    them from making a row for each pair.
    """
    n, at, earlier, bits = ([F.col(f"{side}.{c}") for side in (x, y)] for c in ("n", "at", "earlier", "earlier_bits"))
    common = (earlier[0] + earlier[1] - F.bit_count(bits[0].bitwiseXOR(bits[1]))) / 2
    return _fewest_shared(*n, percent) <= F.least(n[0] - at[0], n[1] - at[1]) + common


def _may_match(n: Column, at: Column, other_n: Column, other_at: Column, need: Column, percent: int) -> Column:
    """Whether a shingle at these places can count for a pair of sets of these sizes."""
    overlap = _fewest_shared(n, other_n, percent)
    return (overlap <= F.least(n, other_n)) & (at < n - overlap + need) & (other_at < other_n - overlap + need)


def _meetings(entries: DataFrame, percent: int) -> DataFrame:
    """A row (a, b, need) for each shingle at which two texts of different components meet that can still be similar."""
    x, y = entries.where("component <> main").alias("x"), entries.alias("y")
    need = F.least("x.need", "y.need")
    return (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.mark") < F.col("y.mark")))
                   & _may_match(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), need, percent) & _enough_left("x", "y", percent))
            .select(F.least("x.mark", "y.mark").alias("a"), F.greatest("x.mark", "y.mark").alias("b"), need.alias("need")))


def _verify(documents: DataFrame, size: int, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = settle(pairs, "candidate-pairs")
    sets = _sets(documents, size, pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct())
    one = sets.select(F.col("mark").alias("a"), F.col("tokens").alias("left"))
    two = sets.select(F.col("mark").alias("b"), F.col("tokens").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(one, "a").join(two, "b")
            .where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b"))


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes (doc_id, text) and returns one row per input row: doc_id, n_shingles
    and component_id, the smallest doc_id that links lead to.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = settle(_describe(documents, shingle), "shingle-sets")
    found = described.where("bucket is not null").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    rows = described.where("bucket is null").drop("bucket")

    by_token = Window.partitionBy("token")
    entries = (_prefixes(documents, shingle, percent, _shingle_order(documents, shingle, percent, counts)).repartition("token").dropDuplicates(["token", "mark"])
               .withColumn("texts", F.count("*").over(by_token)).where("texts > 1")
               .withColumn("hub", F.min(F.struct("at", "n", "mark")).over(by_token)))
    entries = settle(entries.drop("texts"), "shared-shingles")

    to_hub = entries.where((F.col("mark") != F.col("hub.mark")) & _may_match(F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at"), F.lit(MOST_MATCHES), percent))
    hub_pairs = to_hub.groupBy(F.col("mark").alias("a"), F.col("hub.mark").alias("b")).count().where("count > 1").select("a", "b")
    links = settle(_verify(documents, shingle, hub_pairs, percent), "hub-links")
    joined = connected_components(links)

    labelled = (_with_earlier(entries).join(joined, F.col("mark") == joined["node"], "left").drop("node")
                .withColumn("component", F.coalesce("component", "mark")))
    main = F.min(F.struct("at", "n", "mark", "component")).over(by_token)["component"]
    labelled = settle(labelled.withColumn("main", main).withColumn("apart", F.max(F.col("component") != main).over(by_token)).where("apart").drop("apart", "hub"), "open-shingles")
    pairs = _meetings(labelled, percent).groupBy("a", "b").agg(F.count("*").alias("common"), F.first("need").alias("need")).where("common >= need").select("a", "b")
    groups = connected_components(links.unionAll(_verify(documents, shingle, pairs, percent)))

    labelled_rows = rows.join(groups, rows["mark"] == groups["node"], "left").withColumn("component", F.coalesce("component", "mark"))
    smallest = labelled_rows.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (labelled_rows.join(smallest, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the ``documents`` table that share 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), shingle=4, percent=85)
