"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts each word of a text, and its end, from the longest known
context before it, up to ``DEPTH`` words back.  The empty context gives every
token its smoothed share of the training corpus, and all unseen words the same
small one.  A longer context is retained if what follows it diverges enough
from what its longest retained suffix predicts.  Word sequences are counted
over the whole corpus; those seen ``LEAST_TIMES`` times or more can become part
of the tree, and the rest of a context's followers share what is left in
proportion to the shorter context.  The tree grows with the corpus, so it is a
table, of which each block of texts gets the entries that it needs.

Texts are written once as blocks of word numbers; training and scoring read
the blocks.  Letters A-Z count as lower case.  A null or empty text is its end
alone.  If all texts are held out, every token is unseen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import delete_settled, flagged, key_flags, settle_and_clean, text_slices
from logweave.llm.text_arrays import LOWER, first_of_runs, mix, sorted_order, split_words, text_bytes
from logweave.llm.training import fold
from logweave.sources.tables import read_table

DEPTH = 3
LEAST_TIMES = 3
#: Gain in the log-likelihood of the corpus (in nats) for which a context is worth keeping.
LEAST_GAIN = 10.0
FOLDS, HELD_OUT = 5, 1
SLICE_BYTES, BLOCK_BYTES = 1_000_000, 24_000_000
#: Flags that tell which sequences a table may hold: 4 MB of bits, whatever the corpus.
FLAGS = 1 << 25
#: Tokens of the corpus for each part of the sequence keys, so that a part fits a task at any corpus size.
PART_TOKENS = 2_000_000
#: Rows of packed lists that a task hands over at once.
BATCH_ROWS = 8
#: Tokens that are hashed or looked up at once, so that a large block needs few arrays of its own size.
STEP = 1 << 17
#: Rounds in which sequences are counted, by their keys, and texts are scored, by block: the shuffle files of one round at a time take disk.
COUNT_ROUNDS, SCORE_ROUNDS = 3, 5
#: What a block gets: counts of its words, and the tree's contexts and followers.
WORD, CONTEXT, FOLLOWER = 0, 1, 2
END = np.uint64(0x5EED5EED5EED5EED)
_ODD = np.uint64(0x9E3779B97F4A7C15)
BLOCK_SCHEMA = "block long, doc_id array<long>, held_out array<boolean>, n_words array<long>, numbers binary, word array<long>, learned array<long>"


def _block(number: int, parts: list[tuple]) -> pa.RecordBatch:
    """One row that holds several slices of texts as numbers of their distinct words.

    Frequent words have small numbers, and the lowest bytes of all numbers come
    first, then the next ones: mostly zeros, which compress well.
    """
    ids, held, counts, distinct, numbers, learned = (list(x) for x in zip(*parts))
    words, at = np.unique(np.concatenate(distinct), return_inverse=True)
    times = np.bincount(at, weights=np.concatenate(learned), minlength=len(words)).astype(np.int64)
    order = np.argsort(-times, kind="stable")
    new_number = np.empty(len(words), np.uint32)
    new_number[order] = np.arange(len(words), dtype=np.uint32)
    words, times = words[order], times[order]
    of_slice = np.split(new_number[at], np.cumsum([len(d) for d in distinct])[:-1])
    ends = np.cumsum([len(n) for n in numbers])
    by_byte = np.empty((4, ends[-1]), np.uint8)
    for new, old, end in zip(of_slice, numbers, ends):
        by_byte[:, end - len(old):end] = new[old].view(np.uint8).reshape(-1, 4).T
    columns = [pa.concat_arrays(ids), pa.concat_arrays(held), pa.array(np.concatenate(counts)), pa.array(words.view(np.int64)), pa.array(times)]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    lists.insert(3, pa.array([by_byte.tobytes()], pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array([number]), *lists], ["block", "doc_id", "held_out", "n_words", "numbers", "word", "learned"])


def text_blocks(documents: DataFrame) -> DataFrame:
    """Blocks of texts (doc_id, held_out, text) with their distinct words and how often training texts have each."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, parts = TaskContext.get().partitionId() << 32, 0, []
        for part in text_slices(batches, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            words = split_words(LOWER[data], offsets)
            held = np.array(part.column("held_out").to_pylist(), bool)
            distinct, numbers = np.unique(words.hashes(), return_inverse=True)
            learned = np.bincount(numbers, weights=~held[words.text], minlength=len(distinct))
            parts.append((part.column("doc_id"), part.column("held_out"), words.counts, distinct, numbers.astype(np.uint32), learned))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield _block(number, parts)
                number, size, parts = number + 1, 0, []
        if parts:
            yield _block(number, parts)

    return documents.select("doc_id", "held_out", "text").mapInArrow(build, BLOCK_SCHEMA)


@dataclass
class Tokens:
    """All tokens of a block: hashes of words and text ends, their text and their place in it."""

    held_out: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def read(cls, held_out: pa.Scalar, n_words: pa.Scalar, numbers: pa.Scalar, word: pa.Scalar) -> Tokens:
        """All tokens of a block at once."""
        (tokens,) = cls.parts(held_out, n_words, numbers, word, 1 << 31)
        return tokens

    @classmethod
    def parts(cls, held_out: pa.Scalar, n_words: pa.Scalar, numbers: pa.Scalar, word: pa.Scalar, step: int = STEP) -> Iterator[Tokens]:
        """The tokens of a block, some whole texts at a time: about ``step`` tokens, or one longer text."""
        # A block has fewer than 2**31 tokens, so 32 bits hold their numbers and places.
        held, sizes = np.array(held_out.values.to_pylist(), bool), np.asarray(n_words.values).astype(np.int32) + np.int32(1)
        known = np.append(np.asarray(word.values).view(np.uint64), END)
        by_byte = np.frombuffer(numbers.as_buffer(), np.uint8).reshape(4, -1)
        all_ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(sizes):
            before = int(all_ends[first - 1]) if first else 0
            last = max(int(np.searchsorted(all_ends, before + step, side="right")), first + 1)
            of_texts, ends = sizes[first:last], (all_ends[first:last] - before).astype(np.int32)
            flat = np.full(int(ends[-1]), len(known) - 1, np.uint32)
            inside = np.ones(len(flat), bool)
            inside[ends - 1] = False
            flat[inside] = np.ascontiguousarray(by_byte[:, before - first:int(all_ends[last - 1]) - last].T).view(np.uint32).ravel()
            place = np.arange(len(flat), dtype=np.int32)
            place -= np.repeat(ends - of_texts, of_texts)
            yield cls(held[first:last], flat, known[flat], np.repeat(np.arange(len(of_texts), dtype=np.int32), of_texts), place)
            first = last


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value lies among sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _map_blocks(blocks: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to the number of each block and the parts of its tokens; it yields record batches of few, large rows."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for found in function(batch.column("block")[row].as_py(), Tokens.parts(*(batch.column(c)[row] for c in ("held_out", "n_words", "numbers", "word")))):
                    for at in range(0, len(found), BATCH_ROWS):
                        yield found.slice(at, BATCH_ROWS)

    return blocks.select("block", "held_out", "n_words", "numbers", "word").mapInArrow(apply, schema)


def joined_keys(context: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Keys of sequences, from those of all but the last token and of all but the first."""
    keys = np.empty(len(tail), np.uint64)
    for at in range(0, len(keys), STEP):
        keys[at:at + STEP] = mix(context[at:at + STEP] * _ODD + tail[at:at + STEP])
    return keys


def sequence_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """Keys of the ``length`` tokens up to each place; a single token is its own key.

    A place with fewer tokens before it in its text has no such sequence, and its key means nothing.
    """
    keys = hashes
    for _ in range(length - 1):
        keys = joined_keys(np.roll(keys, 1), keys)
    return keys


def _by_part(keys: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the keys that occurs, with the columns' values as lists in their order."""
    part = (keys.view(np.int64) % parts).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    sizes = np.bincount(part, minlength=parts)
    used = np.flatnonzero(sizes)
    bounds = pa.array(np.concatenate([[0], np.cumsum(sizes[used])]), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(c[order])) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(used), *lists], ["part", *columns])


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """All values of a column of lists."""
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in table.column(column).chunks)])


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """Several arrays of keys as one; the list is emptied, so that they take memory once."""
    joined = np.concatenate([np.zeros(0, np.uint64), *parts])
    parts.clear()
    return joined


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order."""
    keys = np.sort(keys)
    return keys[first_of_runs(keys)]


def _lengths(table: pa.Table, column: str) -> np.ndarray:
    """How many values each list of a column has."""
    return np.asarray(pc.list_value_length(table.column(column))).astype(np.int64)


def _followers(blocks: DataFrame, length: int, shorter: DataFrame, parts: int, written: list[str] | None = None) -> DataFrame:
    """Training sequences of a context of ``length`` words and a token: key, context, tail (all but the first word), times.

    Both the context and the tail of a sequence occur at least as often as the
    sequence itself, so both must be among the ``shorter`` ones.  Blocks send
    their distinct sequences as packed lists, one for each part of the keys.
    Each round counts its own range of the keys; ``written`` gets the folders of the counts.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(key_flags(shorter, FLAGS))
    rounds = min(COUNT_ROUNDS, parts)
    parts_of_round = -(-parts // rounds)

    def send(number: int, texts: Iterable[Tokens]) -> Iterator[pa.RecordBatch]:
        contexts, tails = [], []
        for tokens in texts:
            keys = sequence_keys(tokens.hashes, length)
            known = flagged(shared.value, keys)
            at = np.flatnonzero((tokens.place >= length) & ~tokens.held_out[tokens.text])
            at = at[known[at - 1] & known[at]]
            if rounds > 1:
                high_bits = joined_keys(keys[at - 1], keys[at]) >> np.uint64(32)
                at = at[high_bits * np.uint64(rounds) >> np.uint64(32) == np.uint64(number)]
            contexts.append(keys[at - 1])
            tails.append(keys[at])
        context, tail = _joined(contexts), _joined(tails)
        keys = joined_keys(context, tail)
        order = sorted_order(keys)
        starts = first_of_runs(keys[order])
        first, times = order[starts], np.diff(np.append(starts, len(order))).astype(np.int32)
        # Equal contexts side by side compress well.
        by_context = sorted_order(context[first])
        first, times = first[by_context], times[by_context]
        yield _by_part(keys[first], parts_of_round, context=context[first].view(np.int64), tail=tail[first].view(np.int64), times=times)

    def count(part: pa.Table) -> pa.Table:
        context, tail, times = (_flat(part, name) for name in ("context", "tail", "times"))
        keys = joined_keys(context.view(np.uint64), tail.view(np.uint64))
        order = sorted_order(keys)
        starts = first_of_runs(keys[order])
        total = np.add.reduceat(times[order], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
        often = total >= LEAST_TIMES
        first = order[starts[often]]
        return pa.table({"key": keys.view(np.int64)[first], "context": context[first], "tail": tail[first], "times": total[often]})

    return reduce(DataFrame.unionAll, [
        settle_and_clean(_map_blocks(blocks, lambda _, texts, number=number: send(number, texts), "part long, context array<long>, tail array<long>, times array<int>")
                         .groupBy("part").applyInArrow(count, "key long, context long, tail long, times long"), "sequence-counts", written)
        for number in range(rounds)])


def grow_tree(blocks: DataFrame, tokens: DataFrame, size: int, parts: int, written: list[str]) -> DataFrame:
    """Learn the tree from training texts of ``size`` tokens, with sequences counted in ``parts``.

    ``tokens`` (key, times, chance) has the single tokens with their
    probability in the empty context.  Returns rows (key, kind, value): for a
    retained context the log10 factor on the shorter context's probabilities
    of all followers that it does not tell apart, and for each follower that
    it does, the log10 probability.  ``written`` gets the folders that they are read from.
    """
    shorter, entries = tokens.where(F.col("times") >= LEAST_TIMES), []
    times, total, before, kinds = (F.col(c) for c in ("times", "total", "before", "kinds"))
    for length in range(1, DEPTH + 1):
        counted, joined = [], []
        followers = _followers(blocks, length, shorter, parts, counted)
        # A follower is told apart only if that gains more than naming it among all tokens costs; chance repeats do not.
        rows = settle_and_clean(followers.join(shorter.select(F.col("key").alias("context"), F.col("times").alias("total")), "context")
                      .join(shorter.select(F.col("key").alias("tail"), F.col("chance").alias("before")), "tail").drop("tail")
                      .withColumn("strong", times * F.log(times / total / before) >= float(np.log(max(size, 1)))), "followers", joined)
        delete_settled(blocks.sparkSession, counted)
        # Frequent followers give up some of their count to the others, which keep the proportions of the shorter context.
        contexts = (rows.where("strong").groupBy("context", "total")
                    .agg(F.count("*").alias("kinds"), F.sum("times").alias("seen"), F.sum("before").alias("expected"), F.sum(times * F.log(times / before)).alias("named"))
                    .withColumn("factor", (total - F.col("seen") + kinds) / (total + kinds) / F.greatest(1 - F.col("expected"), F.lit(1e-9)))
                    .where(F.col("named") - F.col("seen") * F.log(total + kinds) + (total - F.col("seen")) * F.log("factor") >= LEAST_GAIN))
        contexts = settle_and_clean(contexts.select("context", "kinds", "factor"), "contexts", written)
        told = F.col("strong") & kinds.isNotNull()
        shorter = settle_and_clean(rows.join(contexts, "context", "left")
                         .select("key", "times", F.when(told, times / (total + kinds)).otherwise(before * F.coalesce("factor", F.lit(1.0))).alias("chance"), told.alias("told")), "sequences", written)
        delete_settled(blocks.sparkSession, joined)
        entries += [contexts.select(F.col("context").alias("key"), F.lit(CONTEXT).alias("kind"), F.log10("factor").alias("value")),
                    shorter.where("told").select("key", F.lit(FOLLOWER).alias("kind"), F.log10("chance").alias("value"))]
    return reduce(DataFrame.unionAll, entries)


def _packed(entries: DataFrame, parts: int) -> DataFrame:
    """Rows (key, kind, value) as sorted lists, one for each part of the keys and each kind."""

    def pack(part: tuple, held: pa.Table) -> pa.Table:
        kind, keys, values = (held.column(c).to_numpy() for c in ("kind", "key", "value"))
        # Keys are sorted as unsigned numbers, as blocks ask for them.
        order = sorted_order(keys.view(np.uint64))
        order = order[np.argsort(kind[order], kind="stable")]
        kinds, starts = np.unique(kind[order], return_index=True)
        bounds = pa.array(np.append(starts, len(order)), pa.int32())
        return pa.table({"part": np.full(len(kinds), part[0].as_py()), "kind": kinds,
                         "key": pa.ListArray.from_arrays(bounds, pa.array(keys[order])), "value": pa.ListArray.from_arrays(bounds, pa.array(values[order]))})

    return (entries.withColumn("part", F.pmod("key", F.lit(parts))).groupBy("part")
            .applyInArrow(pack, "part long, kind int, key array<long>, value array<double>"))


def _needed(blocks: DataFrame, shared: Broadcast, packed: DataFrame, parts: int) -> DataFrame:
    """(of_block, kind, key, value) with lists of the word counts and the entries of the tree that each block's texts meet.

    ``shared`` has flags of the tree's contexts and followers.
    """

    def ask(number: int, texts: Iterable[Tokens]) -> Iterator[pa.RecordBatch]:
        contexts, followers = shared.value
        found = [[] for _ in range(DEPTH + 1)]
        for tokens in texts:
            # All words are asked for; of longer sequences, contexts and what follows one.
            after = np.zeros(len(tokens.hashes), bool)
            for length in range(1, DEPTH + 2):
                keys = sequence_keys(tokens.hashes, length)
                retained = flagged(contexts, keys)
                wanted = (retained | after & flagged(followers, keys)) & (tokens.place >= length - 1) if length > 1 else slice(None)
                after = np.roll(retained, 1)
                found[length - 1].append(_distinct(keys[wanted]))
        for of_length in found:
            keys = _distinct(_joined(of_length))
            asked = _by_part(keys, parts, key=keys.view(np.int64))
            yield pa.RecordBatch.from_arrays([*asked.columns, pa.array(np.full(len(asked), number))], ["part", "key", "of_block"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        wanted, row, replies = _flat(asked, "key").view(np.uint64), np.repeat(np.arange(len(asked)), _lengths(asked, "key")), []
        for one in (WORD, CONTEXT, FOLLOWER):
            of_kind = held.filter(pc.equal(held.column("kind"), one))
            at, there = find(_flat(of_kind, "key").view(np.uint64), wanted)
            bounds = pa.array(np.searchsorted(row[there], np.arange(len(asked) + 1)), pa.int32())
            replies.append(pa.table({
                "of_block": asked.column("of_block"), "kind": np.full(len(asked), one, np.int32),
                "key": pa.ListArray.from_arrays(bounds, pa.array(wanted[there].view(np.int64))),
                "value": pa.ListArray.from_arrays(bounds, pa.array(_flat(of_kind, "value")[at[there]], pa.float64()))}))
        return pa.concat_tables(replies)

    return (_map_blocks(blocks, ask, "part long, key array<long>, of_block long").groupBy("part").cogroup(packed.groupBy("part"))
            .applyInArrow(answer, "of_block long, kind int, key array<long>, value array<double>"))


def tree_scores(tokens: Tokens, alone: np.ndarray, contexts: tuple[np.ndarray, np.ndarray], followers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The log10 probability of each token after its longest retained context; ``alone`` is that of the empty context.

    ``contexts`` and ``followers`` are sorted keys and their values.
    """
    scores = np.array(alone, np.float64)
    for length in range(1, DEPTH + 1):
        before = sequence_keys(tokens.hashes, length)
        at = np.flatnonzero(tokens.place >= length)
        # Only retained contexts have followers.
        for (keys, values), added in ((contexts, True), (followers, False)):
            wanted = before[at - 1] if added else joined_keys(before[at - 1], before[at])
            # Looked up in order, neighbours in the table are read together.
            order = sorted_order(wanted)
            found, there = find(keys, wanted[order])
            at = at[order[there]]
            scores[at] = values[found[there]] + (scores[at] if added else 0)
    return scores


def score_texts(documents: DataFrame) -> DataFrame:
    """Learn from the texts that are not held out and score all of (doc_id, held_out, text).

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the
    empty context alone) and score (the tree's log10 probability of the text).
    A text's end counts as a token.
    """
    spark, written, grown = documents.sparkSession, [], []
    blocks = settle_and_clean(text_blocks(documents), "text-blocks", written)
    words = settle_and_clean(blocks.select(F.explode(F.arrays_zip("word", "learned")).alias("w")).select("w.*")
                   .groupBy("word").agg(F.sum("learned").alias("times")), "corpus-words", grown)
    texts, tokens = blocks.agg(F.coalesce(F.sum(F.size(F.filter("held_out", lambda h: ~h))), F.lit(0)),
                               F.coalesce(F.sum(F.aggregate("n_words", F.lit(0).cast("long"), lambda a, n: a + n + 1)), F.lit(0))).first()
    parts = tokens // PART_TOKENS + 1
    size, kinds = words.where("times > 0").agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    size, kinds = size + texts, kinds + (texts > 0)

    whole = size + 0.5 * (kinds + 1)
    end = spark.range(1).select(F.lit(int(END.view(np.int64))).alias("word"), F.lit(texts).cast("long").alias("times"))
    tree = grow_tree(blocks, words.unionByName(end).select(F.col("word").alias("key"), "times", ((F.col("times") + 0.5) / whole).alias("chance")), size, parts, grown)
    flags = spark.sparkContext.broadcast([key_flags(tree.where(F.col("kind") == kind), FLAGS) for kind in (CONTEXT, FOLLOWER)])
    counts = words.where("times > 0").select(F.col("word").alias("key"), F.lit(WORD).alias("kind"), F.col("times").cast("double").alias("value"))
    packed = settle_and_clean(_packed(counts.unionByName(tree), parts), "suffix-tree", written)
    delete_settled(spark, grown)

    def score_block(key: tuple, block: pa.Table, counted: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0] for name in block.column_names if name != "block"}

        def entries(kind: int) -> tuple[np.ndarray, np.ndarray]:
            of_kind = counted.filter(pc.equal(counted.column("kind"), kind))
            keys = _flat(of_kind, "key").view(np.uint64)
            order = sorted_order(keys)
            return keys[order], _flat(of_kind, "value")[order]

        words, contexts, followers = (entries(kind) for kind in (WORD, CONTEXT, FOLLOWER))
        found, there = find(words[0], np.asarray(row["word"].values).view(np.uint64))
        times = np.zeros(len(there) + 1, np.int64)
        times[:-1][there] = words[1][found[there]]
        times[-1] = texts
        chances, sums = np.log10((times + 0.5) / whole), []
        for tokens in Tokens.parts(*(row[c] for c in ("held_out", "n_words", "numbers", "word"))):
            alone = chances[tokens.numbers]
            values = (None, times[tokens.numbers] > 0, alone, tree_scores(tokens, alone, contexts, followers))
            sums.append([np.bincount(tokens.text, weights=v, minlength=len(tokens.held_out)) for v in values])
        n_tokens, n_known, base, score = (np.concatenate(x) for x in zip(*sums))
        return pa.table({
            "doc_id": row["doc_id"].values, "held_out": row["held_out"].values, "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64), "train_tokens": np.full(len(score), size, np.int64), "base_score": base, "score": score})

    rounds = min(SCORE_ROUNDS, parts)
    last_blocks = blocks.agg(F.percentile_approx("block", [(n + 1) / rounds for n in range(rounds)])).first()[0] or [0]
    scored, before = [], -1
    for last in sorted(set(last_blocks)):
        some, entries = blocks.where((F.col("block") > before) & (F.col("block") <= last)), []
        needed = settle_and_clean(_needed(some, flags, packed, parts), "block-entries", entries)
        scored.append(settle_and_clean(some.drop("learned").groupBy("block").cogroup(needed.groupBy("of_block"))
                                       .applyInArrow(score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "text-scores"))
        delete_settled(spark, entries)
        before = last
    delete_settled(spark, written)
    return reduce(DataFrame.unionAll, scored)


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table with a fifth of it held out."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    return score_texts(documents.select("doc_id", held_out.alias("held_out"), "text"))
