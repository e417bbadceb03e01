"""Steps that must not grow faster than the corpus: common shingles in prefixes, and flags of wanted rows."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.llm import jaccard_join
from logweave.llm.tables import flagged, key_flags


def test_shingles_of_many_texts_stay_out_of_prefixes_when_all_buckets_are_full(spark):
    # Made-up texts that share nothing but one passage.
    passage = " ".join(f"common{i}" for i in range(40))
    texts = [(i, f"{passage} " + " ".join(f"rare{i}x{j}" for j in range(60))) for i in range(64)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    full = np.full(jaccard_join.BUCKETS, 5000)
    order = jaccard_join._shingle_order(documents, 4, 85, full)
    prefixes = jaccard_join._prefixes(documents, 4, 85, order)
    assert prefixes.select("mark").distinct().count() == len(texts)
    assert prefixes.groupBy("token").count().agg({"count": "max"}).first()[0] < jaccard_join.COMMON_TEXTS


def test_texts_around_one_passage_that_differ_too_much_do_not_meet_in_pairs(spark):
    # Made-up texts: one passage of 150 words with three words of its own in each text, and one near copy of the first text.
    passage = [f"common{i}" for i in range(150)]
    texts = []
    for i in range(44):
        words = list(passage)
        for k in range(3):
            words[i + 50 * k + 3] = f"own{i}x{k}"
        texts.append((i, " ".join(words)))
    texts.append((44, texts[0][1] + " end"))
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    counts = np.zeros(jaccard_join.BUCKETS, np.int64)
    for row in jaccard_join._describe(documents, 4).where("bucket is not null").collect():
        counts[row["bucket"]] += row["n"]
    order = jaccard_join._shingle_order(documents, 4, 85, counts)
    by_token = Window.partitionBy("token")
    entries = (jaccard_join._prefixes(documents, 4, 85, order).dropDuplicates(["token", "mark"])
               .withColumn("texts", F.count("*").over(by_token)).where("texts > 1").drop("texts")
               .withColumn("component", F.col("mark")).withColumn("main", F.min("mark").over(by_token)))
    met = jaccard_join._meetings(jaccard_join._with_earlier(entries), 85)
    assert met.groupBy("a", "b").agg(F.count("*").alias("common"), F.first("need").alias("need")).where("common >= need").count() >= 1
    # Far fewer rows than there are pairs of texts.
    assert met.count() < len(texts) * (len(texts) - 1) / 2 / 3
    linked = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_documents(documents, 4, 85).collect()}
    assert linked == {i: i % 44 for i in range(45)}


def test_few_other_keys_meet_a_flag_however_many_are_set(spark):
    random = np.random.default_rng(3)
    keys, others = random.integers(-2**63, 2**63, (2, 200_000))
    flags = key_flags(spark.createDataFrame([(k,) for k in keys.tolist()], "key long"))
    assert flagged(flags, keys.view(np.uint64)).all()
    assert flagged(flags, others.view(np.uint64)).mean() < 0.1
