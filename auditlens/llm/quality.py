"""Quality rules: how much more a text reads like trusted documents than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets, one of trusted documents and one of the whole
corpus, give each text a log-likelihood ratio, divided by its length. Texts
below a fixed threshold are rejected, and so are very short and very
repetitive ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text
from auditlens.llm.tables import folded, hash_filter, passes, saved, unfolded

BUCKETS = 1 << 16
#: Counts per bucket, dealt as in the raw corpus, that the trusted side begins with; they keep rare words neutral.
PRIOR = 20
#: Ranges of scores, as parts of 1, that documents are counted in before the threshold is sought.
SCORE_PARTS = 1024
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, score: double>"


def features(each: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all hashed words, then of all word pairs, and the text that each belongs to."""
    pairs, firsts = text.grams(each, starts, 2)
    owners = [np.repeat(np.arange(len(starts) - 1), np.diff(s)) for s in (starts, firsts)]
    return (np.concatenate([text.mixed(each), pairs]) >> np.uint64(48)).astype(np.int64), np.concatenate(owners)


def _counts(batches):
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in text.slices(batch["text"]):
            totals += np.bincount(features(*text.word_hashes(part))[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "count"])


def bucket_totals(docs: DataFrame) -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket."""
    counted = docs.select("text").mapInArrow(_counts, "bucket bigint, count bigint")
    totals = np.zeros(BUCKETS)
    for bucket, count in counted.groupBy("bucket").agg(F.sum("count")).collect():
        totals[bucket] = count
    return totals


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Ids and texts of all documents that are in ``ids``, and of few others. No text moves to another machine for it."""
    own = F.xxhash64(F.col("doc_id").cast("string"))
    return docs.select("doc_id", "text").where(passes(own, hash_filter(ids.select(own.alias("id")), "id")))


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in trusted documents over its share in all documents.

    ``trusted`` has the ids of trusted documents; the raw side counts every document.
    """
    own = bucket_totals(likely_among(docs, trusted).join(trusted, "doc_id", "left_semi"))
    if not own.any():
        return np.zeros(BUCKETS)
    raw = bucket_totals(docs)
    raw = (raw + 0.5) / (raw.sum() + 0.5 * BUCKETS)
    trusted_share = (own + PRIOR * BUCKETS * raw) / (own.sum() + PRIOR * BUCKETS)
    return np.log(trusted_share / raw)


def repeated_in_text(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which hashed values occur more than once in the same text."""
    encoded = pa.array(text.mixed(values + owner.astype(np.uint64) * np.uint64(0x9E3779B1))).dictionary_encode()
    at = text.codes(encoded)
    return np.bincount(at)[at] > 1 if len(at) else np.zeros(0, bool)


def _measures(texts: pa.Array, weights: np.ndarray, window: int = 8) -> pa.Array:
    n = len(texts)
    found, starts = text.words(texts)
    at, n_words = text.codes(found), np.diff(starts)
    chars = pc.utf8_length(found.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)

    runs, firsts = text.grams(at.astype(np.uint64), starts, window)
    owner = np.repeat(np.arange(n), np.diff(firsts))
    begins = (np.arange(len(runs)) - firsts[owner] + starts[owner])[repeated_in_text(runs, owner)]
    covered = np.zeros(len(at) + 1, np.int64)
    np.add.at(covered, begins, 1)
    np.subtract.at(covered, begins + window, 1)
    repeats = text.sums(np.cumsum(covered)[:-1] > 0, starts)

    lists = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(lists).dictionary_encode()
    holder = np.repeat(np.arange(n), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)), 0).to_numpy(zero_copy_only=False)
    code = text.codes(lines)
    kept = worded[code]
    pair = holder[kept] * (len(worded) + 1) + code[kept]
    distinct = np.unique(pair) // (len(worded) + 1)
    again = np.bincount(holder[kept], minlength=n) - np.bincount(distinct, minlength=n)

    bucket, reader = features(text.hashes(pc.ascii_lower(found.dictionary))[at], starts)
    ratio = np.bincount(reader, weights[bucket], n) / np.maximum(np.bincount(reader, minlength=n), 1)
    bytes_at, raw = text.bounds(texts), text.data(texts)
    return text.struct({"n_words": n_words, "word_chars": text.sums(chars[at], starts), "n_symbols": text.sums(SYMBOLS[raw], bytes_at), "n_dup_lines": again, "n_repeat_words": repeats, "score": ratio})


def measures(column: Column | str, weights: np.ndarray) -> Column:
    """Counts and the length-normalised log-likelihood ratio of each text; a null text counts as empty."""

    @arrow_udf(MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        return text.by_slices(lambda part: _measures(part, weights))(texts)

    return measure(column)


def base_failed(m: Column) -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated runs of eight words."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()


def poor_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as poor and never as good."""
    return labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("best")).where("best = 0").select("doc_id")


def dividing_score(scores: DataFrame, n_good: int, n_poor: int) -> float:
    """The score with the smallest sum of the share of good documents below it and the share of poor ones from it on.

    It lies halfway between the scores next to it. A few wrong labels add the
    same errors to all thresholds between the two groups, so they hardly move it.
    ``scores`` has ``score`` and whether it is of a ``good`` document. They are
    summed up in narrow ranges first, so that no task sorts all of them.
    """
    each = scores.groupBy("score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"))
    each = each.withColumn("part", F.floor(F.col("score") * SCORE_PARTS))
    lower = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = each.groupBy("part").agg(F.sum("good").alias("g"), F.sum("poor").alias("p"))
    before = before.select("part", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_before") for c in ("g", "p")])
    within = Window.partitionBy("part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    good, poor = (F.col(f"{c[0]}_before") + F.coalesce(F.sum(c).over(within), F.lit(0)) for c in ("good", "poor"))
    best = each.join(before, "part").select((good / n_good - poor / n_poor).alias("errors"), "score").agg(F.min(F.struct("errors", "score"))["score"]).first()[0]
    below = scores.where(F.col("score") < best).agg(F.max("score")).first()[0]
    return (best + (best if below is None else below)) / 2


def lowest_but(scores: DataFrame, n: int, share: float) -> float:
    """The score that all but ``share`` of ``n`` documents reach, between its two neighbours."""
    at = share * (n - 1)
    near = [r.score for r in scores.select("score").orderBy("score").offset(int(at)).limit(2).collect()]
    return near[0] + (near[-1] - near[0]) * (at % 1)


def quality_model(docs: DataFrame, labels: DataFrame, share: float = 0.001) -> tuple[np.ndarray, float]:
    """Bucket weights, and the score that divides trusted documents from poor ones.

    Every labelled document counts. Half of the trusted ones teach the weights.
    The other half, which these have not seen, and all documents labelled as poor
    set the threshold. Without poor ones it is the score that all but ``share`` of
    trusted documents reach. Without trusted ones every text scores 0 and the threshold is 0.
    """
    trusted = trusted_ids(labels)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    weights = bucket_weights(docs, trusted.where(half == 0))
    marked = trusted.where(half == 1).withColumn("good", F.lit(True)).unionByName(poor_ids(labels).withColumn("good", F.lit(False)))
    unseen = saved(likely_among(docs, marked).select("doc_id", measures("text", weights).alias("m")).join(marked, "doc_id").select("good", "m"), "labelled")
    scores = unseen.where(~base_failed(F.col("m"))).select("good", "m.score")
    n_good, n_poor = scores.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not n_good:
        return weights, 0.0
    return weights, dividing_score(scores, n_good, n_poor) if n_poor else lowest_but(scores, n_good, share)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and ``score``.

    A null text has no words and fails. Rows that repeat an id are judged each on its own.
    """
    weights, threshold = quality_model(docs, labels)
    judged = docs.select("doc_id", measures("text", weights).alias("m"))
    failed = base_failed(F.col("m"))
    counts = [F.col(f"m.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("m.score") >= threshold)).alias("kept"), F.col("m.score").alias("score"))


def without_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``quality_verdicts`` rejects. All columns stay as they are."""
    weights, threshold = quality_model(docs, labels)
    judged = docs.select(folded(docs), measures("text", weights).alias("m"))
    return unfolded(judged.where(~base_failed(F.col("m")) & (F.col("m.score") >= threshold)), docs)
