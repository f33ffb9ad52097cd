"""Text quality by a sparse ensemble of rules.

Trees fitted to text statistics supply rules, each the conjunction of the
tests on the way to a node; a lasso logistic regression keeps few of them
and weighs them; the weighted rules become one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.llm.corpus import read_corpus, stored, text_slices
from pagepulse.llm.words import lower_ascii, split_words

STATISTICS = [
    "word_count",  # natural logarithm of 1 + the number of words
    "word_length",  # mean bytes of a word
    "capital_share",  # capitals A-Z among letters A-Z and a-z
    "digit_share",  # digits among all bytes
    "symbol_share",  # ASCII characters other than letters, digits, white space and . , ; : ' " ( ) - ? among all bytes
    "symbol_end_share",  # words that end in such a symbol
    "symbol_word_share",  # words that are one such symbol
    "repeat_share",  # words equal to the word before
    "distinct_share",  # distinct words among all, case ignored
    "line_words",  # natural logarithm of 1 + mean words of a line
]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[33:127] = True
_SYMBOL[[c for c in range(128) if chr(c).isalnum() or chr(c) in ".,;:'\"()-?"]] = False


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    data, bounds, row, n = words.data, words.text_starts, words.row, len(texts)
    size = np.diff(bounds)

    def count(flags: np.ndarray) -> np.ndarray:  # flagged bytes of each text
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    def tally(flags: np.ndarray) -> np.ndarray:  # flagged words of each text
        return np.bincount(row[flags], minlength=n)

    symbol = _SYMBOL[data]
    capitals = count((data >= 65) & (data <= 90))
    words.data = lower_ascii(data)
    hashes = words.hashes()
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((hashes, row))
    new = np.ones(len(hashes), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(row[order]) != 0)
    last = words.ends - 1
    return [
        np.log1p(words.counts),
        _share(np.bincount(row, words.ends - words.starts, n), words.counts),
        _share(capitals, capitals + count((data >= 97) & (data <= 122))),
        _share(count((data >= 48) & (data <= 57)), size),
        _share(count(symbol), size),
        _share(tally(symbol[last]), words.counts),
        _share(tally(symbol[last] & (last == words.starts)), words.counts),
        _share(tally(repeats), words.counts),
        _share(np.bincount(row[order][new], minlength=n), words.counts),
        np.log1p(words.counts / (1 + count(data == 10))),
    ]


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """The ``STATISTICS`` of each whole text beside the ``carried`` columns; NULL and empty texts have zeros."""
    schema = T.StructType([docs.schema[x] for x in carried] + [T.StructField(x, T.DoubleType()) for x in STATISTICS])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [_measure(part.column("_measured")) for part in text_slices([batch], "_measured")]
            columns = [pa.array(np.concatenate(x), pa.float64()) for x in zip(*measured)]
            if columns:
                yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in carried), *columns], schema.names)

    return docs.select(*carried, F.col("text").alias("_measured")).mapInArrow(run, schema)


# A test on a statistic: its name, "<=" or ">", and the bound. A rule is a tuple of tests that must all hold.
Test = tuple[str, str, float]
Rule = tuple[Test, ...]


def rule_column(rule: Rule) -> Column:
    """1.0 where all tests of the rule hold, else 0.0."""
    holds = F.lit(True)
    for name, side, bound in rule:
        holds = holds & (F.col(name) <= bound if side == "<=" else F.col(name) > bound)
    return holds.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + rule_column(rule) * weight
        return 1 / (1 + F.exp(-total))


def _tree_rules(node, path: Rule = ()) -> Iterator[Rule]:
    """The rule of every node below the root."""
    if path:
        yield path
    if node.subtreeDepth():
        split = node.split()
        name, bound = STATISTICS[split.featureIndex()], float(split.threshold())
        yield from _tree_rules(node.leftChild(), (*path, (name, "<=", bound)))
        yield from _tree_rules(node.rightChild(), (*path, (name, ">", bound)))


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit rules to rows of ``STATISTICS`` and a 0/1 ``label``.

    Without examples every text scores 0.5; with one label only, all score
    that label's smoothed share.
    """
    counts = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(counts) < 2:
        ones, every = counts.get(1, 0), sum(counts.values())
        return RuleModel(float(np.log((ones + 1) / (every - ones + 1))), {})
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(examples).select(
        F.col("label").cast("double"), "features", *STATISTICS
    ).repartition(4).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=7).fit(rows)
    found = sorted({rule for tree in forest.trees for rule in _tree_rules(tree._java_obj.rootNode())})
    if not found:
        rows.unpersist()
        return RuleModel(float(np.log(counts[1] / counts[0])), {})
    held = rows.select("label", F.array(*map(rule_column, found)).alias("holds"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    fitted = lasso.fit(held.select("label", array_to_vector("holds").alias("features")))
    rows.unpersist()
    weights = {rule: float(w) for rule, w in zip(found, fitted.coefficients.toArray()) if abs(w) > 1e-6}
    return RuleModel(float(fitted.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by the checksum of their id; their labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learn_quality(statistics: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> RuleModel:
    """Fit to the labelled rows outside the held-out third: all of them, or an even sample of about ``most_rows``."""
    marked = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    rows = marked.count()
    if rows > most_rows:  # by a hash of the id, so that a rerun takes the same rows
        kept = int(most_rows / rows * 2**31)
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < kept)
    return fit_rules(statistics.join(marked.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Per document: whether its label was held out, its score (0 to 1) and the predicted label (1 from 0.5 on).

    Only the text is scored. Documents may repeat or lack an id; each row is
    scored for itself.
    """
    statistics = stored(text_statistics(docs, "doc_id"))
    score = learn_quality(statistics, labels, most_rows).score()
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    scored = statistics.select("doc_id", out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_texts(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """The documents whose predicted label is 1, with their columns as they are.

    Columns of ``docs`` must not be named like one of the ``STATISTICS``.
    """
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    model = learn_quality(stored(text_statistics(labelled, "doc_id")), labels, most_rows)
    return text_statistics(docs, *docs.columns).where(model.score() >= 0.5).select(*docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from the labels table and score every document."""
    return score_quality(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
