"""Text quality as a sparse ensemble of rules over a text's statistics.

A small random forest is fitted to labelled documents.  The path to each of its
nodes is a rule, a conjunction of comparisons.  A logistic regression with an L1
penalty weighs the rules and drops most of them (RuleFit: Friedman and Popescu,
2008).  What is left is compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubtally.llm.statistics import SCHEMA, describe
from clubtally.llm.tables import with_text

# Labelled documents that a fit uses at most, taken by a hash of their id.
TRAINING_ROWS = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.0005
SEED = 17

FEATURES = {
    "words": "CAST(n_words AS double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "distinct_words": "n_distinct / greatest(n_words, 1)",
    "double_words": "n_double_words / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class RuleModel:
    """Rules as SQL conditions over ``FEATURES``, with their weights in log odds."""

    intercept: float
    rules: tuple[tuple[str, float], ...] = ()

    def score(self) -> Column:
        """Probability of good quality, from 0 to 1."""
        odds = F.lit(self.intercept)
        for condition, weight in self.rules:
            odds = odds + F.when(F.expr(condition), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def features(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns and the features of each text."""
    kept = docs.select(*columns)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), SCHEMA])
    return with_text(docs, *columns).mapInArrow(describe, schema).select(
        *columns, *(F.expr(e).alias(name) for name, e in FEATURES.items()))


def tree_rules(tree: str) -> set[str]:
    """The conditions on the way to each node, from the printed form of a tree."""
    names, path, found = list(FEATURES), [], set()
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, f"{names[int(m[2])]} {m[3]} {m[4]}D")]
            found.add(" AND ".join(sorted(c for _, c in path)))
    return found


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Learns from at most ``rows`` of the labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Rows without either are
    ignored, and so are documents whose labels disagree.  With one class or none
    the model is constant: the share of good labels, 0.5 without any.
    """
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    sample = assembler.transform(features(known, "label")).checkpoint()
    shares = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(shares) < 2:
        return RuleModel({1.0: 4.0, 0.0: -4.0}.get(next(iter(shares), None), 0.0))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=SEED).fit(
        sample.select("features", "label"))
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    holds = sample.select("label", F.array(*(F.expr(r).cast("double") for r in rules)).alias("rules"))
    from pyspark.ml.functions import array_to_vector
    weighted = LogisticRegression(featuresCol="holds", elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(
        holds.select("label", array_to_vector("rules").alias("holds")))
    weights = weighted.coefficients.toArray().tolist()
    return RuleModel(weighted.intercept, tuple((r, w) for r, w in zip(rules, weights, strict=True) if w))


def score_quality(docs: DataFrame, model: RuleModel, *columns: str) -> DataFrame:
    """The given columns of ``docs`` and ``score``; null and empty texts are scored as texts without words."""
    return features(docs, *columns).select(*columns, model.score().alias("score"))
