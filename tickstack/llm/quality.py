"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled statistics; every path from a root to a node
is a rule, a conjunction of threshold conditions.  A lasso logistic regression
over the rules' 0/1 values keeps the few that matter, and those are compiled
into one Spark column expression, so scoring runs without Python.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.tables import free_name, hashed_sample, held_out, read

#: About so many labelled rows are learned from, however many there are.
TRAINING_ROWS = 8_000
TREES, DEPTH, LASSO = 20, 3, 0.003
THRESHOLD = 0.3

Rule = frozenset[tuple[str, bool, float]]


def _measured(docs: DataFrame, kept: list[str], name: str = "_counts") -> DataFrame:
    """The columns ``kept`` and, as ``name``, what the statistics of ``text`` are made of, from one pass per pattern.

    The counts are a generated row, so a filter on the score stays above them;
    below, it would repeat every pattern for every rule that uses it.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    counts = {
        "chars": F.length(text),
        "no_upper": without(r"\p{Lu}++"),
        "no_letter": without(r"\p{L}++"),
        "no_mark": without(r"[^\p{L}\p{N}\s]++"),
        "no_digit": without(r"\p{N}++"),
        "no_line": F.length(F.replace(text, F.lit("\n"), F.lit(""))),
        "spaces": without(r"\S++"),
        "repeats": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s\1(?!\S))")),
    }
    return docs.select(*kept, F.explode(F.array(F.struct(*[c.alias(n) for n, c in counts.items()]))).alias(name))


def text_statistics(counts: Column) -> dict[str, Column]:
    """Statistics of a whole text, none of which grows with its length; all 0 for a NULL or empty text."""
    chars, words = counts["chars"], counts["spaces"] + 1
    letters = chars - counts["no_letter"]
    per = lambda part, whole: F.when(whole == 0, 0.0).otherwise(part / whole)
    return {
        "upper_share": per(chars - counts["no_upper"], letters),
        "mark_share": per(chars - counts["no_mark"], chars),
        "digit_share": per(chars - counts["no_digit"], chars),
        "word_length": per(letters, words),
        "repeat_share": per(counts["repeats"], words),
        "line_share": per(chars - counts["no_line"], words),
    }


@dataclass
class RuleEnsemble:
    """Rules with their weights; a rule is a set of (statistic, is above, threshold) conditions."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: dict[str, Column]) -> Column:
        """Probability of label 1 as one column expression."""
        terms = [F.when(holds(rule, statistics), F.lit(w)).otherwise(0.0) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(self.intercept))))


def holds(rule: Rule, statistics: dict[str, Column]) -> Column:
    return reduce(operator.and_, [statistics[name] > limit if above else statistics[name] <= limit
                                  for name, above, limit in sorted(rule)])


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every distinct path in a printed tree model, from one condition to a whole branch."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
            rules[frozenset(condition for _, condition in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(labelled: DataFrame, label: str) -> RuleEnsemble:
    """Fit on rows of ``text_statistics`` columns and a 0/1 ``label``; keep the sample small.

    With rows of one label only, or none, the score is that label's smoothed share.
    """
    names = list(text_statistics(F.col("_counts")))
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled).persist()
    try:
        ones, total = rows.select(F.sum(label), F.count("*")).first()
        share = ((ones or 0) + 1) / (total + 2)
        if not ones or ones == total:
            return RuleEnsemble(math.log(share / (1 - share)), {})
        forest = RandomForestClassifier(featuresCol="statistics", labelCol=label, numTrees=TREES, maxDepth=DEPTH,
                                        seed=7).fit(rows)
        rules = tree_rules(forest.toDebugString, names)
        if not rules:
            return RuleEnsemble(math.log(share / (1 - share)), {})
        columns = {name: F.col(name) for name in names}
        fired = rows.select(F.col(label), array_to_vector(F.array(
            *[holds(rule, columns).cast("double") for rule in rules])).alias("rules"))
        lasso = LogisticRegression(featuresCol="rules", labelCol=label, elasticNetParam=1.0, regParam=LASSO,
                                   standardization=False).fit(fired)
    finally:
        rows.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learn ``labels.quality`` from the statistics of the labelled ``docs``.

    About ``rows`` labels are drawn by the hash of their ``doc_id``; that bound
    makes them fit to broadcast, so no text is shuffled.
    """
    known = hashed_sample(labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id", rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return fit_rules(_measured(joined, ["quality"]).select(
        F.col("quality").cast("double").alias("label"),
        *[c.alias(name) for name, c in text_statistics(F.col("_counts")).items()]), "label")


def score_quality(docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``quality_pred`` (1 from ``threshold`` on) to the rows of ``docs``.

    NULL and empty texts are scored by statistics of 0.  Columns of these names
    are replaced; all others are kept.
    """
    kept = [c for c in docs.columns if c not in ("quality_score", "quality_pred")]
    counts = free_name(docs, "counts")
    score = model.score(text_statistics(F.col(counts)))
    return (_measured(docs, kept, counts).select(*kept, score.alias("quality_score"))
            .withColumn("quality_pred", (F.col("quality_score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four of five ids."""
    docs = read(spark, data_dir, "documents")
    learned = read(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"), 5))
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, learned))
    return scored.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"),
                         F.col("quality_score").alias("score"), F.col("quality_pred").alias("predicted"))
