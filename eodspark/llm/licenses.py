"""Licence notices in documents, by paragraph.

A multinomial logistic regression over word n-grams tells licence families and
an unknown class apart. It is trained on known notices, whole and in parts, and
on text that only resembles them; an L1 penalty keeps few n-grams. A second,
one-dimensional regression over held-out windows turns the lead over the
unknown class into a calibrated probability. A family found is confirmed if
the paragraph shares enough word pairs with one of the family's templates.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm.license_texts import OTHER, OTHER_LICENSES, TEMPLATES

UNKNOWN = "unknown"
# Words of a training window, and every how many words one begins.
WINDOW, STRIDE = 12, 3
LEAST_PROBABILITY = 0.5
# Share of the shorter one's word pairs that paragraph and template have in
# common, and how many pairs that must be.
LEAST_OVERLAP, LEAST_PAIRS = 0.6, 2
# Words that say nothing about a licence on their own.
COMMON = set("a an and any are as at be by can for from has have he his if in is it may must no not of on or our shall "
             "that the their there these this to under was we were which who will with without you your".split())
# Where a paragraph ends: at a blank line, after a line that closes with anything
# but a letter, digit, comma, hyphen or opening bracket, and after one too long to
# be wrapped. Other lines go on in the next.
PARAGRAPH_END = r"\n(?:[ \t\r]*\n\s*|(?<=[^\p{L}\p{N},\-(\s][ \t\r]{0,3}\n)|(?<=[^\n]{120}\n))"
# Between words: signs of ASCII and Latin-1, general and CJK punctuation.
_NOT_WORD = r"[\x00-/:-@\[-`{-\u00BF\u2000-\u206F\u3000-\u303F]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NOT_WORD), "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def _tokens(text: str) -> list[str]:
    return [word for word in re.split(r"[\W_]+", text.lower()) if word]


def _table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small table given as text, without a Python task."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _common(word: str) -> bool:
    return word in COMMON or word.isdecimal()


class LicenseModel:
    """Weights per n-gram and class, and the calibration of the lead."""

    def __init__(self, families: list[str], bias: list[float], weights: dict[str, list[float]],
                 calibration: tuple[float, float]):
        self.families, self.bias, self.weights, self.calibration = families, bias, weights, calibration
        self.anchors = sorted(word for word in {word for gram in weights for word in gram.split()} if not _common(word))

    def with_lead(self, rows: DataFrame, grams: Column, least: float = float("-inf")) -> DataFrame:
        """``rows`` with ``found``: the likeliest family and its lead over the
        unknown class, if that is at least ``least``; other rows go. Each step
        is a column of its own, and rows are chosen by exploding a list of one
        or none, so that Spark does not compute a step again for each use."""
        table = F.from_json(F.lit(json.dumps(self.weights)), "map<string, array<double>>")
        known = F.array_intersect(grams, F.array(*map(F.lit, self.weights)))
        logits = F.aggregate(F.transform("known", lambda gram: F.try_element_at(table, gram)),
                             F.array(*map(F.lit, self.bias)), lambda total, row: F.zip_with(total, row, lambda a, b: a + b))
        last = len(self.families) - 1
        best = F.array_max(F.array(*(F.struct((F.get("logits", F.lit(k)) - F.get("logits", F.lit(last))).alias("lead"),
                                              F.lit(self.families[k]).alias("family")) for k in range(last))))
        return rows.withColumn("known", known).withColumn("logits", logits).withColumn(
            "found", F.explode(F.filter(F.array(best), lambda family: family["lead"] >= least)))

    def probability(self, lead: Column) -> Column:
        slope, bias = self.calibration
        return 1 / (1 + F.exp(-(lead * slope + bias)))


def _grams(words: Column) -> Column:
    """Words and word pairs, without those made of common words only."""
    common = F.array(*map(F.lit, sorted(COMMON)))
    return F.concat(F.array_except(words, common), _pairs(words))


def fit(spark: SparkSession) -> LicenseModel:
    """Train on the bundled texts. Windows at odd places train the classes;
    the others, which it has not seen, calibrate."""
    families = [*TEMPLATES, UNKNOWN]
    rows = []
    for label, texts in enumerate([*TEMPLATES.values(), OTHER + OTHER_LICENSES]):
        for text in texts:
            listed = _tokens(text)
            starts = range(0, max(1, len(listed) - WINDOW + STRIDE), STRIDE)
            rows += [{"label": label, "held": n % 2, "words": listed[at:at + WINDOW]} for n, at in enumerate(starts)]
            rows += [{"label": label, "held": 0, "words": listed}]
    # A text with none of the n-grams is unknown.
    rows += [{"label": len(TEMPLATES), "held": held, "words": []} for held in (0, 1) for _ in range(20)]
    texts = (_table(spark, rows, "label: double, held: int, words: array<string>")
             .select("label", "held", _grams(F.col("words")).alias("grams")).coalesce(1).cache())
    counts = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2).fit(texts)
    train = counts.transform(texts.filter("held = 0"))
    classes = LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=60, standardization=False).fit(train)
    table = classes.coefficientMatrix.toArray().T
    weights = {gram: row.round(4).tolist() for gram, row in zip(counts.vocabulary, table)
               if abs(row).max() > 1e-4 and not all(map(_common, gram.split()))}
    model = LicenseModel(families, classes.interceptVector.toArray().tolist(), weights, (1.0, 0.0))
    held = (model.with_lead(texts, F.col("grams"))
            .select((F.col("label") < len(TEMPLATES)).cast("double").alias("label"),
                    array_to_vector(F.array("found.lead")).alias("features")))
    line = LogisticRegression(regParam=0.01).fit(held)
    model.calibration = (float(line.coefficients[0]), float(line.intercept))
    texts.unpersist()
    return model


def _overlap(pairs: Column, family: Column) -> Column:
    """Largest overlap with a template of the family."""
    table = {name: [list(map(" ".join, zip(listed, listed[1:]))) for listed in map(_tokens, texts)]
             for name, texts in TEMPLATES.items()}
    templates = F.try_element_at(F.from_json(F.lit(json.dumps(table)), "map<string, array<array<string>>>"), family)
    own = F.array_distinct(pairs)

    def share(template: Column) -> Column:
        both = F.size(F.array_intersect(own, template))
        return F.when(both >= LEAST_PAIRS, both / F.least(F.size(own), F.size(F.array_distinct(template)))).otherwise(0.0)

    return F.coalesce(F.array_max(F.transform(templates, share)), F.lit(0.0))


def scan(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, overlap, confirmed, text): one
    row per paragraph that the classifier takes for a licence notice.

    Paragraphs are counted from 0 and end as ``PARAGRAPH_END`` says, so that a
    notice wrapped over several lines is one. One without any word of the model's
    n-grams has no evidence for a family and is unknown, so only texts and
    paragraphs with such a word are scored. Null and empty texts yield no
    rows; repeated documents repeat theirs; other columns are not read.
    """
    anchors = F.array(*map(F.lit, model.anchors))
    paragraphs = (documents.select("doc_id", "text").filter(F.arrays_overlap(words(F.col("text")), anchors))
                  .select("doc_id", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text"))
                  .withColumn("words", words(F.col("text"))).filter(F.arrays_overlap("words", anchors)))
    slope, bias = model.calibration
    least = (math.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY)) - bias) / slope
    return (model.with_lead(paragraphs, _grams(F.col("words")), least)
            .withColumn("probability", model.probability(F.col("found.lead")))
            .withColumn("overlap", _overlap(_pairs(F.col("words")), F.col("found.family")))
            .select("doc_id", "paragraph", "found.family", "probability", "overlap",
                    (F.col("overlap") >= LEAST_OVERLAP).alias("confirmed"), "text"))
