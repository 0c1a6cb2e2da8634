"""Toxicity: gradient-boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shared import checkpointed, fold, labelled_sample, read_documents, read_labels

TRAINING_ROWS = 2500  # labelled texts per class
LEXICON_SIZE = 200
STEM_LETTERS = (4, 5, 6, 7)  # word beginnings that catch inflected forms
PARTS = 3  # training texts are rated with lexicons learnt from the other parts
NEAR = 4  # words between an insult and a word that addresses the reader
TOXIC_FROM = 0.7

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split()
)
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*]+[^\W\d_]")
_STRETCHED = re.compile(r"([^\W\d_])\1{3,}")
_CAPITAL = np.fromiter((chr(code).isupper() for code in range(0x110000)), bool)
KNOWN_WORDS = 100_000  # words whose beginnings' odds a task remembers
FEATURES = ("lexicon", "strong", "stems", "distinct", "near_you", "you", "capitals", "marks", "disguised", "words")


def tokens(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _stems(word: str) -> list[str]:
    return [word[:n] + "~" for n in STEM_LETTERS if len(word) > n]


class Mass:
    """How much toxic and other texts use each word and word beginning, and how many texts there are of both."""

    def __init__(self):
        self.terms, self.texts = (Counter(), Counter()), [0, 0]

    def add(self, text: str, toxic: int) -> None:
        seen = Counter(tokens(text))
        for word in list(seen):
            for stem in _stems(word):
                seen[stem] += seen[word]
        total, side = max(20, sum(seen.values())), self.terms[toxic]
        for term, n in seen.items():
            side[term] += min(1.0, 50 * n / total)  # frequent terms of a text count fully, once
        self.texts[toxic] += 1


class Lexicon:
    """Words and word beginnings typical of toxic texts, with their log odds."""

    def __init__(self, learnt: Sequence[Mass]):
        sides = (Counter(), Counter())
        for side, total in enumerate(sides):
            for mass in learnt:
                for term, n in mass.terms[side].items():
                    total[term] += n
        rows = [max(1, sum(mass.texts[side] for mass in learnt)) for side in (0, 1)]
        scores = {}
        for term, mass in sides[1].items():
            odds = np.log((mass / rows[1] + 1e-4) / (sides[0][term] / rows[0] + 1e-3))
            if odds > 1 and mass >= 1:
                scores[term] = (odds * mass, odds)
        best = sorted(scores, key=lambda t: (-scores[t][0], t))[:LEXICON_SIZE]
        self.words = {t: scores[t][1] for t in best if not t.endswith("~")}
        self.stems = {t: scores[t][1] for t in best if t.endswith("~")}
        self.known: dict[str, float] = {}

    def stem_odds(self, word: str) -> float:
        """The highest log odds of a word's beginnings."""
        odds = self.known.get(word)
        if odds is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            odds = self.known[word] = max((self.stems.get(s, 0.0) for s in _stems(word)), default=0.0)
        return odds

    def features(self, text: str) -> list[float]:
        """Dense features of a whole text, all rates: see ``FEATURES``."""
        words = tokens(text)
        n = max(1, len(words))
        hits = [i for i, w in enumerate(words) if w in self.words]
        stems = 0.0
        if self.stems:
            for word, count in Counter(words).items():
                stems += count * self.stem_odds(word)
        you = {i for i, w in enumerate(words) if w in SECOND_PERSON}
        near = sum(1 for i in hits if any(j in you for j in range(i - NEAR, i + NEAR + 1)))
        letters = max(1, sum(map(len, words)))
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        disguised = len(_DISGUISED.findall(text))
        same = codes[1:] == codes[:-1]
        if (same[2:] & same[1:-1] & same[:-2]).any():  # few texts repeat any character four times
            disguised += len(_STRETCHED.findall(text))
        return [
            len(hits) / n,
            sum(self.words[words[i]] for i in hits) / n,
            stems / n,
            float(len({words[i] for i in hits})),
            near / n,
            len(you) / n,
            float(_CAPITAL[codes].sum()) / letters,
            (text.count("!") + text.count("?")) / n,
            disguised / n,
            float(np.log1p(len(words))),
        ]


def rate_toxicity(docs: DataFrame, train: pd.DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text.

    ``train`` has ``text`` and ``label`` (0 or 1) of a bounded sample, plus a
    ``weight`` per row that restores the classes' true shares. Null and empty
    texts are rated like a text without words. Repeated rows each give a row,
    other columns are ignored, and an empty table gives an empty result. With
    fewer than ``PARTS`` texts of a class there is nothing to learn from, and
    every text scores the toxic share of the sample.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = train["label"].value_counts()
    if min(counts.get(0, 0), counts.get(1, 0)) < PARTS:
        share = np.average(train["label"], weights=train["weight"]) if len(train) else 0.0
        return rows.select("doc_id", F.lit(float(share)).alias("score"))
    texts, labels = train["text"].to_numpy(), train["label"].astype(int).to_numpy()
    part = (train.groupby("label").cumcount() % PARTS).to_numpy()  # every part has texts of both classes
    inputs = np.empty((len(train), len(FEATURES)))
    learnt = [Mass() for _ in range(PARTS)]
    for text, label, k in zip(texts, labels, part, strict=True):
        learnt[k].add(text, label)
    for k in range(PARTS):
        lexicon = Lexicon(learnt[:k] + learnt[k + 1 :])
        inputs[part == k] = [lexicon.features(t) for t in texts[part == k]]
    spark = docs.sparkSession
    known = spark.createDataFrame(
        list(zip(inputs.tolist(), labels.astype(float).tolist(), train["weight"].tolist(), part.tolist(), strict=True)),
        "raw array<double>, label double, weight double, part int",
    ).coalesce(1)
    known = checkpointed(known.select(array_to_vector("raw").alias("features"), "label", "weight", "part"))
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, weightCol="weight", seed=7)
    steps = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight", predictionCol="score")
    margin = lambda rated: rated.withColumn("margin", vector_to_array("probability")[1])
    # calibrate on rows that the trees have not seen, then rate with trees of all rows
    unseen = trees.fit(known.where("part > 0")).transform(known.where("part = 0"))
    calibration = steps.fit(margin(unseen).select("margin", "label", "weight"))
    model = trees.fit(known)
    held = spark.sparkContext.broadcast(Lexicon(learnt))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "raw": batch["text"].map(held.value.features)})

    described = rows.mapInPandas(describe, "doc_id bigint, raw array<double>")
    rated = margin(model.transform(described.withColumn("features", array_to_vector("raw"))))
    return calibration.transform(rated).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs, held_out = read_documents(spark, data_dir), fold(F.col("doc_id"), 3) == 1
    labels = read_labels(spark, data_dir).where(F.col("toxic").isNotNull() & ~held_out).select("doc_id", "toxic")
    shares = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    train = labelled_sample(docs.select("doc_id", "text").join(labels, "doc_id"), "toxic", TRAINING_ROWS).orderBy(F.xxhash64("doc_id")).toPandas()
    train = train.rename(columns={"toxic": "label"})
    train["weight"] = train["label"].map(lambda c: float(shares[c])) / train.groupby("label")["label"].transform("size")
    return rate_toxicity(docs, train).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
