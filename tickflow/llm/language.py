"""Language identification with string kernels.

Two texts are as alike as the sets of their letter n-grams (lengths 1 to 3,
presence only) overlap. A text is described by this kernel against a few
landmark texts of every language (Nystroem approximation), and one ridge
regression per language reads its language from that description.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shared import fold, labelled_sample, read_documents

UNKNOWN = "und"
GRAM_BUCKETS = 1 << 18
TRAINING_ROWS = 400  # labelled texts per language
LANDMARKS = 24  # of them, per language
RIDGE = 1e-2
BATCH = 256  # texts per matrix product
_SLICE = 1 << 20  # characters hashed at a time
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def mark_grams(text: str, present: np.ndarray) -> bool:
    """Set the buckets of the text's n-grams in ``present``; False if it has no letter.

    Case is dropped, and every run of other characters counts as one blank.
    """
    found = False
    for at in range(0, len(text), _SLICE):
        points = np.frombuffer(text[at : at + _SLICE].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = _IS_LETTER[points]
        points = np.where(letters, points, np.uint32(32))
        keep = letters.copy()
        keep[1:] |= letters[:-1]
        points = np.concatenate([[32], points[keep], [32]]).astype(np.uint32)
        if not letters.any():
            continue
        found = True
        one = points * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
        three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
        for grams in (one, two, three):
            present[(grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(14)] = True
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    buckets: np.ndarray  # gram buckets that occur in any landmark
    landmarks: np.ndarray  # presence of those buckets (rows) in the landmarks (columns)
    weights: np.ndarray  # from kernel values against the landmarks to one score per language

    def kernel(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Kernel values of the texts against the landmarks, and which texts have letters."""
        marks = np.zeros((len(texts), len(self.buckets)), np.float32)
        sizes, known = np.ones(len(texts), np.float32), np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            present = np.zeros(GRAM_BUCKETS, bool)
            known[i] = mark_grams(text, present)
            marks[i] = present[self.buckets]
            sizes[i] = max(1, np.count_nonzero(present))
        landmarks = self.landmarks.astype(np.float32)
        return marks @ landmarks / np.sqrt(np.outer(sizes, landmarks.sum(axis=0))), known

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        kernel, known = self.kernel(texts)
        scores = kernel @ self.weights
        best = scores.argmax(axis=1)
        score = np.clip((scores[np.arange(len(texts)), best] + 1) / 2, 0, 1)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return names, np.where(known, score, 0.0).astype(float)


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel | None:
    """Fit on labelled texts (those without letters are left out); None without any."""
    usable = [(t, la) for t, la in zip(texts, languages, strict=True) if any(map(str.isalpha, t))]
    if not usable:
        return None
    names = sorted({la for _, la in usable})
    taken: dict[str, int] = dict.fromkeys(names, 0)
    marks = []
    for text, language in usable:
        if taken[language] < LANDMARKS:
            taken[language] += 1
            marks.append(np.zeros(GRAM_BUCKETS, bool))
            mark_grams(text, marks[-1])
    landmarks = np.array(marks).T
    buckets = np.flatnonzero(landmarks.any(axis=1))
    model = LanguageModel(names, buckets, landmarks[buckets], np.empty(0))
    sides = np.vstack([model.kernel([t for t, _ in usable[i : i + BATCH]])[0] for i in range(0, len(usable), BATCH)])
    among = landmarks[buckets].astype(np.float64)
    size = np.sqrt(among.sum(axis=0))
    values, vectors = np.linalg.eigh(among.T @ among / np.outer(size, size))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = sides @ whiten
    wanted = np.where(np.array([la for _, la in usable])[:, None] == np.array(names)[None, :], 1.0, -1.0)
    # rare languages weigh as much as common ones
    share = np.sqrt(1 / np.array([sum(la == o for _, o in usable) for _, la in usable]))[:, None]
    left = (features * share).T @ (features * share) + RIDGE / len(names) * np.eye(features.shape[1])
    model.weights = (whiten @ np.linalg.solve(left, (features * share).T @ (wanted * share))).astype(np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row's whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when there was nothing to learn from. Each row is rated by itself.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at : at + BATCH]
                names, scores = held.value.predict(list(part["text"])) if held.value else (UNKNOWN, 0.0)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names, "score": scores})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(rate, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir)
    sample = labelled_sample(docs.where(fold(F.col("doc_id"), 5) != 0), "lang", TRAINING_ROWS).orderBy("doc_id").toPandas()
    rated = identify_languages(docs, fit_languages(list(sample["text"]), list(sample["lang"])))
    return rated.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")
