"""Language identification in two steps: first the language family, then the language within it.

Languages of one family share much of their spelling, so telling them apart is a task of its own.
In each step, linear support vector machines compare the classes one versus one, and the class
with most wins is taken.  Their features are counts of hashed letter triples over the whole text.
The languages are those that the training rows name.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chatpulse.llm.svm import bounded_sample, remainder, train_svm
from chatpulse.llm.textarrays import ALPHANUMERIC, LOWER, slices, utf8, with_result

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 600

# Families of common languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_FEATURES = 4096
_SCALE = 30.0  # brings the features, which add up to this, to a size that suits the machines
_DIGITS = np.array([48 <= b <= 57 for b in range(256)])
_LETTERS = np.where(ALPHANUMERIC & ~_DIGITS, LOWER, 32).astype(np.uint32)
_RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of each byte of all texts, and where each text starts.

    A triple reaches from a text's end into the next one, so the last two bytes of a text have
    feature `_FEATURES`, which has no weight.
    """
    data, offsets = utf8(texts)
    letters = _LETTERS[data]
    feature = np.full(len(letters), _FEATURES, np.int32)
    if len(letters) > 2:
        mixed = letters[:-2] * np.uint32(2654435761) + letters[1:-1] * np.uint32(2246822519) + letters[2:] * np.uint32(3266489917)
        feature[:-2] = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(20)
        for back in (1, 2):
            feature[np.maximum(offsets[1:][offsets[1:] > 0] - back, 0)] = _FEATURES
    return feature, offsets


def _counts(texts: pa.Array) -> np.ndarray:
    feature, offsets = _triples(texts)
    rows = np.zeros((len(texts), _FEATURES), np.float32)
    for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        rows[k] = np.bincount(feature[a:b], minlength=_FEATURES + 1)[:_FEATURES] * (_SCALE / max(b - a, 1))
    return rows


class _Duels:
    """One machine for each pair of classes."""

    def __init__(self, names: list[str], rows: np.ndarray, labels: np.ndarray):
        self.names, self.pairs = names, list(combinations(range(len(names)), 2))
        self.weights = []
        for a, b in self.pairs:
            own = (labels == names[a]) | (labels == names[b])
            weights = train_svm(rows[own], labels[own] == names[a], cost=10.0)
            # The feature without weight stands between the others and the bias.
            self.weights.append((np.append(weights[:-1], 0.0).astype(np.float32) * _SCALE, float(weights[-1])))

    def decide(self, feature: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class of each text and how clearly it beat its closest rival, 0.5 to 1."""
        n = len(offsets) - 1
        wins, closest = np.zeros((n, len(self.names))), np.full((n, len(self.names)), np.inf)
        for (a, b), (weights, bias) in zip(self.pairs, self.weights, strict=True):
            sums = np.concatenate([[0.0], np.cumsum(weights[feature], dtype=np.float64)])
            margin = np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1) + bias
            for k, own in ((a, margin), (b, -margin)):
                wins[:, k] += own > 0
                closest[:, k] = np.minimum(closest[:, k], own)
        best = np.argmax(wins + np.tanh(np.minimum(closest, 50)) / 4, axis=1)
        with np.errstate(over="ignore"):
            clear = 1 / (1 + np.exp(-3 * closest[np.arange(n), best]))
        return best, clear


class LanguageModel:
    """Machines for the families and for the languages of each family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        families = np.array([_FAMILY_OF.get(name, name) for name in languages.tolist()], object)
        self.families = _Duels(sorted(set(families)), rows, families)
        self.languages = [
            _Duels(sorted(set(languages[families == name])), rows[families == name], languages[families == name])
            for name in self.families.names
        ]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        feature, offsets = _triples(texts)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if self.families.names:
            family, clear = self.families.decide(feature, offsets)
            for k, inner in enumerate(self.languages):
                language, clear_inside = inner.decide(feature, offsets)
                own = family == k
                names[own] = np.array(inner.names, object)[language[own]]
                scores[own] = (clear * clear_inside)[own]
        data = utf8(texts)[0]
        plain = (data | 32) - 97 < 26  # ASCII letters; unsigned numbers wrap around
        some = np.diff(np.concatenate([[0], np.cumsum(plain)])[offsets]) > 0
        for k in np.flatnonzero(~some).tolist():
            if not any(c.isalpha() for c in texts[k].as_py() or ""):
                names[k], scores[k] = UNKNOWN, 0.0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], _RESULT.names)


def train_language_model(rows: DataFrame, text: str, lang: str, key: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about `per_language` rows of each language; only their feature counts are collected."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                bodies = [row.tobytes() for row in _counts(part.column("text")).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(bodies, pa.binary())], ["lang", "counts"])

    named = rows.filter(F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), key.alias("key"))
    sample = bounded_sample(named, "lang", F.col("key"), per_language).select("lang", "text")
    found = sorted(sample.mapInArrow(count, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts, np.float16) for r in found], np.float32).reshape(-1, _FEATURES)
    return LanguageModel(counts, np.array([r.lang for r in found], object))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> tuple[DataFrame, str]:
    """`docs` with one struct column more (its name is returned too): lang_pred and score.

    Null texts and texts without a letter are `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_result(docs, text, _RESULT, lambda part: shared.value.predict(part))


def held_out(doc_id: str) -> Column:
    """Documents whose language the model never learns from."""
    return F.coalesce(remainder(doc_id, 3) == 1, F.lit(False))


def predict_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: held_out, lang_pred and score, by a model of the other documents."""
    model = train_language_model(docs.filter(~held_out(doc_id)), text, lang, F.col(doc_id))
    found, name = identify(docs.select(doc_id, text), model, text)
    return found.select(doc_id, held_out(doc_id).alias("held_out"), f"{name}.*")


def keep_known_languages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    wanted: Sequence[str] = (),
    min_score: float = 0.0,
) -> DataFrame:
    """`docs` without those that have no language: null texts and texts without letters.

    With `wanted`, only documents predicted to be in one of these languages stay; `min_score` also
    drops those whose prediction is less certain.  Where no document names its language there is
    nothing to learn, and only texts without letters go.
    """
    model = train_language_model(docs.filter(~held_out(doc_id)), text, lang, F.col(doc_id))
    if not model.families.names:
        if wanted:
            raise ValueError(f"no language can be told apart: {lang} is always null")
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    found, name = identify(docs, model, text)
    language = F.col(name).lang_pred
    kept = (language != UNKNOWN) & (F.col(name).score >= min_score)
    return found.filter(kept & language.isin(list(wanted)) if wanted else kept).drop(name)
