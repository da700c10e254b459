"""Toxicity of texts by a string-kernel support vector machine that sees through disguised insults.

The kernel compares two words by the triples of letters they have in common in the same order,
with up to two letters between; each letter skipped halves the weight.  So "idiot" stays close to
"idxiot", and "i.d.i.o.t" or "i d i o t" equal it, since punctuation inside words is dropped and
single letters in a row are joined.

Labels belong to whole texts, while an insult is one word.  Training therefore starts with the words
whose letters hardly occur in clean texts, fits a machine that separates them, plain and disguised,
from words of clean texts, and repeats: the clean words that it finds worst are added, and suspects
go whose like stands in clean texts too.  The machine works on a Nystroem map: kernel values against
landmark words, whitened.  As the kernel is a sum over letter triples, the trained machine folds into one
weight per triple, and scoring a text costs the same however many landmarks there are.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chatpulse.llm.svm import bounded_sample, remainder, train_svm
from chatpulse.llm.textarrays import (
    ALPHANUMERIC,
    LOWER,
    NOT_SPACE,
    byte_values,
    span_hashes,
    utf8,
    with_result,
    word_bounds,
)

SAMPLE_PER_LABEL = 1000
SAMPLE_CHARS = 20_000  # longer texts are scored, but not learned from
LANDMARKS = 250
ROUNDS = 4

_FEATURES = 1 << 16
_GAPS = [(a, b, 0.5 ** (a + b - 2)) for a in (1, 2, 3) for b in (1, 2, 3)]
_RESULT = StructType([StructField("score", DoubleType())])


_BEGINNINGS = range(5, 11)  # bytes, with the leading space
_DOUBT = 5  # clean texts with the same beginning that are assumed besides, so that rare ones tell little
_CLEAN_WEIGHT = 5
_SHORT = 6  # letters, with the leading space
_MOST_WORDS = 1500  # of each sort that a machine is fitted on
_ALIKE = 0.7  # kernel value from which two words count as forms of one
_AT_ONCE = 100  # words whose feature vectors are held at once


def _disguise(word: str, rng: np.random.Generator) -> str:
    """The word with a random letter put in, as people do to get past a filter."""
    at = int(rng.integers(1, max(len(word), 2)))
    return word[:at] + "abcdefghijklmnopqrstuvwxyz"[rng.integers(26)] + word[at:]


def _disguised(words: list[str], in_texts: Counter, n: int, rng: np.random.Generator) -> list[str]:
    """`n` disguised words; those of many texts are drawn more often."""
    share = np.array([in_texts[word] for word in words], float)
    return [_disguise(words[k], rng) for k in rng.choice(len(words), n, p=share / share.sum())]


def _without_copies(texts: pa.Array) -> np.ndarray:
    """Texts that share less than half of their word pairs with earlier ones.

    Else a harmless word of a toxic text with many copies would look like a sign of toxicity.
    """
    seen: set[tuple[str, str]] = set()
    fresh = []
    for k, text in enumerate(texts.to_pylist()):
        words = (text or "").split()
        pairs = set(zip(words, words[1:], strict=False))
        if 2 * len(pairs & seen) <= len(pairs):
            fresh.append(k)
            seen |= pairs
    return np.array(fresh, np.int64)


class _Words:
    """All words of some texts: their letters in one array, each word led by a space."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        starts, ends, firsts = word_bounds(data, offsets, NOT_SPACE)
        sums = np.concatenate([[0], np.cumsum(ALPHANUMERIC[data])])
        sizes = sums[ends] - sums[starts]
        doc = np.repeat(np.arange(len(texts)), np.diff(firsts))
        starts, doc, sizes = starts[sizes > 0], doc[sizes > 0], sizes[sizes > 0]
        # A single letter after a single letter of the same text goes on with the same word.
        joined = np.zeros(len(sizes), bool)
        joined[1:] = (sizes[1:] == 1) & (sizes[:-1] == 1) & (doc[1:] == doc[:-1])
        self.doc = doc[~joined]
        heads = starts[~joined]
        letters = np.flatnonzero(ALPHANUMERIC[data])
        self.starts = np.searchsorted(letters, heads) + np.arange(len(heads))
        self.letters = np.full(len(letters) + len(heads), 32, np.uint8)
        inside = np.ones(len(self.letters), bool)
        inside[self.starts] = False
        self.letters[inside] = LOWER[data[letters]]
        self.word = np.cumsum(~inside, dtype=np.int32) - 1
        size = np.diff(np.append(self.starts, len(self.letters)))
        # Length of the word's own feature vector if no triple occurs in it twice.  Short words count
        # as longer than they are: the few triples of "lo" must not make it equal to "loser".
        square = sum(np.maximum(np.maximum(size, _SHORT) - a - b, 0) * w * w for a, b, w in _GAPS)
        self.norm = np.sqrt(np.maximum(square, 1))

    def triples(self):
        """For each pair of gaps: feature at each position, whether it stays in a word, its weight."""
        letters = self.letters.astype(np.uint32)
        x, y, z = (letters * np.uint32(k) for k in (2654435761, 2246822519, 3266489917))
        inside = {d: self.word[d:] == self.word[:-d] for d in range(2, 7)}
        for a, b, weight in _GAPS:
            n = len(letters) - a - b
            if n > 0:
                mixed = x[:n] + y[a : a + n] + z[a + b :]
                yield (mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(16), inside[a + b], weight

    def weigh(self, table: np.ndarray) -> np.ndarray:
        """Each word's normalised sum of the weights that `table` gives its triples."""
        total = np.zeros(len(self.letters), np.float32)
        for feature, inside, weight in self.triples():
            total[: len(feature)] += table[feature] * inside * np.float32(weight)
        return np.add.reduceat(total, self.starts) / self.norm if len(self.starts) else np.zeros(0)

    def vectors(self) -> np.ndarray:
        """Normalised feature vectors; for few words, as each has a row of all features."""
        rows = np.zeros((len(self.starts), _FEATURES), np.float32)
        for feature, inside, weight in self.triples():
            at = np.flatnonzero(inside)
            np.add.at(rows, (self.word[at], feature[at]), np.float32(weight))
        rows /= self.norm[:, None].astype(np.float32)
        return rows

    def text(self, word: int) -> str:
        end = self.starts[word + 1] if word + 1 < len(self.starts) else len(self.letters)
        return self.letters[self.starts[word] + 1 : end].tobytes().decode()

    def worst(self, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The highest score of each of `n` texts and the word that has it (-1 without words)."""
        best, which = np.full(n, -np.inf), np.full(n, -1)
        order = np.argsort(scores, kind="stable")
        best[self.doc[order]], which[self.doc[order]] = scores[order], order
        return best, which


def _products(words: list[str], others: list[str]) -> np.ndarray:
    """Kernel values of `words` (rows) against `others` (columns)."""
    parts = []
    for k in range(0, len(others), _AT_ONCE * 5):
        basis = _Words(pa.array(others[k : k + _AT_ONCE * 5])).vectors().T
        parts.append(np.concatenate([_Words(pa.array(words[i : i + _AT_ONCE])).vectors() @ basis for i in range(0, len(words), _AT_ONCE)]))
    return np.concatenate(parts, axis=1)


def _telling(suspects: list[str], in_toxic: Counter, clean: list[str], in_clean: Counter) -> list[str]:
    """Suspects whose like stands in many more toxic texts than clean ones."""
    toxic = (_products(suspects, suspects) > _ALIKE) @ np.array([in_toxic[word] for word in suspects])
    if clean:
        toxic = toxic - _CLEAN_WEIGHT * ((_products(suspects, clean) > _ALIKE) @ np.array([in_clean[word] for word in clean]))
    return [word for word, more in zip(suspects, toxic.tolist(), strict=True) if more > 0]


class ToxicityModel:
    """One weight per letter triple, and the curve from the worst word's margin to a probability."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, landmarks: int = LANDMARKS, rounds: int = ROUNDS):
        self.table, self.slope, self.middle = np.zeros(_FEATURES, np.float32), 1.0, np.inf
        fresh = _without_copies(texts)
        texts, toxic = texts.take(pa.array(fresh)), toxic[fresh]
        if toxic.all() or not toxic.any():
            return  # nothing to tell apart: every score is 0
        words, rng = _Words(texts), np.random.default_rng(0)
        scores = self._first_guess(words, toxic)
        clean = np.flatnonzero(~toxic[words.doc])
        best, worst = words.worst(scores, len(toxic))
        innocent = ~toxic & (worst >= 0)
        # All words of toxic texts that stand out against the worst words of clean ones.
        usual_worst = np.quantile(best[innocent], 0.98) if innocent.any() else -np.inf
        suspects = np.flatnonzero(toxic[words.doc] & (scores > usual_worst))
        in_texts = Counter(word for _, word in {(words.doc[k], words.text(k)) for k in suspects.tolist()})
        if not in_texts:
            return
        guilty = sorted(in_texts, key=lambda word: (-in_texts[word], word))[:_MOST_WORDS]
        others = self._some(words, rng.choice(clean, min(len(clean), _MOST_WORDS), replace=False), rng)
        for _ in range(rounds):
            in_clean = Counter(words.text(k) for k in worst[innocent].tolist())
            hard = [word for word, _ in in_clean.most_common(_MOST_WORDS)]
            guilty = _telling(guilty, in_texts, hard, in_clean)
            if not guilty:
                return
            disguised = _disguised(guilty, in_texts, _MOST_WORDS, rng)
            others = list(dict.fromkeys(hard + others))
            chosen = guilty[: landmarks // 4] + disguised[: landmarks // 4] + others[: landmarks // 2]
            self.table = self._fit(guilty + disguised, others, chosen)
            scores = words.weigh(self.table)
            _, worst = words.worst(scores, len(toxic))
        margin, _ = words.worst(scores, len(toxic))
        # Toxic texts count a second time with their insult disguised anew.
        again = _disguised(guilty, in_texts, int(toxic.sum()), rng)
        margin = np.concatenate([margin, _Words(pa.array(again)).weigh(self.table)])
        self._calibrate(margin, np.append(toxic, np.ones(len(again), bool)))

    @staticmethod
    def _some(words: _Words, which: np.ndarray, rng: np.random.Generator) -> list[str]:
        """Different words among `which`, in random order, the most frequent ones surely."""
        counts = Counter(words.text(k) for k in rng.permutation(which).tolist())
        return [str(w) for w in rng.permutation([w for w, _ in counts.most_common(_MOST_WORDS)])]

    @staticmethod
    def _first_guess(words: _Words, toxic: np.ndarray) -> np.ndarray:
        """Per word, how far its letters belong to toxic texts, from 0 to 2.

        That is the share of toxic texts among those with the same beginning, for the most telling
        beginning, plus the same share for each four letters in a row, averaged over the word.
        """
        values = byte_values(words.letters)
        sizes = np.diff(np.append(words.starts, len(words.letters)))
        as_many = toxic.sum() / (~toxic).sum()  # brings both kinds to the same number of texts

        def share(starts: np.ndarray, length: int, doc: np.ndarray) -> np.ndarray:
            _, which = np.unique(span_hashes(values, starts, starts + length), return_inverse=True)
            kinds = int(which.max(initial=0)) + 1
            pairs = np.unique(doc * np.int64(kinds) + which)
            seen = np.zeros((2, kinds))
            np.add.at(seen, (toxic[pairs // kinds].astype(int), pairs % kinds), 1)
            return (seen[1] / (seen[1] + seen[0] * as_many + _DOUBT))[which]

        beginning = np.zeros(len(words.starts))
        for n in _BEGINNINGS:
            own = np.flatnonzero(sizes >= n)
            beginning[own] = np.maximum(beginning[own], share(words.starts[own], n, words.doc[own]))
        letters = np.zeros(len(words.letters))
        own = np.flatnonzero(words.word[:-3] == words.word[3:])
        letters[own] = share(own, 4, words.doc[words.word[own]])
        return beginning + np.add.reduceat(letters, words.starts) / np.maximum(sizes - 3, _SHORT - 3)

    @staticmethod
    def _fit(guilty: list[str], innocent: list[str], landmarks: list[str]) -> np.ndarray:
        basis = _Words(pa.array(sorted(set(landmarks)))).vectors()
        values, axes = np.linalg.eigh(basis @ basis.T)
        kept = values > 1e-4 * values[-1]
        whiten = axes[:, kept] / np.sqrt(values[kept])
        samples = guilty + innocent
        against = [
            _Words(pa.array(samples[k : k + _AT_ONCE])).vectors() @ basis.T for k in range(0, len(samples), _AT_ONCE)
        ]
        weights = train_svm(np.concatenate(against) @ whiten, np.arange(len(samples)) < len(guilty))
        return (basis.T @ (whiten @ weights[:-1])).astype(np.float32)

    def _calibrate(self, margin: np.ndarray, toxic: np.ndarray) -> None:
        """Put one half where the fewest training texts fall on the wrong side.

        Clean texts are many times as frequent as in the sample, so each counts for several; twice as many,
        since toxic ones come in two forms.
        """
        order = np.argsort(margin)
        margin, toxic = margin[order], toxic[order]
        # If all up to here count as clean:
        wrong = np.cumsum(toxic) + 2 * _CLEAN_WEIGHT * ((~toxic).sum() - np.cumsum(~toxic))
        best = np.flatnonzero(wrong == wrong.min())
        cut = best[len(best) // 2]
        self.middle = float((margin[cut] + margin[min(cut + 1, len(margin) - 1)]) / 2)
        self.slope = 4.0 / max(float(np.std(margin[np.isfinite(margin)])), 1e-6)

    def predict(self, texts: pa.Array) -> np.ndarray:
        words = _Words(texts)
        margin = np.full(len(texts), -np.inf)
        np.maximum.at(margin, words.doc, words.weigh(self.table))
        if not np.isfinite(self.middle):
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(np.clip(self.slope * (self.middle - margin), -30, 30)))


def held_out(doc_id: str) -> Column:
    """Documents whose labels the model never learns from."""
    return F.coalesce(remainder(doc_id, 5) == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on about `per_label` labelled texts of each kind, up to 20,000 characters long each.

    The labels are sampled first, so the join with the documents gets a few thousand rows.
    """
    labelled = labels.filter(~held_out(doc_id)).select(F.col(doc_id).alias("id"), (F.col(label) == 1).alias("toxic"))
    sample = bounded_sample(labelled, "toxic", F.col("id"), per_label)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter(F.length("text") <= SAMPLE_CHARS)
    rows = sorted(texts.join(F.broadcast(sample), "id").collect(), key=lambda r: r.id)
    return ToxicityModel(pa.array([r.text for r in rows], pa.string()), np.array([r.toxic for r in rows], bool))


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """One row per document: held_out, score (0 to 1) and predicted (1 from a half).

    Only the text decides a score.  Null texts and texts without letters or digits score near 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity_model(docs, labels, doc_id, text, label))
    found, name = with_result(
        docs.select(doc_id, text), text, _RESULT, lambda part: pa.StructArray.from_arrays([pa.array(model.value.predict(part))], ["score"])
    )
    score = F.col(name).score
    return found.select(doc_id, held_out(doc_id).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
