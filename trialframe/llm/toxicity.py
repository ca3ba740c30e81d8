"""Toxicity scores of texts whose spelling may be disguised.

Disguised words (leetspeak, letters spaced or dotted apart, repeated letters)
are read as the output of a noisy channel: every character stands for itself,
for a letter it resembles, or for nothing. The Viterbi algorithm finds the
reading that is likeliest under the channel and a character trigram model of
the corpus. Scores then come from the restored words.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.texts import spaced_words, text_bytes, word_lists
from trialframe.sources.tables import read_table

#: Labelled documents used for learning, chosen by a hash of their id.
MAX_LABELLED = 30_000
#: A word or word beginning tells if its documents are toxic at this share or more, and more often than chance explains:
#: a share as high has a probability under exp(-20), little enough for 100 million words to be tried.
MIN_SHARE = 0.8
MIN_EVIDENCE = 20.0
#: The fit starts from each feature's own share of toxic documents and holds it worth this many documents.
PRIOR = 1.0

#: Letters that a digit, a sign or a letter of another script may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "eo", "а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"}
#: Log10 probabilities of the channel: a lookalike, a dropped sign, a dropped digit or lookalike, a dropped
#: repetition of a letter written twice and of one written more often, a joined gap.
LOOKALIKE, DROPPED, LOST, REPEATED, STRETCHED, JOINED = -0.5, -0.5, -5.0, -2.0, -0.1, -0.3

_LETTER = bytes(c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 0 for c in range(256))
_EDGES = b".,;:!?\"'()[]{}<>|*#&%-_"
_CHAR = rb"(?:[^\s\x80-\xff]|[\xc0-\xff][\x80-\xbf]+)"
_SPACED = re.compile(rb"(?<![^\s(\"'])(?:" + _CHAR + rb"[ \t]+){2,}" + _CHAR + rb"(?![^\s.,;:!?)\"'])")
_ODD = re.compile(r"[^a-z]|(.)\1")
_STRETCHED = re.compile(r"([a-z])\1\1+")
_DOUBLED = re.compile(r"([a-z])\1")
_ACCENTS = re.compile("[\u0300-\u036f]+")
_OTHER_LETTERS = re.compile(rf"[^\x00-\x7f{''.join(c for c in LOOKALIKES if not c.isascii())}]+")
_CACHED_WORDS = 300_000


def trigram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts of character trigrams over all of ``docs``: 26 letters, and 0 for anything else."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for b in batches:
            for text in b.column("text"):
                code = np.frombuffer(b"\0\0" + text.as_py().translate(_LETTER) + b"\0", np.uint8).astype(np.uint16)
                total += np.bincount(code[:-2] * np.uint16(729) + code[1:-1] * np.uint16(27) + code[2:], minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counts = np.zeros(27**3)
    for r in docs.select(text_bytes(text_col)).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[r.gram] = r.n
    return counts


def trigram_model(counts: np.ndarray) -> np.ndarray:
    """log10 probability of each letter after two others, smoothed by shorter contexts."""
    three = counts.reshape(27, 27, 27)
    one = (three.sum((0, 1)) + 1) / (three.sum() + 27)
    two = (three.sum(0) + 5 * one) / (three.sum((0, 2))[:, None] + 5)
    return np.log10((three + 5 * two) / (three.sum(2)[:, :, None] + 5))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised word; may hold several words if ``word`` has spaces.

    Keeps one path for each pair of last letters, so the work is linear in the
    length of ``word``.
    """
    paths, stretched = {(0, 0): (0.0, None)}, {i for m in _STRETCHED.finditer(word) for i in range(*m.span())}
    for i, char in enumerate(word):
        if char == " ":
            options = [(0, 0.0), (None, JOINED)]
        elif "a" <= char <= "z":
            options = [(ord(char) - 96, 0.0)]
            if word[i - 1 : i] == char:
                options.append((None, STRETCHED if i in stretched else REPEATED))
        else:
            options = [(ord(c) - 96, LOOKALIKE) for c in LOOKALIKES.get(char, "")] + [(None, LOST if char in LOOKALIKES or char.isalnum() else DROPPED)]
        step: dict = {}
        for (a, b), (score, path) in paths.items():
            for letter, cost in options:
                if letter is None:
                    key, new = (a, b), (score + cost, path)
                else:
                    key, new = (b, letter), (score + cost + model[a, b, letter], (letter, path))
                if key not in step or new[0] > step[key][0]:
                    step[key] = new
        paths = step
    _, path = max(((score + model[a, b, 0], path) for (a, b), (score, path) in paths.items()), key=lambda x: x[0])
    letters = []
    while path:
        letters.append(chr(path[0] + 96) if path[0] else " ")
        path = path[1]
    return "".join(reversed(letters))


class Restorer(dict):
    """Maps a word as written to the features of its restored form; readings are kept for reuse."""

    def __init__(self, model: np.ndarray, weights: dict[str, float] | None = None):
        super().__init__()
        self.model, self.weights = model, weights
        twice = model[:, range(27), range(27)]  # of a letter after another and itself
        # Whether a doubled letter is likelier written once, by the letters before, itself and after.
        self.once = (model + REPEATED > twice[:, :, None] + model[range(27), range(27)][None]).tolist()

    def features(self, restored: str) -> frozenset[str]:
        """Every word, and its first four, five and six letters if it goes on after them."""
        found = [f for w in restored.split() for f in (w, w[:4] + "-", w[:5] + "-", w[:6] + "-")[: max(len(w) - 3, 1)]]
        return frozenset(found if self.weights is None else filter(self.weights.__contains__, found))

    def read(self, written: str) -> str:
        """``written``, and its likeliest reading unless every character can only stand for itself."""
        if len(written) < 3 or not _ODD.search(written) or not any(map(str.isalpha, written)):
            return written
        plain = written
        if not written.isascii():  # accented letters are read as plain ones
            plain = _OTHER_LETTERS.sub("", _ACCENTS.sub("", unicodedata.normalize("NFD", written.lower())))
        if not plain.isalpha() or not plain.isascii() or _STRETCHED.search(plain):
            restored = restore(plain, self.model)
        else:  # doubled letters are all that is open, and each is settled by its neighbours
            restored = _DOUBLED.sub(self._single, plain)
        return restored if _STRETCHED.search(written) else f"{written} {restored}" if restored != written else written

    def _single(self, pair: re.Match) -> str:
        word, start, end = pair.string, *pair.span()
        before, after = ord(word[start - 1]) - 96 if start else 0, ord(word[end]) - 96 if end < len(word) else 0
        return pair[1] if self.once[before][ord(pair[1]) - 96][after] else pair[0]

    def __missing__(self, written: bytes) -> frozenset[str]:
        if len(self) > _CACHED_WORDS:
            self.clear()
        whole, bare = written.decode("utf-8", "replace"), written.strip(_EDGES).decode("utf-8", "replace")
        found = self.features(self.read(bare))
        if bare != whole and any(c in LOOKALIKES for c in whole[: len(whole) - len(whole.lstrip("!@$(|"))] + whole[len(whole.rstrip("!@$(|")) :]):
            found |= self.features(self.read(whole))  # a sign at an end may be a letter: "!diot"
        self[written] = found
        return found

    def text_features(self, text: bytes) -> set[str]:
        """Features of all words of a text, and of words whose letters are spaced apart."""
        found: set[str] = set()
        for words in word_lists(text, spaced_words):
            found.update(*map(self.__getitem__, set(words)))
        for m in _SPACED.finditer(text):
            found |= self.features(restore(" ".join(m[0].lower().decode("utf-8", "replace").split()), self.model))
        return found


def _fold(id_col: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def learn(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, dict[str, float], float]:
    """The trigram model, the weights of telling features, and the score's constant.

    The trigram model counts all of ``docs``. Weights come from at most
    ``max_labelled`` labelled documents (the same ones on every run). An id with
    several labels takes the largest; rows with a null id or label are unused.
    """
    spark, model = docs.sparkSession, trigram_model(trigram_counts(docs, text_col))
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(max_labelled)
    pairs = chosen.collect()  # at most max_labelled pairs of numbers
    toxic = sum(r.label > 0 for r in pairs)
    clean = len(pairs) - toxic
    sample = docs.join(F.broadcast(spark.createDataFrame(pairs, chosen.schema)), id_col).select(text_bytes(text_col), F.col("label").cast("int").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, seen = Restorer(model), (Counter(), Counter())
        for b in batches:
            for text, label in zip(b.column("text"), b.column("label").to_pylist()):
                seen[label > 0].update(restorer.text_features(text.as_py()))
            if len(seen[0]) + len(seen[1]) > _CACHED_WORDS:
                yield rows(seen)
                seen = (Counter(), Counter())
        yield rows(seen)

    def rows(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
        words = list(seen[0].keys() | seen[1].keys())
        counts = [pa.array([s[w] for w in words], pa.int64()) for s in seen]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *counts], names=["feature", "clean", "toxic"])

    counts = sample.mapInArrow(run, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    likely = counts.where((share >= MIN_SHARE) & (F.col("toxic") >= MIN_EVIDENCE / -math.log((toxic + 0.5) / (toxic + clean + 1)) / 2))
    words = spark.sparkContext.broadcast({r.feature: 0.0 for r in likely.select("feature").toLocalIterator()})

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model, words.value)
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sorted(restorer.text_features(t.as_py())) for t in b.column("text")], pa.list_(pa.string())), b.column("label")], names=["features", "label"])

    rows = sample.mapInArrow(found, "features array<string>, label int").where(F.size("features") > 0).collect()
    return model, *telling_features([(set(r.features), r.label > 0) for r in rows], clean, toxic)


def _evidence(toxic: int, clean: int, base: float) -> float:
    """Chernoff bound of a binomial tail: how little chance explains so many toxic documents at the rate ``base``."""
    n = toxic + clean
    return toxic * math.log(toxic / n / base) + (clean * math.log(clean / n / (1 - base)) if clean else 0)


def telling_features(docs: list[tuple[set[str], bool]], clean: int, toxic: int) -> tuple[dict[str, float], float]:
    """Weights of the features that tell toxic documents, and the weight that every document has.

    Every feature with enough evidence over all labelled documents takes part
    in one fit. Each may make a document toxic by itself, with a chance of its
    own; a word that merely accompanies telling ones is judged by the documents
    that lack those. ``clean`` and ``toxic`` are the sizes of the sample;
    ``docs`` may leave out documents without features.
    """
    counts = (Counter(), Counter())
    for features, label in docs:
        counts[label].update(features)
    base = (toxic + 0.5) / (toxic + clean + 1)
    chosen = {f: (t, counts[0][f]) for f, t in counts[1].items() if t >= MIN_SHARE * (t + counts[0][f]) and _evidence(t, counts[0][f], base) >= MIN_EVIDENCE}
    # A word beginning says no more than the longer one that all its documents share.
    longest: dict[tuple[str, int, int], int] = {}
    for f, n in chosen.items():
        stem = f.rstrip("-")
        for size in range(1, len(stem) + 1):
            longest[stem[:size], *n] = max(len(stem), longest.get((stem[:size], *n), 0))
    names = sorted(f for f, n in chosen.items() if len(f.rstrip("-")) == longest[f.rstrip("-"), *n] and not (f.endswith("-") and chosen.get(f[:-1]) == n))
    place = {f: i for i, f in enumerate(names)}
    held = [([place[f] for f in features if f in place], label) for features, label in docs]
    held = [(places, label) for places, label in held if places]
    plain = np.array([clean - sum(not label for _, label in held), toxic - sum(label for _, label in held)], float)
    base = (plain[1] + 0.5) / (plain.sum() + 1.5)
    share = np.array([t / (t + c + 1) for t, c in map(chosen.get, names)])
    return dict(zip(names, (-np.log1p(-_chances(held, share, base))).tolist())), -math.log1p(-base)


def _chances(docs: list[tuple[list[int], bool]], share: np.ndarray, base: float, steps: int = 200) -> np.ndarray:
    """Each feature's chance to make a document toxic by itself, by expectation maximisation from its ``share``."""
    if not docs:
        return share
    row = np.repeat(np.arange(len(docs)), [len(places) for places, _ in docs])
    col = np.concatenate([places for places, _ in docs])
    toxic = np.array([label for _, label in docs], float)
    holding, chance = np.bincount(col, minlength=len(share)), share
    for _ in range(steps):
        spared = (1 - base) * np.exp(np.bincount(row, np.log1p(-chance)[col]))
        chance = (np.bincount(col, chance[col] * (toxic / (1 - spared))[row], len(share)) + PRIOR * share) / (holding + PRIOR)
    return chance


def scored(docs: DataFrame, learned: tuple[np.ndarray, dict[str, float], float], text_col: str = "text") -> DataFrame:
    """``docs`` as a struct column ``doc`` beside its toxicity ``score`` (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights, constant = shared.value
        restorer = Restorer(model, weights)
        for b in batches:
            total = np.array([constant + sum(map(weights.__getitem__, restorer.text_features(t.as_py()))) for t in b.column("text")])
            yield pa.RecordBatch.from_arrays([b.column("doc"), pa.array(-np.expm1(-total))], names=["doc", "score"])

    source = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), text_bytes(text_col))
    return source.mapInArrow(run, f"doc {source.schema['doc'].dataType.simpleString()}, score double")


def toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic", folds: int = 5) -> DataFrame:
    """A toxicity score for every row of ``docs``, learned outside fold 0.

    Returns the id column, ``held_out`` (the id's fold is 0, so its label was
    not used), ``score`` and ``predicted`` (1 from a score of 0.5). Null and empty
    texts get the score of a text without telling words. Without labels all
    scores stay below 0.5. Rows with null ids are scored and not held out.
    """
    learned = learn(docs, labels.where(_fold(id_col, folds) != 0), text_col, id_col, label_col)
    own = docs.select(F.col(id_col), F.col(text_col))
    return scored(own, learned, text_col).select(
        F.col("doc").getField(id_col).alias(id_col),
        F.coalesce(_fold(f"doc.{id_col}", folds) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, learned from all ``labels``."""
    learned = learn(docs, labels, text_col, id_col, label_col)
    return scored(docs, learned, text_col).where(F.col("score") < threshold).select("doc.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
