"""Language of a text, by a recurrent network that reads its bytes in both directions.

Gated recurrent units run over the bytes, one layer forwards and one backwards.
Their states label every position with a probability for each language, and
the probabilities are pooled over the whole text. Texts are read in windows
side by side, which bounds memory however long a text is.

The network is trained in NumPy by backpropagation through time, on windows
from a bounded sample of the labelled texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.texts import text_bytes
from trialframe.sources.tables import read_table

#: Bytes of a window, and states of each direction.
WINDOW, STATES = 32, 12
#: Labelled texts of each language to learn from, on average, and windows of each.
TEXTS, TEXT_WINDOWS = 1000, 8
STEPS, STEP_WINDOWS, RATE = 250, 256, 0.01
#: Windows read side by side.
_READ = 1024
#: Follows the last byte of a short window.
_PAD = 256


def _softmax(odds: np.ndarray, axis: int) -> np.ndarray:
    odds -= odds.max(axis, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis, keepdims=True)
    return odds


class ByteNetwork:
    """Both layers lie in the same arrays, by the axis of directions; windows are the last axis."""

    def __init__(self, languages: list[str], states: int = STATES, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.languages, self.states = languages, states
        # what a byte adds to both gates and the candidate, what the state adds to them, and the label of a position
        self.weights = [draw(0.3, 2, 3 * states, _PAD + 1), draw(states**-0.5, 2, 3 * states, states), draw(0.1, len(languages), 2 * states), np.zeros((len(languages), 1), np.float32)]

    def _read(self, windows: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States (position, direction and unit, window) after each byte; ``steps`` collects what training needs."""
        from_byte, from_state, _, _ = self.weights
        (length, n), h = windows.shape, self.states
        out, state, given = np.empty((length, 2 * h, n), np.float32), np.zeros((2, h, n), np.float32), np.empty((2, 3 * h, n), np.float32)
        for t in range(length):
            for i, at in enumerate((t, length - 1 - t)):
                np.take(from_byte[i], windows[at], 1, given[i], "clip")
            known = from_state @ state
            gates = given[:, : 2 * h] + known[:, : 2 * h]
            gates *= 0.5  # the logistic function, by the hyperbolic tangent
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            keep, reset = gates[:, :h], gates[:, h:]
            new = reset * known[:, 2 * h :]
            new += given[:, 2 * h :]
            np.tanh(new, out=new)
            if steps is not None:
                steps.append((state, keep, reset, new, known[:, 2 * h :]))
            state = state - new
            state *= keep
            state += new
            out[t, :h], out[length - 1 - t, h:] = state
        return out

    def _labels(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language (position, language, window)."""
        return _softmax(self.weights[2] @ states + self.weights[3], 1)

    def gradients(self, windows: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all bytes, and its derivatives by the weights."""
        steps: list = []
        out = self._read(windows, steps)
        wrong, used, h, (length, n) = self._labels(out), windows != _PAD, self.states, windows.shape
        loss = -np.log(wrong[:, language, np.arange(n)][used] + 1e-9).mean()
        wrong[:, language, np.arange(n)] -= 1
        wrong *= used[:, None] / np.float32(used.sum())
        by_label, by_bias, by_out = (wrong @ out.transpose(0, 2, 1)).sum(0), wrong.sum((0, 2))[:, None], self.weights[2].T @ wrong
        by_given, by_state = np.empty((2, 3 * h, length, n), np.float32), np.zeros_like(self.weights[1])
        later = np.zeros((2, h, n), np.float32)
        for t in range(length - 1, -1, -1):
            state, keep, reset, new, known = steps[t]
            later[0] += by_out[t, :h]
            later[1] += by_out[length - 1 - t, h:]
            by_new = later * (1 - keep) * (1 - new * new)
            given = np.concatenate([later * (state - new) * keep * (1 - keep), by_new * known * reset * (1 - reset), by_new], 1)
            by_given[0, :, t], by_given[1, :, length - 1 - t] = given
            given[:, 2 * h :] *= reset
            by_state += given @ state.transpose(0, 2, 1)
            later = later * keep + self.weights[1].transpose(0, 2, 1) @ given
        order = np.argsort(windows, None, kind="stable")
        found, first = np.unique(windows.ravel()[order], return_index=True)
        by_byte = np.zeros_like(self.weights[0])
        by_byte[..., found] = np.add.reduceat(by_given.reshape(2, 3 * h, -1)[..., order], first, -1)
        return float(loss), [by_byte, by_state, by_label, by_bias]

    def learn(self, windows: np.ndarray, language: np.ndarray, steps: int = STEPS, seed: int = 7) -> None:
        """Adam steps over windows drawn alike from all languages."""
        rng, groups = np.random.default_rng(seed), [np.flatnonzero(language == i) for i in np.unique(language)]
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            some = np.concatenate([rng.choice(g, -(-STEP_WINDOWS // len(groups))) for g in groups])
            _, found = self.gradients(windows[:, some], language[some])
            scale = min(1.0, 1 / (1e-9 + sum(float((g * g).sum()) for g in found) ** 0.5))
            rate = RATE * (1 - 0.9 * step / steps)
            for w, g, m, s in zip(self.weights, found, mean, square):
                g *= scale
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """For each window, the sum of its bytes' probabilities by language."""
        chance = self._labels(self._read(windows))
        chance *= (windows != _PAD)[:, None]
        return chance.sum(0).T


def _windows(texts: pa.Array, which: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Window ``place`` of the texts ``which``, one a column."""
    data, ends = np.frombuffer(texts.buffers()[2] or b"", np.uint8), np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :]
    at = ends[which] + place * WINDOW + np.arange(WINDOW)[:, None]
    return np.where(at < ends[which + 1], data.take(at, mode="clip"), _PAD)


def _sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of every text."""
    return np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]).astype(np.int64)


def learn_languages(docs: DataFrame) -> ByteNetwork | None:
    """Learn from ``docs`` (``lang``, ``text`` as bytes): about ``TEXTS`` texts of each language, spread over all rows.

    Each gives up to ``TEXT_WINDOWS`` windows from its whole length. None if no text has a language.
    """
    share = docs.groupBy("lang").agg((F.lit(TEXTS) / F.count("*")).alias("share"))
    # one row for each language, so no more than the network has labels
    chosen = docs.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text")
            n = -(-_sizes(texts) // WINDOW)
            which, place = np.nonzero(np.arange(TEXT_WINDOWS) < n[:, None])
            place = place * np.maximum(n[which], TEXT_WINDOWS) // TEXT_WINDOWS
            windows = _windows(texts, which, place).T.astype(np.int16)
            yield pa.RecordBatch.from_arrays([b.column("lang").take(pa.array(which)), pa.array([w.tobytes() for w in windows], pa.binary())], names=["lang", "window"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["lang"], r["window"]) for b in batches for r in b.to_pylist())
        if rows:
            languages, language = np.unique([lang for lang, _ in rows], return_inverse=True)
            network = ByteNetwork(languages.tolist())
            network.learn(np.frombuffer(b"".join(w for _, w in rows), np.int16).reshape(-1, WINDOW).T.copy(), language)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)])], names=["network"])

    found = chosen.select("lang", "text").mapInArrow(cut, "lang string, window binary").repartition(1).mapInArrow(train, "network binary").first()
    return pickle.loads(found.network) if found else None


def identify(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", folds: int = 4, held_out: int = 2) -> DataFrame:
    """The language of every row of ``docs``, learned from the labelled rows outside the held-out fold.

    Returns the id column, ``held_out``, ``lang_pred`` and ``score``, the language's
    mean probability over all bytes. A null text, a text without a letter, and
    every text when no row has a language, is ``und`` with score 0. Rows with
    null ids are learned from. Repeated rows get equal results; other columns
    are ignored.
    """
    fold = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == held_out, F.lit(False))
    letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text_bytes(text_col), fold.alias("held_out"), letter.alias("letter"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(rows.where("letter and not held_out and lang is not null").select("lang", "text")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        names = np.array([*(network.languages if network else []), "und"], object)
        for b in batches:
            texts, letter = b.column("text"), b.column("letter").to_numpy(zero_copy_only=False)
            sizes = np.where(letter, _sizes(texts), 0) if network else np.zeros(b.num_rows, np.int64)
            last = np.cumsum(-(-sizes // WINDOW))
            chance = np.zeros((b.num_rows, len(names)))
            for first in range(0, last[-1] if len(last) else 0, _READ):
                window = np.arange(first, min(first + _READ, last[-1]))
                which = np.searchsorted(last, window, "right")
                place = window - last[which] + -(-sizes[which] // WINDOW)
                np.add.at(chance[:, :-1], which, network.pooled(_windows(texts, which, place)))
            chance /= np.maximum(sizes, 1)[:, None]
            best = np.where(sizes > 0, chance.argmax(1), len(names) - 1)
            score = np.minimum(chance[np.arange(len(best)), best], 1)
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("held_out"), pa.array(names[best], pa.string()), pa.array(score)], names=["id", "held_out", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.drop("lang").mapInArrow(predict, f"id {kind}, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify(read_table(spark, data_dir, "documents"))
