"""Text scores from a language model learned from the corpus.

A text is written as bits and every bit is predicted. Frequent words have
binary codes, short ones for the most frequent; any other word is announced by
a code of its own and then spelled. Predictors count, in hashed contexts,
which bits followed: the bits so far of the word alone, after the word before
it, and after the two before it; in spelled words, after the last byte, the
last three and the last six.

What a context has counted is reduced to a state: log odds and how much they
rest on. Each combination of states is mixed in the logistic domain by weights
that a gate picks, and then refined by how such bits turned out. For that,
every bit of the corpus is predicted from what all the others have counted.

Texts are split into words twice: to count these, and to store each text as
codes. Learning and scoring read the stored codes.

All counts are whole numbers that add up, so scores don't depend on how many
tasks share the work.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.texts import in_slices, spaced_word_lists, text_bytes, with_row_id
from trialframe.session import materialize
from trialframe.sources.tables import read_table

#: Each predictor has a table of 2**TABLE_BITS contexts.
PREDICTORS, TABLE_BITS = 3, 21
#: Bytes before a spelled one that the predictors know.
SPELLED = (1, 3, 6)
#: A context's log odds in steps, to either side of 0, for each of the three amounts they can rest on.
STEP, STEPS, AMOUNTS = 0.7, 8, (2, 12)
STATES = 1 + (2 * STEPS + 1) * (len(AMOUNTS) + 1)
#: The mixed prediction counts as so many outcomes when it is refined.
PRIOR = 30
#: Words coded at a time, whose bits a task holds together, and words whose bits are looked up at a time.
GROUP_WORDS, PIECE_WORDS = 1 << 16, 1 << 13
#: Texts that a task holds as codes at a time.
HELD_TEXTS = 1000
#: A task counts the contexts of about so many bytes of text; tables are added so many at a time, in parts.
LEARN_BYTES, ADDED, PART = 1 << 27, 32, 1 << 18
#: Words with at least this share of all tokens, at most a million, have codes.
FREQUENT = 1e-6
END, NEW = 0, 1
_HELD_WORDS = 4_000_000
_SHIFT = np.uint64(64 - TABLE_BITS)
_MIX, _NODE, _TURN = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))


class WordCodes:
    """Binary codes of the frequent words, of the end of a text and of the sign for another word.

    ``ranks`` puts the codes in order, long ones first. ``bits`` has the first bits of all codes in
    that order, then the second bits of those that have one, and so on: the codes before ``ends[k]``
    have a bit ``k``, and these begin at ``starts[k]``. ``nodes`` says where in the code tree each bit
    is read, and ``alone`` is its slot for the predictor that knows nothing else.
    """

    def __init__(self, times: list[int]):
        """``times``: how often each code is used."""
        n = len(times)
        heap = [(c, i) for i, c in enumerate(times)]
        heapq.heapify(heap)
        parent, side = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64)
        for node in range(n, 2 * n - 1):
            (less, left), (more, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], side[right] = node, 1
            heapq.heappush(heap, (less + more, node))
        at = own = np.arange(n)
        path = []
        while len(own):
            path.append((own, parent[at], side[at]))
            inner = parent[at] != 2 * n - 2
            at, own = parent[at][inner], own[inner]
        sizes = np.bincount(np.concatenate([own for own, _, _ in path]))
        self.ranks = np.empty(n, np.int64)
        self.ranks[np.argsort(-sizes, kind="stable")] = np.arange(n)
        self.ends = np.array([np.count_nonzero(sizes > k) for k in range(len(path))])
        self.starts = np.cumsum(self.ends) - self.ends
        self.nodes, self.bits = np.empty(sizes.sum(), np.uint64), np.empty(sizes.sum(), np.uint8)
        for up, (own, node, bit) in enumerate(path):
            place = self.starts[sizes[own] - 1 - up] + self.ranks[own]
            self.nodes[place], self.bits[place] = node.astype(np.uint64) * _NODE * _MIX, bit
        self.alone = (self.nodes >> _SHIFT).astype(np.int32)

    def by_rank(self, group: Coded) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of a group's own codes in order, and which code has each."""
        both = np.sort(self.ranks[group.codes[group.own]] << 32 | np.arange(len(group.own)))
        return both >> 32, both & 0xFFFFFFFF

    def in_context(self, group: Coded) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        """The bits of a group's own codes, one of each code at a time: which codes, the bits' slots for the predictors that know words before it, and their places in ``bits``."""
        ranks, which = self.by_rank(group)
        own = group.own[which]
        before = (group.codes.astype(np.uint64) + np.uint64(1)) * _TURN
        last = before[own - 1]
        last ^= last >> np.uint64(29)
        # A slot is taken from (context + node) * _MIX; both products are formed once for each code.
        contexts = [last * _MIX, (last * _MIX + before[own - 2]) * _MIX]
        for i in range(0, len(own), PIECE_WORDS):
            some = ranks[i : i + PIECE_WORDS]
            for start, end in zip(self.starts, self.ends):
                n = np.searchsorted(some, end)
                if n == 0:
                    break
                place = some[:n] + start
                nodes, slots = self.nodes.take(place), []
                for context in contexts:
                    slot = context[i : i + n] + nodes
                    slot >>= _SHIFT
                    slots.append(slot.view(np.int64))
                yield which[i : i + n], slots, place


class Coded:
    """Codes of some texts; those at ``own`` are to be predicted and belong to the texts ``text``, the others only stand before them."""

    def __init__(self, codes: np.ndarray, text: np.ndarray):
        self.codes, self.own = codes, np.flatnonzero(text >= 0)
        self.text = text[self.own]


def stored(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that a binary column holds, and the row of each."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), kind)
    return values, np.repeat(np.arange(len(rows)), np.fromiter(map(len, rows), np.int64, len(rows)) // values.itemsize)


def coded(column: pa.Array) -> Iterator[Coded]:
    """The stored codes of texts in groups; a long text may be in several."""
    codes, text = stored(column, np.int32)
    start = np.flatnonzero(np.diff(text, prepend=-1))
    text[start] = text[start + 1] = -1
    for i in range(0, len(codes), GROUP_WORDS):
        before = min(i, 2)
        own = text[i - before : i + GROUP_WORDS].copy()
        own[:before] = -1
        yield Coded(codes[i - before : i + GROUP_WORDS], own)


def with_bits(slots: list[np.ndarray], bit: np.ndarray) -> list[np.ndarray]:
    """Where tables with a place for either bit have those of ``slots``, which are overwritten."""
    for slot in slots:
        slot <<= 1
        slot |= bit
    return slots


def spelled_bits(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bits of spelled words in pieces: each bit's word, its slots by predictor, and the bit."""
    for i in range(0, len(words), PIECE_WORDS):
        some = words[i : i + PIECE_WORDS]
        flat = np.frombuffer(b"\n".join(some) + b"\n", np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, some), np.int64, len(some)) + 1
        word, last = np.repeat(np.arange(len(some)), sizes), np.zeros(len(flat), np.uint64)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        for back in range(1, max(SPELLED) + 1):
            last[back:] |= np.where(place[back:] >= back, flat[:-back], 0) << np.uint64(8 * back - 8)
        contexts = np.stack([((last & np.uint64((1 << 8 * n) - 1)) + np.uint64(n << 56)) * _TURN for n in SPELLED])
        shift = np.arange(8, dtype=np.uint64)
        node = (flat[:, None] | np.uint64(256)) >> (np.uint64(8) - shift)
        bit = (flat[:, None] >> (np.uint64(7) - shift) & np.uint64(1)).astype(np.int64)
        contexts = (contexts ^ contexts >> np.uint64(29))[..., None] + node * _NODE
        contexts *= _MIX
        contexts >>= _SHIFT
        yield np.repeat(word + i, 8), contexts.reshape(PREDICTORS, -1).view(np.int64), bit.ravel()


def _states() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The state of each pair of counts up to 255 (row 0; rows 1 and 2: without one of its bits 0 or 1), and each state's log odds and amount."""
    zero, one = np.arange(1 << 16) & 255, np.arange(1 << 16) >> 8
    amount = np.searchsorted(AMOUNTS, zero + one)
    step = np.clip(np.rint(np.log((one + 0.4) / (zero + 0.4)) / STEP), -STEPS, STEPS) + STEPS
    state = np.where(zero + one > 0, 1 + amount * (2 * STEPS + 1) + step, 0).astype(np.int64)
    fewer = [state[np.maximum(zero - 1, 0) | one << 8], state[zero | np.maximum(one - 1, 0) << 8]]
    odds = np.r_[0, np.tile((np.arange(2 * STEPS + 1) - STEPS) * STEP, len(AMOUNTS) + 1)]
    return np.stack([state, *fewer]).astype(np.uint8), odds, np.r_[0, np.repeat(np.arange(len(AMOUNTS) + 1) + 1, 2 * STEPS + 1)]


def _places(states: np.ndarray) -> list[np.ndarray]:
    """The states of each predictor times the distance of their cells, so that a cell is their sum."""
    apart = [2 * STATES**i for i in reversed(range(PREDICTORS))]
    return [s * np.min_scalar_type(STATES * a).type(a) for s, a in zip(states, apart)]


class BitModel:
    """The state of each context, and log10 probabilities for each combination of states.

    ``tables`` has the states by predictor and slot. To learn, they are needed ``without`` the predicted
    bit itself: there each slot has one state for a bit 0 and one for a bit 1.
    """

    def __init__(self, codes: WordCodes, counts: np.ndarray):
        states, self.odds, self.amounts = _states()
        counts = counts.reshape(PREDICTORS, -1)
        self.codes, self.tables = codes, _places(states[0].take(counts))
        self.without = _places(np.stack([states[1].take(counts), states[2].take(counts)], 2).reshape(PREDICTORS, -1))
        self.cost = np.full(4 * STATES**PREDICTORS, math.log10(0.5), np.float32)

    def coded_cells(self, groups: Iterator[Coded], without_itself: bool) -> Iterator[tuple[Coded, Iterator[tuple[np.ndarray, np.ndarray]]]]:
        """Each group with where in ``cost`` its bits lie, one of each code at a time: which codes, and the cells of their bits."""
        bits, tables = self.codes.bits, self.without if without_itself else self.tables
        alone = tables[0].take(2 * self.codes.alone + bits if without_itself else self.codes.alone) + bits

        def cells(group: Coded) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for which, slots, place in self.codes.in_context(group):
                cell = alone.take(place)
                if without_itself:
                    slots = with_bits(slots, bits.take(place))
                for table, slot in zip(tables[1:], slots):
                    cell += table.take(slot)
                yield which, cell

        for group in groups:
            yield group, cells(group)

    def spelled_cells(self, words: list[bytes], without_itself: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each bit's word and cell, for spelled words."""
        tables = self.without if without_itself else self.tables
        for word, slots, bit in spelled_bits(words):
            cell = bit + 2 * STATES**PREDICTORS
            for table, slot in zip(tables, slots):
                cell += table.take(2 * slot + bit if without_itself else slot)
            yield word, cell

    def mix(self, outcomes: np.ndarray) -> None:
        """Fit the weights of each gate to the ``outcomes`` by cell, then refine the mixed predictions by them."""
        outcomes = outcomes.reshape(-1, 2)
        kind_and_states = np.unravel_index(np.arange(len(outcomes)), (2, *[STATES] * PREDICTORS))
        inputs = np.stack([self.odds[s] for s in kind_and_states[1:]] + [np.ones(len(outcomes))], 1)
        gate = kind_and_states[0]
        for s in kind_and_states[2:]:
            gate = gate * 4 + self.amounts[s]
        mixed, total = np.empty(len(outcomes)), outcomes.sum(1)
        for g in range(gate.max() + 1):
            own = np.flatnonzero(gate == g)
            x, n, ones, weights = inputs[own], total[own], outcomes[own, 1], np.array([*[1 / PREDICTORS] * PREDICTORS, 0])
            for _ in range(12):
                p = 1 / (1 + np.exp(-x @ weights))
                slope = x.T @ (ones - n * p) - 10 * (weights - 1 / PREDICTORS) * [*[1] * PREDICTORS, 0]
                curve = (x * (n * p * (1 - p))[:, None]).T @ x + 10 * np.eye(PREDICTORS + 1)
                step = np.linalg.solve(curve, slope)
                weights = weights + step * min(1, 1 / (1e-9 + np.abs(step).max()))
            mixed[own] = 1 / (1 + np.exp(-np.clip(x @ weights, -12, 12)))
        refined = (outcomes[:, 1] + PRIOR * mixed) / (total + PRIOR)
        self.cost = np.log10(np.stack([1 - refined, refined], 1)).ravel().astype(np.float32)

    def score_codes(self, groups: Iterator[Coded], texts: int) -> Iterator[tuple[Coded, np.ndarray]]:
        """Each group with the log10 probability of its bits by text."""
        for group, pieces in self.coded_cells(groups, False):
            cost = np.zeros(len(group.own))
            for which, cell in pieces:
                cost[which] += self.cost.take(cell)
            yield group, np.bincount(group.text, cost, texts)

    def score_spelled(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of the bits of each word."""
        total = np.zeros(len(words))
        for word, cell in self.spelled_cells(words, False):
            total += np.bincount(word, self.cost.take(cell), len(words))
        return total


def _remainder(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its count in the rows of ``docs`` with ``learn``; words of other rows have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, learned = [], []
        for b in in_slices(batches, HELD_TEXTS):
            lists = spaced_word_lists(b.column("text"))
            words.append(lists.flatten())
            learned.append(np.repeat(b.column("learn").to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy()))
            if sum(map(len, words)) > _HELD_WORDS:
                yield rows(words, learned)
                words, learned = [], []
        if words:
            yield rows(words, learned)

    def rows(words: list[pa.Array], learned: list[np.ndarray]) -> pa.RecordBatch:
        found = pa.chunked_array(words).dictionary_encode().unify_dictionaries()
        places = np.concatenate([c.indices.to_numpy() for c in found.chunks])
        distinct = found.chunk(0).dictionary
        return pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(places[np.concatenate(learned)], minlength=len(distinct)))], names=["word", "n"])

    counted = docs.select("text", "learn").mapInArrow(run, "word binary, n long").where(F.length("word") > 0)
    return materialize(counted.groupBy("word").agg(F.sum("n").alias("n")))


def code_texts(rows: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``rows`` with each text as its ``codes``, after two ends and before one, and with the hashes of its ``others``, the words without a code."""
    shared = rows.sparkSession.sparkContext.broadcast(codes)
    ends = np.full(2, END, np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for b in in_slices(batches, HELD_TEXTS):
            lists = spaced_word_lists(b.column("text"))
            words = lists.flatten().dictionary_encode()
            distinct, place = words.dictionary.to_pylist(), words.indices.to_numpy()
            code = np.fromiter(map(known, distinct, repeat(NEW)), np.int32, len(distinct))
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) if c == NEW else 0 for w, c in zip(distinct, code.tolist())), np.uint64, len(distinct))
            real = np.fromiter(map(len, distinct), np.int64, len(distinct)) > 0
            found, others = [], []
            for own in np.split(place, np.cumsum(lists.value_lengths().to_numpy())[:-1]):
                own = own[real[own]]
                found.append(np.concatenate([ends, code[own], ends[:1]]).tobytes())
                others.append(hashes[own[code[own] == NEW]].tobytes())
            kept = [b.column(c) for c in ("_row", "id", "learn")]
            size = pc.binary_length(b.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*kept, size, pa.array(found, pa.binary()), pa.array(others, pa.binary())], names=["_row", "id", "learn", "bytes", "codes", "others"])

    schema = f"_row long, id {rows.schema['id'].dataType.simpleString()}, learn boolean, bytes long, codes binary, others binary"
    result = materialize(with_row_id(rows).mapInArrow(run, schema))
    shared.destroy()
    return result


def _kept_ratio(counts: np.ndarray) -> np.ndarray:
    """Pairs of counts as two numbers of 8 bits in one; larger ones are scaled down, and none but 0 becomes 0."""
    both = np.ceil(counts / np.maximum(counts.max(1, keepdims=True) / 255, 1)).astype(np.uint16)
    return both[:, 0] | both[:, 1] << 8


def _counts(texts: DataFrame, words: DataFrame, codes, size: int) -> np.ndarray:
    """How often each context had bit 0 and bit 1 in ``texts`` and in the spelled ``words``."""
    tasks = size // LEARN_BYTES + 1

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = np.zeros((PREDICTORS, 2 << TABLE_BITS), np.uint32), codes.value
        times = np.zeros(len(known.ranks), np.int64)
        for group in chain.from_iterable(coded(b.column("codes")) for b in in_slices(batches, HELD_TEXTS)):
            times += np.bincount(known.ranks[group.codes[group.own]], minlength=len(times))
            places = [[np.uint32(x) for x in with_bits(slots, known.bits.take(place))] for _, slots, place in known.in_context(group)]
            for table, found in zip(counts[1:], zip(*places)):
                # Sorted, they go through the table once; it is too large to stay in a processor's cache.
                np.add.at(table, np.sort(np.concatenate(found)), np.uint32(1))
        for start, end in zip(known.starts, known.ends):
            own = slice(start, start + end)
            np.add.at(counts[0], 2 * known.alone[own] + known.bits[own], times[:end].astype(np.uint32))
        yield from parts(counts)

    def of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PREDICTORS, 2 << TABLE_BITS), np.uint32)
        for b in batches:
            times = b.column("n").to_numpy().astype(np.uint32)
            for own, slots, bit in spelled_bits(b.column("word").to_pylist()):
                for table, slot in zip(counts, slots):
                    np.add.at(table, 2 * slot + bit, times[own])
        yield from parts(counts)

    def parts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i, part in enumerate(counts.reshape(-1, PART)):
            if part.any():
                yield sent(i, part.astype(np.int64))

    def sent(part: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([values.tobytes()], pa.binary())], names=["part", "data"])

    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([sent(key[0].as_py(), sum(np.frombuffer(x.as_py(), np.int64) for x in rows["data"]))])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                yield sent(r["part"], _kept_ratio(np.frombuffer(r["data"], np.int64).reshape(-1, 2)))

    schema = "part int, data binary"
    tables = texts.coalesce(tasks).mapInArrow(of_texts, schema).unionByName(words.coalesce(tasks).mapInArrow(of_words, schema))
    tasks *= 2
    while tasks > 1:
        tasks = -(-tasks // ADDED)
        tables = tables.withColumn("few", F.shiftright(F.monotonically_increasing_id(), 33) % tasks).groupBy("part", "few").applyInArrow(add, schema)
    counts = np.zeros(PREDICTORS << TABLE_BITS, np.uint16)
    for r in tables.mapInArrow(reduce, schema).toLocalIterator():  # as many parts as the tables have, whatever the corpus
        counts[r.part * PART // 2 : (r.part + 1) * PART // 2] = np.frombuffer(r.data, np.uint16)
    return counts


def learn_bits(texts: DataFrame, words: DataFrame, codes: WordCodes, size: int) -> BitModel:
    """Learn a model from the coded ``texts``, of about ``size`` bytes, and the ``words`` in them that have no code, with their counts ``n``."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(codes)
    model = BitModel(codes, _counts(texts, words, shared, size))
    shared.destroy()
    shared = context.broadcast(model)

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        outcomes = np.zeros(len(model.cost), np.int64)
        for _, pieces in model.coded_cells(chain.from_iterable(coded(b.column("codes")) for b in in_slices(batches, HELD_TEXTS)), True):
            outcomes += np.bincount(np.concatenate([np.zeros(0, np.int64), *(cell for _, cell in pieces)]), minlength=len(outcomes))
        yield found(outcomes)

    def of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        outcomes = np.zeros(len(model.cost), np.int64)
        for b in batches:
            times = b.column("n").to_numpy()
            for own, cell in model.spelled_cells(b.column("word").to_pylist(), True):
                np.add.at(outcomes, cell, times[own])
        yield found(outcomes)

    def found(outcomes: np.ndarray) -> pa.RecordBatch:
        cell = np.flatnonzero(outcomes)
        return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(outcomes[cell])], names=["cell", "n"])

    schema = "cell long, n long"
    cells = texts.mapInArrow(of_texts, schema).unionByName(words.mapInArrow(of_words, schema)).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    outcomes, model.without = np.zeros(len(model.cost)), None  # scoring doesn't need them
    outcomes[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    model.mix(outcomes)
    return model


def score_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score every row of ``docs`` by a model learned from the rows outside the held-out fold.

    A text is its white-space separated words and one end. Returns the id
    column, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the learning rows
    have), ``train_tokens``, ``base_score`` (add-one unigram log10 probability),
    ``score`` (the model's log10 probability) and ``bits_per_byte``. Null and empty
    texts consist of the end. Rows with null ids are learned from. Repeated
    rows count each time.
    """
    spark, fold = docs.sparkSession, F.coalesce(_remainder(id_col, folds) == held_out, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col), (~fold).alias("learn"))
    ends, words = rows.where("learn").count(), count_words(rows)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, distinct = total + ends, distinct + (ends > 0)
    base = math.log10(tokens + distinct + 1)
    least = max(2.0, FREQUENT * tokens)
    frequent = words.where(F.col("n") >= least).toArrow()  # at most 1 / FREQUENT words
    times = frequent["n"].to_pylist()
    texts = code_texts(rows, {w: i for i, w in enumerate(frequent["word"].to_pylist(), NEW + 1)})
    codes = WordCodes([ends, total - sum(times), *times])
    size = rows.where("learn").agg(F.sum(F.length("text"))).first()[0] or 0
    rest = words.where(F.col("n") < least)
    shared = spark.sparkContext.broadcast((learn_bits(texts.where("learn").select("codes"), rest.where("n > 0"), codes, size), np.r_[0, 0, np.log10(frequent["n"].to_numpy() + 1.0)]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with its score and the sums over frequent words, and one for each other word in it."""
        model, logs = shared.value
        names = ["_row", "key", "n", "n_known", "base", "score", "tokens", "id", "learn", "bytes"]
        for b in in_slices(batches, HELD_TEXTS):
            n, row = b.num_rows, b.column("_row")
            score, base_sum, n_known, n_words = np.zeros((4, n))
            for group, cost in model.score_codes(coded(b.column("codes")), n):
                code = group.codes[group.own]
                score += cost
                base_sum += np.bincount(group.text, logs[code], n)
                n_known += np.bincount(group.text, code > NEW, n)
                n_words += np.bincount(group.text, code != END, n)
            # a text's own row needs no word: its key only spreads it
            own = [row, row, pa.nulls(n, pa.int32()), pa.array(n_known.astype(np.int64)), pa.array(base_sum), pa.array(score), pa.array(n_words.astype(np.int64)), *(b.column(c) for c in ("id", "learn", "bytes"))]
            others, text = stored(b.column("others"), np.int64)
            keys, word = np.unique(others, return_inverse=True)
            pair, count = np.unique(text * max(1, len(keys)) + word, return_counts=True)
            in_text, word = np.divmod(pair, max(1, len(keys)))
            yield pa.RecordBatch.from_arrays([row.take(pa.array(in_text)), pa.array(keys[word]), pa.array(count.astype(np.int32)), *(pa.nulls(len(pair), c.type) for c in own[3:])], names=names)
            yield pa.RecordBatch.from_arrays(own, names=names)

    schema = f"_row long, key long, n int, n_known long, base double, score double, tokens long, id {rows.schema['id'].dataType.simpleString()}, learn boolean, bytes long"
    looked_up = texts.mapInArrow(look_up, schema)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value[0]
        for b in batches:
            cost = model.score_spelled(b.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column("key"), b.column("count"), pa.array(cost)], names=["key", "count", "cost"])

    spelled = rest.select("word", F.xxhash64("word").alias("key"), F.col("n").alias("count")).mapInArrow(spell, "key long, count long, cost double")
    word = F.col("n").isNotNull()
    sums = looked_up.join(spelled, "key", "left").groupBy("_row").agg(
        F.sum(F.when(word, F.when(F.col("count") > 0, F.col("n")).otherwise(0)).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(word, F.col("n") * F.log10(F.col("count") + 1.0)).otherwise(F.col("base"))).alias("base"),
        (F.max("score") + F.coalesce(F.sum(F.when(word, F.col("n") * F.col("cost"))), F.lit(0))).alias("score"),
        *[F.max(c).alias(c) for c in ("tokens", "id", "learn", "bytes")],
    )
    return sums.select(
        F.col("id").alias(id_col),
        (~F.col("learn")).alias("held_out"),
        (F.col("tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10(ends + 1) - (F.col("tokens") + 1) * base).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(read_table(spark, data_dir, "documents"))
