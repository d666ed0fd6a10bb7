"""Scores texts by how likely a language model finds them.

A log-bilinear model predicts each word from the two words before it, in two steps: a group of words,
then a word of that group.  Words stand in the order of their last letters, and groups are stretches of
like frequency, so that a frequent word is a group by itself.  Both steps are trained by noise-contrastive
estimation: the model learns to tell the words of the corpus from noise drawn by frequency, which all
tokens of a batch share.  To score, batched matrix products give the totals of both steps, so that
probabilities sum to one.

The most frequent words have vectors of their own.  The rarer ones share units by their last letters,
and within such a unit a word is as likely as it is frequent in the corpus.  Every training document takes
part: all words are counted, and each partition trains the model on its own documents, after which the
partitions' parameters are averaged.

Word counts are exact for any vocabulary.  Tasks hold the counts of frequent words only; the rest
are joined to the documents that use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import materialize
from .batches import byte_batches

FREQUENT_WORDS = 1 << 18  # at most so many words' counts are held by each task
OWN_WORDS = 1 << 16  # at most so many of them have vectors of their own
SHARED_UNITS = 1021
GROUPS = 256
GROUP_NOISE = 64  # noise groups of a batch
WORD_NOISE = 4  # noise words of a batch in each group
END = b""  # the token after a text's last word
CONTEXT = 2
DIMENSIONS = 16
BATCH = 4096
STEPS = 200  # fewer tokens than this many batches hold are learned in smaller ones
SCORED = 250_000  # scores held at once, which fit in a core's cache
BLOCK = 8192  # rows of the model that are averaged together
SQUARES = 0.01  # what AdaGrad starts from, which keeps the first steps of rare words small
ROUNDS = 2
COUNTED_AT_ONCE = 300_000
STEP = 64  # sets of partitions whose models are averaged first


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from: a fixed fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A to Z as small letters."""
    return text.lower().split()


def shared_unit(word: bytes) -> int:
    """Which of the shared units a word has that is not held, by its last two bytes."""
    return int.from_bytes(word[-2:], "little") % SHARED_UNITS


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in ``docs``: ``word`` and ``n``; the end counts once a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for texts in byte_batches(batch["text"]):
                found[END] += len(texts)
                for text in texts:
                    found.update(words(text))
                if len(found) > COUNTED_AT_ONCE:
                    yield _counted(found)
                    found.clear()
        yield _counted(found)

    return docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])


class Numbers(dict):
    """Numbers of known words; others are -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


@dataclass
class Vocabulary:
    """Held words by their last letters, with their counts, and what is known of all words.

    ``own`` marks those with a unit of their own; the units that words share come after these.
    """

    frequent: list[bytes]
    counts: np.ndarray
    own: np.ndarray
    tokens: int
    distinct: int
    shared_mass: np.ndarray  # per shared unit, the sum of n + 0.5 over its words, and 0.5 for unknown ones

    def __post_init__(self):
        self.number = None
        self.n_own = int(self.own.sum())

    def prepare(self) -> None:
        """Build the lookup on first use in a task, which is smaller to send without it."""
        if self.number is None:
            self.logs = np.log10(self.counts + 0.5)
            self.units = np.cumsum(self.own) - 1
            for i in np.flatnonzero(~self.own).tolist():
                self.units[i] = self.n_own + shared_unit(self.frequent[i])
            self.number = Numbers(zip(self.frequent, range(len(self.frequent))))


def vocabulary(counts: DataFrame, most: int = FREQUENT_WORDS) -> Vocabulary:
    """Choose the words to hold from all words' counts, and add up the others by shared unit."""
    size = F.floor(F.log2("n") * 8)
    sizes = sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).collect(), reverse=True)
    taken, least = 0, None
    for row in sizes:
        taken += row["words"]
        if taken > most:
            break
        least = row["size"]
    held = (F.length("word") == 0) | (size >= least if least is not None else F.lit(False))
    frequent = counts.where(held).toArrow()
    number = dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist()))
    number.setdefault(END, 0)
    ordered = sorted(number, key=lambda word: word[::-1])
    held_counts = np.array([number[w] for w in ordered])
    own = np.zeros(len(ordered), bool)
    own[np.argsort(-held_counts, kind="stable")[:OWN_WORDS]] = True
    own[ordered.index(END)] = True

    def mass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SHARED_UNITS)
        for batch in batches:
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                total[shared_unit(word)] += n + 0.5
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SHARED_UNITS)), pa.array(total)], ["unit", "mass"])

    shared_mass = np.full(SHARED_UNITS, 0.5)
    for row in counts.where(~held).mapInArrow(mass, "unit bigint, mass double").groupBy("unit").agg(F.sum("mass").alias("mass")).collect():
        shared_mass[row["unit"]] += row["mass"]
    for i in np.flatnonzero(~own).tolist():
        shared_mass[shared_unit(ordered[i])] += held_counts[i] + 0.5
    return Vocabulary(ordered, held_counts, own, sum(r["tokens"] for r in sizes), sum(r["words"] for r in sizes), shared_mass)


ENCODED = (
    "doc_id bigint, held_out boolean, n_tokens bigint, units binary, frequent_log double, shared_log double, "
    "rare array<struct<word: binary, n: bigint>>"
)


def encoded(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Per document: its tokens' units, sums of log10(n + 0.5) over held words, and its rare words.

    ``shared_log`` sums over those held words that share a unit.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        known.prepare()
        number_of = known.number.__getitem__
        end = number_of(END)
        rare_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
        for batch in batches:
            start = 0
            for texts in byte_batches(batch["text"]):
                rows = []
                for text in texts:
                    tokens = words(text)
                    numbers = np.fromiter(map(number_of, tokens), np.int64, len(tokens))
                    frequent = numbers >= 0
                    units = np.full(len(tokens) + 1, known.units[end], "<i4")
                    units[:-1][frequent] = known.units[numbers[frequent]]
                    rare = [tokens[i] for i in np.flatnonzero(~frequent).tolist()]
                    logs = known.logs[numbers[frequent]]
                    shared_log = logs[units[:-1][frequent] >= known.n_own].sum()
                    units[:-1][~frequent] = [known.n_own + shared_unit(w) for w in rare]
                    uses = [{"word": w, "n": n} for w, n in Counter(rare).items()]
                    rows.append((len(tokens) + 1, units.tobytes(), logs.sum() + known.logs[end], shared_log, uses))
                types = (pa.int64(), pa.binary(), pa.float64(), pa.float64(), rare_type)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                of = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [of["doc_id"], of["held_out"], *columns],
                    ["doc_id", "held_out", "n_tokens", "units", "frequent_log", "shared_log", "rare"],
                )
                start += len(texts)

    return docs.select(F.col("doc_id").cast("bigint"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(encode, ENCODED)


def with_context(texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' units, and the units of the two tokens before each; ends stand before a text."""
    before = np.full(CONTEXT, end, "<i4").tobytes()
    joined = np.frombuffer(b"".join(before + t for t in texts), "<i4")
    sizes = np.array([len(t) // 4 for t in texts], np.int64)
    starts = np.cumsum(sizes + CONTEXT) - sizes
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return joined[at], np.stack([joined[at - 1], joined[at - 2]], 1)


@dataclass
class Groups:
    """Units in groups of like mass: stretches of their order, which keeps like endings together."""

    mass: np.ndarray  # per unit, the running total of the masses up to it, with 0 in front
    first: np.ndarray  # per group, its first unit, and the number of units at the end
    end: int

    @classmethod
    def of(cls, mass: np.ndarray, end: int) -> "Groups":
        total = np.concatenate([[0.0], np.cumsum(mass)])
        _, first = np.unique(((total[:-1] + mass / 2) * (GROUPS / total[-1])).astype(np.int64), return_index=True)
        return cls(total, np.append(first, len(mass)), end)

    def prepare(self) -> None:
        """Derive what each unit needs, which is smaller to send without it."""
        self.sizes = np.diff(self.first)
        self.group = np.repeat(np.arange(len(self.sizes)), self.sizes)
        shares = np.diff(self.mass[self.first])
        self.group_bias = np.log(shares / self.mass[-1]).astype(np.float32)
        self.bias = (np.log(np.diff(self.mass)) - np.log(shares)[self.group]).astype(np.float32)

    def noise(self, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Groups, and units of every group, drawn by frequency."""
        groups = np.searchsorted(self.mass[self.first], random.random(GROUP_NOISE) * self.mass[-1], side="right") - 1
        low, high = self.mass[self.first[:-1], None], self.mass[self.first[1:], None]
        units = np.searchsorted(self.mass, low + random.random((len(low), WORD_NOISE)) * (high - low), side="right") - 1
        return np.minimum(groups, len(low) - 1), np.clip(units, self.first[:-1, None], self.first[1:, None] - 1)


def _summed(number: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of ``values`` for each of ``n`` numbers."""
    total = np.zeros(n * DIMENSIONS, np.float32)
    np.add.at(total, (number[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel(), values.ravel())
    return total.reshape(n, DIMENSIONS)


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _log_total(scores: np.ndarray) -> np.ndarray:
    """The log of the sum of each row's exponentials."""
    with np.errstate(over="ignore", divide="ignore"):
        found = np.log(np.exp(scores) @ np.ones(scores.shape[1], scores.dtype))
    if not np.isfinite(found).all():  # only then do the scores need to be moved towards 0
        most = scores.max(1)
        found = most + np.log(np.exp(scores - most[:, None]).sum(1))
    return found


class LogBilinear:
    """Vectors for each unit before and after others, one for each group, and a matrix for each place.

    All are rows of one table, in this order.  The last number of a predicted unit's or group's vector is
    its bias.
    """

    def __init__(self, groups: Groups, rows: np.ndarray):
        groups.prepare()
        self.parts, self.rows, self.units = groups, rows, len(groups.group)
        self.groups, places = np.split(rows[2 * self.units :], [len(groups.sizes)])
        self.places = places.reshape(CONTEXT, DIMENSIONS, DIMENSIONS)

    @classmethod
    def start(cls, groups: Groups, seed: int = 0) -> "LogBilinear":
        """Small random vectors, with which each unit is about as likely as it is frequent."""
        groups.prepare()
        n, parts = len(groups.group), len(groups.sizes)
        rows = np.random.default_rng(seed).normal(0, 0.1, (2 * n + parts + CONTEXT * DIMENSIONS, DIMENSIONS)).astype(np.float32)
        rows[n : 2 * n + parts, -1] = np.concatenate([groups.bias, groups.group_bias])
        rows[2 * n + parts :] = np.concatenate([np.eye(DIMENSIONS)] * CONTEXT)
        return cls(groups, rows)

    def predicted(self, before: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """What the words before a token let expect, and their own vectors."""
        vectors = [self.rows.take(before[:, i], 0) for i in range(CONTEXT)]
        predicted = sum(v @ m for v, m in zip(vectors, self.places))
        predicted[:, -1] = 1
        return predicted, vectors

    def learn(self, tokens: np.ndarray, before: np.ndarray, squares: np.ndarray, uses: np.ndarray, random: np.random.Generator, rate: float = 0.05) -> None:
        """One AdaGrad step that tells ``tokens``, sorted, from noise; counts each row's uses."""
        parts, n = self.parts, len(tokens)
        drawn_groups, drawn = parts.noise(random)
        predicted, vectors = self.predicted(before)
        group = parts.group.take(tokens)

        right = np.einsum("ij,ij->i", predicted, self.groups.take(group, 0)) - parts.group_bias.take(group) - np.float32(np.log(GROUP_NOISE))
        right = _chance(right) - 1
        wrong = _chance(predicted @ self.groups[drawn_groups].T - parts.group_bias[drawn_groups] - np.float32(np.log(GROUP_NOISE)))
        pull = right[:, None] * self.groups.take(group, 0) + wrong @ self.groups[drawn_groups]
        groups = _summed(np.concatenate([group, drawn_groups]), np.concatenate([right[:, None] * predicted, wrong.T @ predicted]), len(self.groups))

        # Groups of one word leave nothing to tell.
        inner = np.flatnonzero(parts.sizes.take(group) > 1)
        words, expected, own = tokens[inner], predicted.take(inner, 0), group[inner]
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        present = own[starts]
        place = np.repeat(np.arange(len(present)), np.diff(np.append(starts, len(own))))
        targets = self.rows.take(self.units + words, 0)
        noise = drawn[present]
        others = self.rows.take(self.units + noise, 0)
        right = _chance(np.einsum("ij,ij->i", expected, targets) - parts.bias.take(words) - np.float32(np.log(WORD_NOISE)))[:, None] - 1
        scores = np.matmul(others.take(place, 0), expected[:, :, None])[:, :, 0]
        wrong = _chance(scores - parts.bias[noise].take(place, 0) - np.float32(np.log(WORD_NOISE)))
        pull[inner] += right * targets + np.matmul(wrong[:, None, :], others.take(place, 0))[:, 0]
        pushed = np.add.reduceat(wrong[:, :, None] * expected[:, None, :], starts, 0) if len(starts) else np.zeros((0, WORD_NOISE, DIMENSIONS), np.float32)
        pull[:, -1] = 0

        dense = np.concatenate([groups, *(v.T @ pull for v in vectors)])
        at = np.concatenate([self.units + words, self.units + noise.ravel(), *before.T])
        change = np.concatenate([right * expected, pushed.reshape(-1, DIMENSIONS), *(pull @ m.T for m in self.places)])
        # Each row's last use stands for all of them, which numbers the used rows without sorting.
        order = np.arange(len(at), dtype=np.int32)
        self.last[at] = order
        last = self.last.take(at)
        chosen = last == order
        number = (np.cumsum(chosen) - 1).take(last)
        used = at[chosen]
        uses[used] += np.bincount(number)
        change = _summed(number, change, len(used))
        seen = squares.take(used, 0)
        seen += change * change
        squares[used] = seen
        change *= rate
        change /= np.sqrt(seen, out=seen)
        self.rows[used] = self.rows.take(used, 0) - change
        uses[2 * self.units :] += n
        squares[2 * self.units :] += dense**2
        self.rows[2 * self.units :] -= rate * dense / np.sqrt(squares[2 * self.units :])

    def train(self, texts: list[bytes], squares: np.ndarray, uses: np.ndarray, random: np.random.Generator) -> None:
        """Learn all tokens of ``texts`` once, in random order."""
        self.last = np.zeros(len(self.rows), np.int32)
        tokens, before = with_context(texts, self.parts.end)
        order = random.permutation(len(tokens))
        size = min(BATCH, len(order) // STEPS + 1)
        for at in range(0, len(order), size):
            rows = order[at : at + size]
            rows = rows[np.argsort(tokens[rows])]
            self.learn(tokens[rows], before[rows], squares, uses, random)

    def logs(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The natural log-probability of each token's unit."""
        found = np.zeros(len(tokens))
        order = np.argsort(tokens, kind="stable")
        ends = np.searchsorted(tokens[order], self.parts.first)
        predicted = np.empty((len(tokens), DIMENSIONS), np.float32)
        step = SCORED // len(self.groups)
        for at in range(0, len(tokens), step):
            rows = order[at : at + step]
            own, _ = self.predicted(before[rows])
            predicted[at : at + step] = own
            scores = own @ self.groups.T
            chosen = scores[np.arange(len(rows)), self.parts.group.take(tokens[rows])]
            found[rows] = chosen - _log_total(scores)
        for group in np.flatnonzero((np.diff(ends) > 0) & (self.parts.sizes > 1)).tolist():
            first, last = self.parts.first[group : group + 2]
            targets = self.rows[self.units + first : self.units + last].T
            step = max(1, SCORED // int(last - first))
            for at in range(ends[group], ends[group + 1], step):
                rows = order[at : min(at + step, ends[group + 1])]
                scores = predicted[at : at + len(rows)] @ targets
                chosen = scores[np.arange(len(rows)), tokens[rows] - first]
                found[rows] += chosen - _log_total(scores)
        return found


def _changes(block: int, uses: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    """The changes of a block's used rows, in half precision, which is exact enough and saves disk."""
    used = np.flatnonzero(uses)
    parts = (used.astype(np.uint16), uses[used], change[used].astype(np.float16))
    columns = [pa.array([block], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)]
    return pa.RecordBatch.from_arrays(columns, ["block", "used", "uses", "change"])


def trained(documents: DataFrame, groups: Broadcast, rounds: int = ROUNDS) -> np.ndarray:
    """Train on all documents: partitions learn from the same start, and their changes are averaged.

    Each round takes its share of the documents, so that every document is learned once.

    A partition's row counts by its uses there, so that rare words are not held back by partitions
    without them.  Rows are averaged in blocks, in two steps, so that the blocks of many partitions spread
    over all tasks; the driver receives each block once.
    """
    spark = documents.sparkSession
    rows = LogBilinear.start(groups.value).rows
    changes = "block int, used binary, uses binary, change binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random = LogBilinear(groups.value, start.value.copy()), np.random.default_rng(0)
        squares, uses = np.full(own.rows.shape, SQUARES, np.float32), np.zeros(len(own.rows), np.int64)
        for batch in batches:
            for texts in byte_batches(batch["units"]):
                own.train(texts, squares, uses, random)
        for at in range(0, len(uses), BLOCK):
            if uses[at : at + BLOCK].any():
                yield _changes(at, uses[at : at + BLOCK], own.rows[at : at + BLOCK] - start.value[at : at + BLOCK])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in batch.to_pylist():
                total, weight = totals.setdefault(part["block"], (np.zeros((BLOCK, DIMENSIONS)), np.zeros(BLOCK, np.int64)))
                used, uses = np.frombuffer(part["used"], np.uint16), np.frombuffer(part["uses"], np.int64)
                total[used] += uses[:, None] * np.frombuffer(part["change"], np.float16).reshape(-1, DIMENSIONS).astype(np.float64)
                weight[used] += uses
        for block, (total, weight) in totals.items():
            yield _changes(block, weight, total / np.maximum(weight, 1)[:, None])

    for number in range(rounds):
        start = spark.sparkContext.broadcast(rows)
        own = documents.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == number)
        models = own.select("units").mapInArrow(learn, changes)
        rows = rows.copy()
        spread = models.withColumn("some", F.spark_partition_id() % STEP).repartition("block", "some").drop("some")
        merged = spread.mapInArrow(average, changes).repartition("block").mapInArrow(average, changes)
        for part in merged.collect():
            used = part["block"] + np.frombuffer(part["used"], np.uint16).astype(np.int64)
            rows[used] += np.frombuffer(part["change"], np.float16).reshape(-1, DIMENSIONS)
        start.destroy()
    return rows


def text_scores(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``, the log10 probability of its text, by word frequency and by the model.

    Columns: ``doc_id``; ``held_out``, true for those that nothing was learned from; ``n_tokens``, the
    words and one end; ``n_known``, those that occur in training; ``train_tokens``; ``base_score``, the
    sum of log10((n + 0.5) / (train_tokens + 0.5 (distinct + 1))); and ``score``, the model's.  Null
    and empty texts are one end.  Repeated rows are each counted and scored; other columns are ignored.
    """
    spark = docs.sparkSession
    counts = materialize(word_counts(docs.where(~held_out(F.col("doc_id")))), "word-counts")
    known = vocabulary(counts)
    shared = spark.sparkContext.broadcast(known)
    documents = materialize(encoded(docs, shared).withColumn("row", F.monotonically_increasing_id()), "word-units")
    shared.destroy()
    learned = documents.where(~F.col("held_out"))

    mass = np.concatenate([known.counts[known.own] + 0.5, known.shared_mass])
    groups = spark.sparkContext.broadcast(Groups.of(mass, int(known.own[: known.frequent.index(END)].sum())))
    rows = spark.sparkContext.broadcast(trained(learned, groups))
    log_mass = np.log10(known.shared_mass)

    @F.arrow_udf("double")
    def unit_score(column: pa.Array) -> pa.Array:
        model, found = LogBilinear(groups.value, rows.value), []
        held = model.units - SHARED_UNITS
        for texts in byte_batches(column):
            tokens, before = with_context(texts, groups.value.end)
            logs = model.logs(tokens, before) / np.log(10)
            logs[tokens >= held] -= log_mass[tokens[tokens >= held] - held]
            found.append(np.add.reduceat(logs, np.cumsum([0, *(len(t) // 4 for t in texts[:-1])])))
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    rare = (
        documents.select("row", F.inline("rare"))
        .withColumnRenamed("n", "uses")
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("uses") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"),
            F.sum(F.when(F.col("n").isNull(), F.col("uses")).otherwise(0)).alias("unknown"),
        )
    )
    rare_log, total = F.coalesce("rare_log", F.lit(0.0)), known.tokens + 0.5 * (known.distinct + 1)
    return (
        documents.select("row", "doc_id", "held_out", "n_tokens", "frequent_log", "shared_log", unit_score("units").alias("unit_log"))
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
            F.lit(known.tokens).cast("bigint").alias("train_tokens"),
            (F.col("frequent_log") + rare_log - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
            (F.col("unit_log") + F.col("shared_log") + rare_log).alias("score"),
        )
    )
