"""Toxicity scores from a factorization machine over hashed terms.

Terms are the five-byte strings of a text, hashed into a table, so a root is
recognised in all its forms. The terms whose presence differs most between
toxic and clean labelled documents are the model's inputs. Beside a weight per
term the machine learns a short vector per term, and the product of two
vectors weighs the two terms standing in one document: an insult with the
mention of a group can count for more than the two apart.

The model is fitted on a bounded sample of labelled documents; scoring runs
where the documents are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import hashing

#: Labelled documents used for fitting at most, and terms of the model at most.
SAMPLE, TERMS = 20_000, 4_096
TERM_BYTES, TABLE = 5, 1 << 20
FACTORS, EPOCHS, BATCH, RATE, DECAY = 4, 30, 256, 0.02, 1e-4
#: Terms enter the model from this difference on, in standard deviations of chance.
DEVIATIONS = 5.0


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slot of the term at each place, and the places where each row begins; none spans two rows."""
    data, edges = hashing.lower(data[offsets[0]:offsets[-1]]), offsets - offsets[0]
    code = np.zeros(max(0, len(data) - TERM_BYTES + 1), np.uint64)
    for i in range(TERM_BYTES):
        code = (code << np.uint64(8)) | data[i:i + len(code)]
    slots = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int32)
    for i in range(1, TERM_BYTES):
        inner = edges[1:-1] - i
        slots[inner[(inner >= 0) & (inner < len(slots))]] = TABLE
    return slots, edges


@dataclass
class Machine:
    """A fitted model: the slots of its terms, a weight and a vector for each, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def inputs(self, data: np.ndarray, offsets: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and term of each distinct model term in each row."""
        slots, edges = _terms(data, offsets)
        term = number[slots]
        places = np.flatnonzero(term >= 0)
        rows = np.searchsorted(edges, places, "right") - 1
        pairs = np.unique(rows * len(self.slots) + term[places]) if len(places) else np.empty(0, np.int64)
        return pairs // max(1, len(self.slots)), pairs % max(1, len(self.slots))

    def numbers(self) -> np.ndarray:
        """The number of the term in each table slot, -1 for none."""
        number = np.full(TABLE + 1, -1, np.int64)
        number[self.slots] = np.arange(len(self.slots))
        return number

    def margins(self, rows: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and its sum of vectors."""
        linear = np.bincount(rows, self.weights[terms], n)
        vectors = self.vectors[terms]
        sums = np.stack([np.bincount(rows, vectors[:, f], n) for f in range(vectors.shape[1])], axis=1)
        squares = np.bincount(rows, (vectors ** 2).sum(axis=1), n)
        return self.bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2, sums

    def fit(self, rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic loss by mini-batches of documents with Adam; ``rows`` ascend."""
        rng, n = np.random.default_rng(7), len(toxic)
        self.vectors = rng.normal(0, 0.01, self.vectors.shape)
        starts = np.searchsorted(rows, np.arange(n + 1))
        table = np.column_stack([self.weights, self.vectors])
        first, second, step = np.zeros_like(table), np.zeros_like(table), 0
        for _ in range(EPOCHS):
            order = rng.permutation(n)
            for begin in range(0, n, BATCH):
                chosen = order[begin:begin + BATCH]
                counts = starts[chosen + 1] - starts[chosen]
                own = np.repeat(np.arange(len(chosen)), counts)
                at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                used = terms[np.repeat(starts[chosen], counts) + at]
                margin, sums = self.margins(own, used, len(chosen))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[chosen]) / len(chosen)
                slope = np.column_stack([error[own], error[own, None] * (sums[own] - self.vectors[used])])
                gradient = DECAY * table
                for column in range(table.shape[1]):
                    gradient[:, column] += np.bincount(used, slope[:, column], len(table))
                step += 1
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                table -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
                self.weights, self.vectors = table[:, 0], table[:, 1:]
                self.bias -= RATE * 5 * error.sum()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of this task that hold each term, by label."""
    held = np.zeros((2, TABLE + 1), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        data, offsets = hashing.utf8(batch.column(0))
        for row in range(len(toxic)):
            held[int(toxic[row]), np.unique(_terms(data, offsets[row:row + 2])[0])] += 1
    slots = np.flatnonzero(held[:, :TABLE].sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (slots, held[0, slots], held[1, slots])],
                                     ["slot", "clean", "toxic"])


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          sample: int = SAMPLE) -> Machine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls and repeated ids are left out. Without
    documents of both labels the model has no terms and calls everything clean.
    """
    chosen = (labels.select(F.col("doc_id").alias(doc_id), F.col("toxic").cast("int").alias("toxic"))
              .filter(F.col(doc_id).isNotNull() & F.col("toxic").isin(0, 1)).dropDuplicates([doc_id])
              .orderBy(F.xxhash64(doc_id), doc_id).limit(sample))
    rows = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(F.col(text).alias("text"), "toxic")
    n = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    machine = Machine(np.empty(0, np.int64), np.empty(0), np.empty((0, FACTORS)), -5.0)
    if len(n) < 2:
        return machine
    share = (F.col("clean") + F.col("toxic")) / (n[0] + n[1])
    spread = F.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]) + F.lit(1e-12))
    terms = (rows.mapInArrow(_counts, "slot bigint, clean bigint, toxic bigint")
             .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .withColumn("strength", F.abs(F.col("toxic") / n[1] - F.col("clean") / n[0]) / spread)
             .filter(F.col("strength") >= DEVIATIONS).orderBy(F.desc("strength"), "slot").limit(TERMS).collect())
    machine.slots = np.array([r.slot for r in terms], np.int64)
    machine.weights, machine.vectors = np.zeros(len(terms)), np.zeros((len(terms), FACTORS))
    number = machine.numbers()

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.utf8(batch.column(0))
            found = [machine.inputs(data, offsets[row:row + 2], number)[1] for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), batch.column(1)],
                                             ["terms", "toxic"])

    inputs = rows.mapInArrow(held, "terms array<bigint>, toxic int").toArrow()
    found = inputs.column("terms").combine_chunks()
    lengths = np.array([len(x) for x in found.to_pylist()], np.int64)
    machine.fit(np.repeat(np.arange(len(lengths)), lengths), found.flatten().to_numpy(),
                inputs.column("toxic").to_numpy().astype(float))
    return machine


def score(spark: SparkSession, text: Column, machine: Machine) -> Column:
    """The probability that a text is toxic, from 0 to 1; null and empty texts have no terms that speak for it."""
    shipped = spark.sparkContext.broadcast(machine)  # at most TERMS small rows

    @F.pandas_udf("double")
    def probability(texts):
        model = shipped.value
        number = model.numbers()
        data, offsets = hashing.utf8(pa.array(texts, pa.string(), from_pandas=True))
        margins = [model.margins(*model.inputs(data, offsets[a:b + 1], number), b - a)[0]
                   for a, b in hashing.blocks(offsets)]
        return type(texts)(1 / (1 + np.exp(-np.clip(np.concatenate(margins or [np.empty(0)]), -30, 30))))

    return probability(text)
