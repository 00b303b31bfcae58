"""Tell good documents from bad ones with two classifiers that teach each other.

One classifier sees the text's content as byte trigrams; the other sees the
page's facts: source, language, length and layout.  Both start from the labelled
documents.  In each round, both go through the whole corpus, and each one labels
documents that it is sure of for the other.  Their views are then calibrated on
labelled documents held out from training, and combined to score the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.llm.common import keep, read_corpus, text_slices
from routehouse.llm.hashing import word_hashes
from routehouse.llm.running import shuffled

LABELLED = 6_000
TAUGHT = 6_000
TRIGRAMS = 2048
ROUNDS = 3
_FACTS = 8
_NAMES = 64

# Byte classes of a page's layout: capitals, digits, ASCII punctuation, line ends.
_CLASSES = np.zeros((4, 256), np.float32)
_CLASSES[0, 65:91] = 1
_CLASSES[1, 48:58] = 1
_CLASSES[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_CLASSES[3, [10, 13]] = 1


def _name_slot(kind: str, name: str | None) -> int:
    return sum((k + 1) * b for k, b in enumerate(f"{kind}:{name}".encode())) % _NAMES


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views of (doc_id, text, source, lang): trigram shares, and page facts."""
    content, facts = [], []
    rows = pa.array(np.arange(batch.num_rows))
    for keys, data, offsets in text_slices(rows, batch.column(1)):
        size = np.diff(offsets)
        owner = np.repeat(np.arange(len(keys)), size)
        wide = data.astype(np.int64)
        grams = (wide[:-2] * 961 + wide[1:-1] * 31 + wide[2:]) * 40503 % 65521 % TRIGRAMS if len(data) > 2 else wide[:0]
        inside = owner[2:] == owner[:-2]
        counts = np.bincount((owner[:-2] * TRIGRAMS + grams)[inside] if len(grams) else grams, minlength=len(keys) * TRIGRAMS)
        shares = np.sqrt(counts.reshape(len(keys), TRIGRAMS) / np.maximum(size - 2, 1)[:, None])
        content.append(shares.astype(np.float32))
        words, bounds = word_hashes(data, offsets, lower=True)
        count = np.diff(bounds)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
        per_byte = [np.bincount(owner, kind[data], len(keys)) / np.maximum(size, 1) for kind in _CLASSES]
        facts.append(np.column_stack([np.log1p(size), distinct / np.maximum(count, 1) ** .9, np.log1p(size / np.maximum(count, 1)),
                                      *(np.sqrt(x) * 3 for x in per_byte), size == 0]).astype(np.float32))
    names = np.zeros((batch.num_rows, _NAMES), np.float32)
    for kind, column in (("source", 2), ("lang", 3)):
        names[np.arange(len(names)), [_name_slot(kind, x) for x in batch.column(column).to_pylist()]] = .3
    empty = lambda width: np.zeros((0, width), np.float32)
    return np.concatenate([empty(TRIGRAMS), *content]), np.hstack([np.concatenate([empty(_FACTS), *facts]), names])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """A logistic regression on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 150, decay: float = 1e-3) -> Logistic:
        # In place: the samples are the largest thing in the driver's memory.
        x = x.astype(np.float32)
        centre = x.mean(axis=0)
        x -= centre
        scale = np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + np.float32(1e-3)
        x /= scale
        both = np.where(y > 0, .5 / max(y.mean(), 1e-6), .5 / max(1 - y.mean(), 1e-6)).astype(np.float32)
        w, b = np.zeros(x.shape[1], np.float32), 0.0
        speed_w, speed_b, rate = np.zeros_like(w), 0.0, 4 / (1 + float(np.einsum("ij,ij->", x, x)) / len(x))
        for _ in range(steps):
            error = both * (_sigmoid(x @ w + b) - y)
            speed_w = .9 * speed_w - rate * (x.T @ error / len(y) + decay * w)
            speed_b = .9 * speed_b - rate * float(error.mean())
            w, b = w + speed_w, b + speed_b
        return cls(centre, scale, w, b)

    def logit(self, x: np.ndarray) -> np.ndarray:
        weights = self.weights / self.scale
        return x @ weights + (self.bias - self.centre @ weights)


@dataclass
class CoTrained:
    """Both classifiers and the calibrated combination of their views."""

    content: Logistic
    facts: Logistic
    combined: Logistic

    def score(self, content: np.ndarray, facts: np.ndarray) -> np.ndarray:
        """Probability that a document is good."""
        return _sigmoid(self.combined.logit(self._views(content, facts)))

    def _views(self, content: np.ndarray, facts: np.ndarray) -> np.ndarray:
        return np.clip(np.column_stack([self.content.logit(content), self.facts.logit(facts)]), -12, 12)

    @classmethod
    def fit(cls, views: tuple[np.ndarray, np.ndarray], good: np.ndarray,
            teach: Callable[[list[Logistic]], list[tuple[np.ndarray, np.ndarray]]], rounds: int = ROUNDS) -> CoTrained:
        """``good`` holds 1 or 0 for each row of ``views``; a quarter of each kind calibrates.

        ``teach`` gives each classifier the view and labels of documents that the other one is sure of.
        """
        held = np.zeros(len(good), bool)
        for kind in (0, 1):
            held[np.flatnonzero(good == kind)[3::4]] = True
        known = [[v[~held]] for v in views]
        labels = [[good[~held]], [good[~held]]]
        models = [Logistic.fit(v[0], good[~held]) for v in known]
        for _ in range(rounds):
            for pupil, (view, label) in enumerate(teach(models)):
                known[pupil].append(view)
                labels[pupil].append(label)
            models = [Logistic.fit(np.concatenate(known[k]), np.concatenate(labels[k])) for k in (0, 1)]
        model = cls(*models, models[0])
        model.combined = Logistic.fit(model._views(views[0][held], views[1][held]), good[held], steps=600, decay=1e-2)
        return model


def _columns(docs: DataFrame) -> list:
    return [F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string").alias("source"),
            F.col("lang").cast("string").alias("lang")]


def _sampled_views(picked: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Both views of the picked documents, as compact as they were sent, and their labels, in random order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, facts = features(batch)
            pack = lambda x: pa.array([r.tobytes() for r in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), pack(content.astype(np.float16)), pack(facts)],
                                             ["doc_id", "good", "content", "facts"])
    rows = (picked.select("doc_id", "text", "source", "lang", "good")
            .mapInArrow(run, "doc_id long, good int, content binary, facts binary").toArrow())
    # The same order whichever way the rows arrived.
    order = np.argsort(rows.column("doc_id").to_numpy())[np.random.Generator(np.random.PCG64(3)).permutation(rows.num_rows)]
    views = []
    for name, kind, width in (("content", np.float16, TRIGRAMS), ("facts", np.float32, _FACTS + _NAMES)):
        view = np.zeros((rows.num_rows, width), kind)
        for at, row in zip(order.argsort(), rows.column(name)):
            view[at] = np.frombuffer(row.as_buffer(), kind)
        views.append(view)
    return views, rows.column("good").to_numpy().astype(np.float32)[order]


def _sure_documents(docs: DataFrame, models: list[Logistic], used: np.ndarray, each: int) -> dict[int, int]:
    """Documents of the whole corpus that one classifier is sure of, at random: id -> 2 * pupil + label.

    At most ``each`` good and ``each`` bad ones for either pupil, none of them in ``used``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = part.column(0).to_numpy()
                free = ~np.isin(ids, used)
                for teacher, view in enumerate(features(part)):
                    chance = _sigmoid(models[teacher].logit(view))
                    sure = free & ((chance > .97) | (chance < .03))
                    lesson = 2 * (1 - teacher) + (chance[sure] > .5)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[sure]), pa.array(lesson.astype(np.int32))], ["doc_id", "lesson"])
    sure = keep(docs.select(*_columns(docs)).where("doc_id IS NOT NULL").mapInArrow(run, "doc_id long, lesson int"), "quality-sure")
    picked: dict[int, int] = {}
    for lesson in range(4):
        for row in sure.where(F.col("lesson") == lesson).orderBy(shuffled("doc_id", seed=lesson), "doc_id").limit(each).collect():
            picked.setdefault(row.doc_id, lesson)
    return picked


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, taught: int = TAUGHT) -> CoTrained | None:
    """Train on at most ``labelled`` labelled documents and ``taught`` others that the classifiers label for each other.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null and
    contradictory labels are ignored.  Good and bad documents make up half of the
    labelled ones each, or as many as there are.  Returns None if fewer than four
    documents of either kind are labelled.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").cast("int").alias("good"), F.max("quality").alias("_max")).where("good = _max").drop("_max"))
    there = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    bad, good = (known.where(F.col("good") == kind).orderBy(shuffled("doc_id"), "doc_id")
                 .limit(max(labelled // 2, labelled - there.get(1 - kind, 0))) for kind in (0, 1))
    # All samples are bounded, so they can be sent to every executor and their features to the driver.
    sample = lambda picked: _sampled_views(docs.select(*_columns(docs)).join(F.broadcast(picked), "doc_id"))
    chosen = bad.union(good).toPandas()
    views, good = sample(docs.sparkSession.createDataFrame(list(zip(chosen.doc_id.tolist(), chosen.good.tolist())), "doc_id long, good int"))
    if min((good == 1).sum(), (good == 0).sum()) < 4:
        return None
    used = chosen.doc_id.to_numpy(np.int64)

    def teach(models: list[Logistic]) -> list[tuple[np.ndarray, np.ndarray]]:
        nonlocal used
        picked = _sure_documents(docs, models, used, taught // (4 * ROUNDS))
        used = np.concatenate([used, np.array(list(picked), np.int64)])
        seen, lesson = sample(docs.sparkSession.createDataFrame(list(picked.items()), "doc_id long, good int"))
        return [(seen[pupil][lesson // 2 == pupil], lesson[lesson // 2 == pupil] % 2) for pupil in (0, 1)]
    return CoTrained.fit(tuple(views), good, teach)


def score_documents(docs: DataFrame, model: CoTrained | None, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (probability of a good document) and ``kept`` for every document.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``, all nullable;
    other columns are ignored.  Documents scoring under ``least`` are not kept.
    Without a model all are kept and have no score.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                score = model.score(*features(part)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score), pa.array(score >= least)], ["doc_id", "score", "kept"])
    return docs.select(*_columns(docs)).mapInArrow(run, "doc_id long, score double, kept boolean")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    docs = read_corpus(spark, source_dir)
    return score_documents(docs, train(docs, read_corpus(spark, source_dir, "labels")))
