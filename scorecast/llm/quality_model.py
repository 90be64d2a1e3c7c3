"""Quality scores by co-training a text view and a metadata view.

One classifier sees only what the text is like, the other only the page's
metadata.  Over several rounds each scores all unlabelled documents and labels those
that it is surest of for the other one, which learns from a sample of them.  Both are
then calibrated on labelled documents that neither has learned from, and the calibrated
views are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch
from scorecast.llm.quality_rules import Counts
from scorecast.llm.storage import stored
from scorecast.llm.texts import blocks

#: Bounds of the two samples that a classifier learns from.
LABELLED_SAMPLE = 4000
PSEUDO_LABELLED_SAMPLE = 4000
METADATA = ["source", "lang"]
SIGNS = 18
#: Log-odds lie within this range; they are counted in steps of a hundredth.
MOST_ODDS = 30
STEPS = 100


def text_view(c: Counts) -> np.ndarray:
    """Rates of a text's signs of quality, and which of them are high."""
    words, chars = np.maximum(c.words, 1), np.maximum(c.word_chars, 1)
    lines = 1 + c.per_text(c.block.data == 10)
    digits = c.per_text((c.block.data >= 48) & (c.block.data < 58))
    rates = np.stack([
        c.symbols / words, c.repeat_words / words, c.stutters / words, c.dup_lines / lines,
        c.upper / np.maximum(c.letters, 1), 1 - np.minimum(c.letters / chars, 1), digits / chars,
        np.abs(chars / words - 5.5) / 5.5, 1 / words], axis=1)
    return np.concatenate([np.minimum(rates, 1), np.minimum(10 * rates, 1)], axis=1)


@dataclass
class Logistic:
    """A logistic regression; the last weight is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        """Newton's method with an L2 penalty on all but the intercept."""
        x = np.column_stack([x, np.ones(len(x))])
        w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
        ridge[-1] = 1e-3
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (y - p) - ridge * w
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(curve, slope)
            w = w + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
            if np.abs(step).max() < 1e-6:
                break
        return cls(w)

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -MOST_ODDS, MOST_ODDS)


@dataclass
class Evidence:
    """Naive Bayes over metadata: what each known value says for good quality.

    ``values`` are hashes of column and value, in order.  Values that no learned document has
    say nothing.
    """

    values: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Evidence:
        values, at = np.unique(x.ravel(), return_inverse=True)
        seen = np.bincount(at, minlength=len(values))
        good = np.bincount(at, np.repeat(y, x.shape[1]), len(values))
        all_good, n = float(y.sum()), len(y)
        weights = (np.log((good + 1) / (all_good + 2))
                   - np.log((seen - good + 1) / (n - all_good + 2)))
        return cls(values, weights, float(np.log((all_good + 1) / (n - all_good + 1))))

    def odds(self, x: np.ndarray) -> np.ndarray:
        if not len(self.values):
            return np.full(len(x), self.prior)
        at = np.minimum(np.searchsorted(self.values, x), len(self.values) - 1)
        said = np.where(self.values[at] == x, self.weights[at], 0).sum(axis=1)
        return np.clip(self.prior + said, -MOST_ODDS, MOST_ODDS)


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


@dataclass
class CoTrained:
    """The two views' classifiers, their calibrations, and their combination."""

    views: list[Logistic | Evidence]
    calibrations: list[Logistic]
    combined: Logistic

    def scores(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated probability of each view and of both together."""
        odds = [c.odds(m.odds(x)[:, None])
                for m, c, x in zip(self.views, self.calibrations, views)]
        return (probability(odds[0]), probability(odds[1]),
                probability(self.combined.odds(np.stack(odds, axis=1))))


def _steps(odds: np.ndarray) -> np.ndarray:
    return np.floor((odds + MOST_ODDS) * STEPS).astype(np.int64)


def surest(counts: np.ndarray, bad: float, good: float) -> tuple[np.ndarray, np.ndarray]:
    """What share of each step of log-odds is among the ``bad`` lowest and ``good`` highest rows.

    Rows that a view finds more likely good are never among the lowest, nor the other way round.
    """
    def first(n: np.ndarray, most: float) -> np.ndarray:
        return np.clip((most - (np.cumsum(n) - n)) / np.maximum(n, 1), 0, 1)

    low, high = first(counts, bad), first(counts[::-1], good)[::-1]
    low[MOST_ODDS * STEPS:] = 0
    high[:MOST_ODDS * STEPS + 1] = 0
    return low, high


def _matrices(b: pa.RecordBatch) -> list[np.ndarray]:
    """Both views of a batch of stored rows."""
    return [b.column(k).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for k, width in ((1, SIGNS), (2, len(METADATA)))]


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for block in blocks(b.column(1)):
            part = b.slice(block.rows.start, block.n)
            ends = pa.array(np.arange(block.n + 1, dtype=np.int32) * SIGNS)
            signs = pa.array(text_view(Counts(block)).ravel())
            yield batch(doc_id=part.column(0), text=pa.ListArray.from_arrays(ends, signs),
                        metadata=part.column(2), draw=part.column(3))


def _count_odds(views: list[Logistic | Evidence]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * MOST_ODDS * STEPS + 1), np.int64)
        for b in batches:
            for k, (view, x) in enumerate(zip(views, _matrices(b))):
                counts[k] += np.bincount(_steps(view.odds(x)), minlength=counts.shape[1])
        teacher, step = np.nonzero(counts)
        yield batch(teacher=teacher, step=step, n=counts[teacher, step])
    return run


def _choose(views: list[Logistic | Evidence], shares: list[tuple[np.ndarray, np.ndarray]],
            turn: float):
    """Rows that each view labels for the other one; ``shares`` says how many of each step."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            xs, draw = _matrices(b), (b.column(3).to_numpy() + turn) % 1
            for k, (low, high) in enumerate(shares):
                step = _steps(views[k].odds(xs[k]))
                good = draw >= 1 - high[step]
                rows = np.flatnonzero(good | (draw < low[step]))
                yield batch(pupil=np.full(len(rows), 1 - k), quality=good[rows].astype(float),
                            text=b.column(1).take(pa.array(rows)),
                            metadata=b.column(2).take(pa.array(rows)))
    return run


def _collected(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Both views, the labels and a fourth column of a bounded sample, in a fixed order."""
    found = rows.toPandas()
    views = [np.array(found[c].tolist(), kind).reshape(-1, n) for c, kind, n in (
        ("text", float, SIGNS), ("metadata", np.int64, len(METADATA)))]
    y, extra = found["quality"].to_numpy(float), found["extra"].to_numpy(float)
    order = np.lexsort([*views[0].T, *views[1].T, y, extra])
    return [v[order] for v in views], y[order], extra[order]


def co_train(rows: DataFrame, labelled: int, pseudo_labelled: int, rounds: int = 4,
             share: float = 0.05) -> CoTrained:
    """Let two views teach each other.

    A quarter of the labelled sample is set aside for the calibration.  In round r, either view
    labels the surest r times ``share`` of all unlabelled rows for the other one, in the classes'
    proportion, and about ``pseudo_labelled`` of those are learned from.
    """
    known, unknown = rows.where("quality is not null"), rows.where("quality is null")
    part = labelled / max(known.count(), 1)
    xs, y, draw = _collected(known.where(F.col("draw") < part).withColumn("extra", F.col("draw")))
    aside = np.floor(draw * 2**30).astype(np.int64) % 4 == 3
    own, taught = [[x[~aside] for x in xs], y[~aside]], float(y.mean()) if len(y) else 0.5
    fits = [Logistic.fit, Evidence.fit]
    views = [fit(x, own[1]) for fit, x in zip(fits, own[0])]
    for turn in range(1, rounds + 1 if len(own[1]) else 1):
        counts = np.zeros((2, 2 * MOST_ODDS * STEPS + 1))
        for r in unknown.select("doc_id", "text", "metadata").mapInArrow(
                _count_odds(views), "teacher long, step long, n long").groupBy(
                "teacher", "step").agg(F.sum("n").alias("n")).collect():
            counts[r.teacher, r.step] = r.n
        n = turn * share * counts[0].sum()
        rate = min(1.0, pseudo_labelled / max(n, 1))
        shares = [tuple(rate * s for s in surest(c, n * (1 - taught), n * taught)) for c in counts]
        new, labels, pupil = _collected(unknown.select("doc_id", "text", "metadata", "draw").mapInArrow(
            _choose(views, shares, turn * 0.618), "pupil long, quality double, text array<double>, "
            "metadata array<long>").withColumnRenamed("pupil", "extra"))
        views = [fit(np.concatenate([own[0][k], new[k][pupil == k]]),
                     np.concatenate([own[1], labels[pupil == k]])) for k, fit in enumerate(fits)]
    odds = [m.odds(x[aside]) for m, x in zip(views, xs)]
    calibrations = [Logistic.fit(o[:, None], y[aside], 0.1) for o in odds]
    both = np.stack([c.odds(o[:, None]) for c, o in zip(calibrations, odds)], axis=1)
    return CoTrained(views, calibrations, Logistic.fit(both, y[aside], 0.1))


def _score(model: CoTrained):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text, meta, score = model.scores(_matrices(b))
            yield batch(doc_id=b.column(0), text_score=text, metadata_score=meta, score=score,
                        kept=score >= 0.5)
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_SAMPLE,
                   pseudo_labelled: int = PSEUDO_LABELLED_SAMPLE) -> DataFrame:
    """Score every document's quality.

    ``docs`` has doc_id, text, source and lang, ``labels`` doc_id and quality (1 or 0).
    Returns doc_id, text_score, metadata_score, score (probability of good quality)
    and kept (score of one half or more), one row per input row.  A classifier learns from
    about ``labelled`` labelled documents and, in each round, ``pseudo_labelled`` of those that
    the other one labels; which ones follows from a hash of their ids.  Null texts count as
    empty, null metadata as a value of its own.  A document with several labels has the lowest.
    Without any label all scores are 0.5.
    """
    draw = F.pmod(F.xxhash64(F.lit(1), F.col("doc_id").cast("long")), F.lit(1 << 40)) / (1 << 40)
    read = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        F.array(*[F.xxhash64(F.lit(k), F.col(c).cast("string")) for k, c in enumerate(METADATA)]),
        draw)
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy(
        F.col("doc_id").cast("long")).agg(F.min("quality").cast("double").alias("quality"))
    views = read.mapInArrow(
        _views, "doc_id long, text array<double>, metadata array<long>, draw double")
    # Texts are read once; all rounds and the scores work on the stored views.
    rows = stored(views.join(known, "doc_id", "left").select(*views.columns, "quality"), "views")
    return rows.select("doc_id", "text", "metadata").mapInArrow(
        _score(co_train(rows, labelled, pseudo_labelled)), "doc_id long, text_score double, "
        "metadata_score double, score double, kept boolean")
