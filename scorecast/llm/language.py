"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent nets read windows of a text's bytes, one from either end.
Together they label every byte, and a document's probabilities are the mean over
its bytes.  The net is trained in numpy by backpropagation through time on a
bounded sample of labelled documents; tasks get the trained weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch
from scorecast.llm.texts import TextBlock, blocks

WINDOW = 64
HIDDEN = 8
#: At most about this many labelled documents of each language are learned from.
#: Texts that mix two languages score about a half; those that fit none score less than this.
LEAST_SCORE = 0.35
SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"


@dataclass
class Direction:
    """One gated recurrent layer: rows are reset, update and candidate units."""

    inputs: np.ndarray
    state: np.ndarray
    output: np.ndarray

    def run(self, window: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Label scores (step, language, window) for bytes given as (step, window)."""
        h_size = self.state.shape[1]
        h = np.zeros((h_size, window.shape[1]), np.float32)
        out = np.empty((len(window), len(self.output), window.shape[1]), np.float32)
        for t, byte in enumerate(window):
            x, u = np.take(self.inputs, byte, axis=1), self.state @ h
            gates = x[:2 * h_size]
            gates += u[:2 * h_size]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            reset, update, inner = gates[:h_size], gates[h_size:], u[2 * h_size:]
            new = np.tanh(x[2 * h_size:] + reset * inner)
            if kept is not None:
                kept.append((h, reset, update, inner, new))
            h = new + update * (h - new)
            np.matmul(self.output, h, out=out[t])
        return out

    def slopes(self, window: np.ndarray, kept: list, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weight tables by backpropagation through time."""
        n = self.state.shape[1]
        d_state, d_output = np.zeros_like(self.state), np.zeros_like(self.output)
        d_gates = np.empty((len(window), 3 * n, window.shape[1]), np.float32)
        d_h = np.zeros((n, window.shape[1]), np.float32)
        for t in reversed(range(len(window))):
            h, reset, update, inner, new = kept[t]
            d_output += error[t] @ (new + update * (h - new)).T
            d_h = d_h + self.output.T @ error[t]
            d_new = d_h * (1 - update) * (1 - new * new)
            d = d_gates[t]
            d[:n] = d_new * inner * reset * (1 - reset)
            d[n:2 * n] = d_h * (h - new) * update * (1 - update)
            d[2 * n:] = d_new
            through = d.copy()
            through[2 * n:] *= reset
            d_state += through @ h.T
            d_h = d_h * update + self.state.T @ through
        flat = d_gates.transpose(1, 0, 2).reshape(3 * n, -1)
        d_inputs = np.array([np.bincount(window.ravel(), row, 256) for row in flat], np.float32)
        return [d_inputs, d_state, d_output]


@dataclass
class LanguageModel:
    """The trained net; ``languages`` names its labels in order."""

    languages: list[str]
    forward: Direction
    backward: Direction

    def positions(self, window: np.ndarray) -> np.ndarray:
        """Language probabilities (step, language, window) of every byte."""
        scores = self.forward.run(window) + self.backward.run(window[::-1])[::-1]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        return scores / scores.sum(axis=1, keepdims=True)

    def documents(self, block: TextBlock) -> np.ndarray:
        """Mean probabilities (text, language) over the bytes of each text."""
        sizes = np.diff(block.bounds)
        count = -(-sizes // WINDOW)
        text = np.repeat(np.arange(block.n), count)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
        # The last window ends with its text and reads a part twice, which counts once.
        start = np.maximum(np.minimum(place, sizes[text] - WINDOW), 0)
        known = place - start
        total = np.zeros((block.n, len(self.languages)))
        steps = np.arange(WINDOW)
        for k in range(0, len(text), 2048):
            part = slice(k, k + 2048)
            at = start[part] + steps[:, None]
            inside = at < sizes[text[part]]
            cells = np.where(inside, at + block.bounds[text[part]], 0)
            window = np.where(inside, block.data[cells], np.uint8(32))
            weight = (inside & (steps[:, None] >= known[part])).astype(np.float32)
            found = (self.positions(window) * weight[:, None]).sum(axis=0)
            np.add.at(total, text[part], found.T)
        return total / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, steps: int = 500,
          windows: int = 128, rate: float = 0.02, seed: int = 3) -> LanguageModel:
    """Fit the net on random windows of labelled texts, languages in equal shares."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_label = [[np.frombuffer(t, np.uint8) for t, x in zip(texts, labels) if x == lang and t]
                for lang in languages]
    shapes = [(3 * hidden, 256), (3 * hidden, hidden), (len(languages), hidden)]
    model = LanguageModel(languages, *(Direction(*(
        (rng.standard_normal(s) * w).astype(np.float32) for s, w in zip(shapes, (0.3, 0.3, 0.1))))
        for _ in range(2)))
    usable = [i for i, own in enumerate(by_label) if own]
    if len(usable) < 2:
        return model
    weights = [w for d in (model.forward, model.backward) for w in (d.inputs, d.state, d.output)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        label = rng.choice(usable, windows)
        window = np.full((WINDOW, windows), 32, np.uint8)
        for i, k in enumerate(label):
            own = by_label[k][rng.integers(len(by_label[k]))]
            at = rng.integers(max(1, len(own) - WINDOW + 1))
            part = own[at:at + WINDOW]
            window[:len(part), i] = part
        kept: tuple[list, list] = ([], [])
        scores = (model.forward.run(window, kept[0])
                  + model.backward.run(window[::-1], kept[1])[::-1])
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[:, label, np.arange(windows)] -= 1
        error /= error.shape[0] * error.shape[2]
        slopes = (model.forward.slopes(window, kept[0], error)
                  + model.backward.slopes(window[::-1], kept[1], error[::-1]))
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, a, b in zip(weights, slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= now * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_sample(docs: DataFrame, learn: Column, per_language: int) -> list:
    """About ``per_language`` rows (lang, text) of each language, chosen by hash."""
    known = docs.where(learn & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = known.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], per_language / row["count"]).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) < share * (1 << 30)
    return known.where(drawn & (F.length("text") < 200_000)).select("lang", "text").limit(
        2 * per_language * max(1, len(counts))).collect()


def _labels(model: LanguageModel, block: TextBlock) -> tuple[list[str], np.ndarray]:
    """Language and score of each text of a block."""
    mean = model.documents(block)
    letters = [any(map(str.isalpha, block.text(i).decode("utf-8"))) for i in range(block.n)]
    names = [model.languages[k] if has else UNDETERMINED
             for k, has in zip(mean.argmax(axis=1), letters)]
    return names, np.where(letters, np.clip(mean.max(axis=1), 0, 1), 0.0)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(1)):
                names, score = _labels(model, block)
                yield batch(doc_id=b.column(0).slice(block.rows.start, block.n),
                            lang_pred=names, score=score)
    return run


def _keep(model: LanguageModel, column: int, wanted: list[str], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(column)):
                names, score = _labels(model, block)
                good = np.isin(names, wanted) & (score >= least)
                yield b.slice(block.rows.start, block.n).filter(pa.array(good))
    return run


def fit_language_model(docs: DataFrame, learn: Column | None = None,
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on a bounded sample of the rows that ``learn`` allows (default: all)."""
    sample = labelled_sample(docs, F.lit(True) if learn is None else learn, per_language)
    model = train([r.text.encode("utf-8") for r in sample], [r.lang for r in sample])
    if model.languages:
        return model
    return LanguageModel([UNDETERMINED], *(Direction(
        d.inputs, d.state, np.zeros((1, HIDDEN), np.float32))
        for d in (model.forward, model.backward)))


def identify_language(docs: DataFrame, learn: Column | None = None,
                      per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict each document's language from its whole text.

    Takes doc_id, text and lang.  ``learn`` says which rows may be learned from
    (default: all with a lang).  Returns doc_id, lang_pred and score (mean
    probability of that language over the text's bytes).  Null texts and texts
    without a letter are ``und`` with score 0.  If no row has both a text and a
    language, every text is ``und``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.col("lang").cast("string"))
    model = fit_language_model(docs, learn, per_language)
    return docs.select("doc_id", "text").mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, languages: list[str] | None = None,
                    least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows whose text is in one of ``languages`` (default: all that ``docs`` names).

    All columns stay as they are, and repeated rows too.  Null texts, texts without a letter and
    texts that fit no language by ``least_score`` go.  If no row has both a text and a
    language, nothing can be learned and every row stays.
    """
    model = fit_language_model(docs)
    known = [name for name in model.languages if name != UNDETERMINED]
    if not known:
        return docs
    wanted = known if languages is None else [name for name in known if name in languages]
    return docs.mapInArrow(_keep(model, docs.columns.index("text"), wanted, least_score), docs.schema)
