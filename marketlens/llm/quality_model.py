"""Document quality by co-training: a text view and a metadata view teach each other.

The text view sees hashed character trigrams.  The metadata view sees the
document's language, source and size and its layout: lines, word lengths,
repeated words, symbols and capitals.  Each starts from the labelled documents.
In every round each view scores all other documents, and those it is sure of
become training documents of the other.  On labelled documents held back from
training, the two scores are then combined and calibrated.

At most `MAX_LABELLED` labels are used, chosen by a hash of the document's id.
Every document without one of them takes part in every round.  Both views'
features are stored once; a training step is one pass over them, in which each
task adds up its rows.  Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import add_columns
from marketlens.llm.quality_ledger import measure_column
from marketlens.llm.text_windows import LOWER, text_blocks
from marketlens.session import write_once

MAX_LABELLED = 4000
ROUNDS = 4
SURE = 0.97
TRIGRAM_BUCKETS = 256
NAME_BUCKETS = 16
LAYOUT_COLUMNS = 7
WIDTHS = (TRIGRAM_BUCKETS, LAYOUT_COLUMNS + 2 * NAME_BUCKETS)
KEEP_FROM = 0.5
# So many tasks add up what the tasks of a pass return; the driver adds up their results.
SUM_TASKS = 6

#: Turns a batch of rows into the features and the 0 or 1 answers of each regression.
Lessons = Callable[[pa.RecordBatch], list[tuple[np.ndarray, np.ndarray]]]


def text_view(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed character trigrams, a row per text."""
    parts = [np.zeros((0, TRIGRAM_BUCKETS), dtype=np.float32)]
    for block in text_blocks(texts):
        data = LOWER[block.data].astype(np.uint32)
        codes = (data[:-2] * 40503 + data[1:-1] * 2654435 + data[2:] * 97) >> 5 if len(data) > 2 else data[:0]
        row = np.repeat(np.arange(block.n_rows), np.diff(block.offsets))[: len(codes)]
        inside = np.arange(len(codes)) + 3 <= block.offsets[row + 1]
        places = row * TRIGRAM_BUCKETS + codes % TRIGRAM_BUCKETS
        counts = np.bincount(places[inside], minlength=block.n_rows * TRIGRAM_BUCKETS).reshape(-1, TRIGRAM_BUCKETS)
        parts.append(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32))
    return np.concatenate(parts)


def metadata_view(texts: pa.Array, lang: pa.Array, source: pa.Array) -> np.ndarray:
    """Size and layout measurements, then the language and the source as hashed one-hot columns."""
    m = {name: values.astype(np.float64) for name, values in measure_column(texts).items()}
    words, lines, letters = (np.maximum(m[c], 1) for c in ("n_words", "n_lines", "n_letters"))
    layout = [
        np.log1p(m["n_words"]), np.log1p(m["n_words"] / lines), np.minimum(m["word_chars"] / words, 40) / 10,
        m["n_repeat_words"] / words, m["n_dup_lines"] / lines, np.minimum(m["n_symbols"] / words, 2), m["n_capitals"] / letters,
    ]
    names = np.zeros((len(texts), 2 * NAME_BUCKETS))
    for shift, column in ((0, lang), (NAME_BUCKETS, source)):
        values = column.to_pylist()
        for i, value in enumerate(values):
            if value is not None:
                names[i, shift + zlib.crc32(value.encode()) % NAME_BUCKETS] = 0.3
    return np.column_stack([*layout, names])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of a logistic regression at `weights`, in one array; those of parts of its rows add up."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    z = x @ weights
    p = _sigmoid(z)
    steep = x * np.sqrt(p * (1 - p) + 1e-9)[:, None]
    return np.concatenate([[np.sum(np.logaddexp(0, z) - y * z)], x.T @ (p - y), (steep.T @ steep).ravel()])


def _sum_over(rows: DataFrame, lessons: Lessons, weights: list[np.ndarray]) -> list[np.ndarray]:
    """The `_sums` of each regression over all rows."""
    sizes = [1 + len(w) + len(w) ** 2 for w in weights]

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            total += np.concatenate([_sums(x, y, w) for (x, y), w in zip(lessons(batch), weights)])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def add_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            for part in batch.column("sums"):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = rows.mapInArrow(add_rows, "sums binary").repartition(SUM_TASKS).mapInArrow(add_tasks, "sums binary").collect()
    return np.split(sum(np.frombuffer(r.sums) for r in parts), np.cumsum(sizes)[:-1])


def fit_logistic(rows: DataFrame, lessons: Lessons, start: list[np.ndarray], ridge: float, steps: int = 25) -> list[np.ndarray]:
    """Weights of ridge logistic regressions over all rows, by Newton's method from `start`; the last one is the constant.

    All regressions share the passes.  A step that raises the loss is halved.
    """
    best, trial, least = list(start), list(start), [np.inf] * len(start)
    done = [False] * len(start)
    for _ in range(steps):
        for i, sums in enumerate(_sum_over(rows, lessons, trial)):
            n = len(trial[i])
            penalty = np.append(np.full(n - 1, ridge), 1e-6)
            loss = sums[0] + penalty @ trial[i] ** 2 / 2
            if done[i]:
                continue
            if loss > least[i] + 1e-9 * abs(least[i]):
                trial[i] = (best[i] + trial[i]) / 2
                continue
            slope = sums[1 : n + 1] + penalty * trial[i]
            step = np.linalg.solve(sums[n + 1 :].reshape(n, n) + np.diag(penalty), slope)
            best[i], least[i], trial[i] = trial[i], loss, trial[i] - step
            # What this last step still gains is too little for another pass.
            done[i] = bool(slope @ step < 1e-3)
        if all(done):
            return trial
    return best


def _score(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


@dataclass(frozen=True)
class QualityModel:
    text_weights: np.ndarray
    metadata_weights: np.ndarray
    combination: np.ndarray

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by the text, by the metadata, and by both after calibration."""
        by_text, by_metadata = _score(text, self.text_weights), _score(metadata, self.metadata_weights)
        both = _sigmoid(_score(np.column_stack([by_text, by_metadata]).clip(-12, 12), self.combination))
        return _sigmoid(by_text), _sigmoid(by_metadata), both


def _features(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float32).reshape(-1, width)


def _lessons(teachers: list[np.ndarray] | None) -> Lessons:
    """Labelled documents for both views and, for each, the others that the other view's teacher is sure of."""

    def choose(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        views = [_features(batch.column(c), width) for c, width in zip(("by_text", "by_metadata"), WIDTHS)]
        labels = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
        chosen = []
        for view, other in ((0, 1), (1, 0)):
            answers = labels
            if teachers:
                p = _sigmoid(_score(views[other], teachers[other]))
                answers = np.where(np.isnan(labels) & ((p > SURE) | (p < 1 - SURE)), p > 0.5, labels)
            known = ~np.isnan(answers)
            chosen.append((views[view][known], answers[known]))
        return chosen

    return choose


def co_train(seen: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Train on rows of (label, held, by_text, by_metadata); the label is 1, 0, or null for unlabelled documents.

    Without labelled rows of both kinds nothing can be learnt, and the model
    keeps every document.
    """
    kinds = {(r.held, r.label) for r in seen.filter("label IS NOT NULL").select("held", "label").distinct().collect()}
    if len({label for _, label in kinds}) < 2:
        return QualityModel(*(np.zeros(width + 1) for width in WIDTHS), np.array([0.0, 0.0, 30.0]))
    labelled = seen.filter("label IS NOT NULL")
    taught, held, everyone = labelled.filter("NOT held"), labelled.filter("held"), seen.filter("label IS NULL OR NOT held")
    # Too few to hold any back: calibrate on the training rows.
    if len(kinds) < 4:
        taught, held, everyone = labelled, labelled, seen
    weights = fit_logistic(taught, _lessons(None), [np.zeros(width + 1) for width in WIDTHS], 0.5)
    for _ in range(rounds):
        weights = fit_logistic(everyone, _lessons(weights), weights, 0.5)

    def scores(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        views = zip(("by_text", "by_metadata"), WIDTHS, weights)
        both = np.column_stack([_score(_features(batch.column(c), width), w) for c, width, w in views])
        return [(both.clip(-12, 12), batch.column("label").to_numpy())]

    return QualityModel(*weights, *fit_logistic(held, scores, [np.zeros(3)], 0.1))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on `docs` (doc_id, text, lang, source) and `labels` (doc_id, quality 0 or 1).

    Labels that are null or contradict each other are left out.
    """
    clean = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("high")
    ).filter("quality = high")
    chosen = clean.select(
        "doc_id", F.col("quality").cast("double").alias("label"), (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0).alias("held")
    ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    # The labels' number is bounded by the limit above.
    rows = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id", "left")

    def views(inputs: list[pa.Array]) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in v.astype(np.float32)], pa.binary()) for v in (text_view(inputs[0]), metadata_view(*inputs))]

    columns = [F.col(c).cast("string") for c in ("text", "lang", "source")]
    return co_train(write_once(add_columns(rows, columns, lambda: views, {"by_text": "binary", "by_metadata": "binary"}, keep=["label", "held"])))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add text_quality, metadata_quality, quality_score (0 to 1) and good_quality to every row.

    Whole texts are read; a null text is empty, a null language or source is no
    evidence.  Columns of these names are replaced, all others are kept.
    """

    def score(inputs: list[pa.Array]) -> list[pa.Array]:
        scores = model.scores(text_view(inputs[0]), metadata_view(*inputs))
        return [*(pa.array(s, pa.float64()) for s in scores), pa.array(scores[2] >= KEEP_FROM)]

    added = {"text_quality": "double", "metadata_quality": "double", "quality_score": "double", "good_quality": "boolean"}
    return add_columns(docs, [F.col(c).cast("string") for c in ("text", "lang", "source")], lambda: score, added)
