"""Toxicity scores by a small convolutional text classifier.

Each word is embedded by its hash and those of its first letters, so that inflected forms
of a word share what was learned. Filters over one, two and three words in a row are
maximised over the whole text, and a logistic layer weighs the maxima. All labelled texts
are used: tasks learn from a share of them each, and their weights are averaged after
every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractml.llm.staging import shuffle_files_removed
from tractml.llm.words import ALPHANUMERIC, Words, mix, text_bytes, words_of

BUCKETS = 1 << 18
SIZE = 8  # of an embedding
WIDTHS = (1, 2, 3)
FILTERS = 8  # for each width
PREFIXES = (4, 6)  # bytes
#: Rows of SIZE weights each: the embedding, then filters, biases and the logistic layer.
PARTS = np.cumsum([BUCKETS, sum(WIDTHS) * FILTERS, len(WIDTHS) * FILTERS // SIZE, len(WIDTHS) * FILTERS // SIZE + 1])
#: About so many labelled texts are learned from in one task.
SHARE = 5_000
#: After each round weights are averaged. A task takes STEPS steps in all rounds, or more
#: if it has not seen each of its texts once a round by then.
ROUNDS, STEPS = 4, 12_000
#: One in so many labelled texts is kept from the weights and sets the thresholds.
CHECKED = 5
#: Thresholds are exact to this part of a logit.
LOGIT_STEP = 1e-3
#: A language with fewer texts of either class to check on has the common threshold.
LEAST_CHECKED = 10
#: Frequent words that tell languages apart. Thresholds are set for each of these
#: languages and, as "", for texts with none of the words.
LANGUAGE_WORDS = {
    "en": "the of and to in is that with for was",
    "de": "der die und das nicht mit von den ist ein",
    "fr": "le les des et une est dans pour du que",
    "es": "el los las y una del por para con se",
}
LANGUAGES = (*LANGUAGE_WORDS, "")


def _word_hashes(words: str) -> np.ndarray:
    return next(words_of(pa.array([words]), ALPHANUMERIC, lower=True)).hashes


_KNOWN = np.concatenate([_word_hashes(w) for w in LANGUAGE_WORDS.values()])
_LANGUAGE = np.repeat(np.arange(len(LANGUAGE_WORDS)), [len(w.split()) for w in LANGUAGE_WORDS.values()])
_ORDER = np.argsort(_KNOWN)


def language_of(hashes: np.ndarray) -> int:
    """Index in LANGUAGES of the language whose frequent words a text has most of."""
    at = np.minimum(np.searchsorted(_KNOWN, hashes, sorter=_ORDER), len(_KNOWN) - 1)
    known = _ORDER[at][_KNOWN[_ORDER[at]] == hashes]
    return int(np.bincount(_LANGUAGE[known]).argmax()) if len(known) else len(LANGUAGES) - 1


def _features(words: Words, data: np.ndarray) -> np.ndarray:
    """Embedding rows of each word: of the word itself and of its prefixes."""
    rows = [words.hashes]
    codes = np.append(data, np.zeros(max(PREFIXES), np.uint8))
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    for size in PREFIXES:
        h = np.full(len(words.starts), size, dtype=np.uint64)
        for k in range(size):
            inside = words.starts + k < words.ends
            h = h * np.uint64(0x100000001B3) + np.where(inside, codes[np.minimum(words.starts + k, len(codes) - 1)], 0)
        rows.append(mix(h))
    return np.stack([(h >> np.uint64(20)) % np.uint64(BUCKETS) for h in rows], axis=1).astype(np.int32)


def features_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Embedding rows and language of each text. Case is ignored."""
    data, at = text_bytes(texts)
    for words in words_of(texts, ALPHANUMERIC, lower=True):
        last = words.first + len(words.bounds) - 1
        rows = _features(words, data[at[words.first]:at[last]])
        for lo, hi in zip(words.bounds, words.bounds[1:]):
            yield rows[lo:hi], language_of(words.hashes[lo:hi])


class Model(NamedTuple):
    """Trained weights and, by language, the logit that gets a score of one half."""

    embedding: np.ndarray  # BUCKETS x SIZE
    filters: np.ndarray  # SIZE x (one column for each width, word in it and filter)
    bias: np.ndarray  # one for each width and filter
    weights: np.ndarray  # likewise, and the intercept last
    thresholds: np.ndarray

    def maxima(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter, at least 0, and the word where it starts."""
        vectors = self.embedding[rows].sum(axis=1)
        vectors = np.concatenate([vectors, np.zeros((max(WIDTHS) - 1, SIZE), np.float32)])
        taps = vectors @ self.filters
        n, column, best, at = len(rows), 0, [], []
        for i, width in enumerate(WIDTHS):
            out = taps[:n, column:column + FILTERS].copy()
            for k in range(1, width):
                out += taps[k:n + k, column + k * FILTERS:column + (k + 1) * FILTERS]
            at.append(out.argmax(axis=0))
            best.append(out[at[-1], np.arange(FILTERS)] + self.bias[i * FILTERS:(i + 1) * FILTERS])
            column += width * FILTERS
        return np.maximum(np.concatenate(best), 0), np.concatenate(at)

    def logit(self, rows: np.ndarray) -> float:
        """Evidence for label 1; a text without words has the intercept alone."""
        if not len(rows):
            return float(self.weights[-1])
        # Long texts are read in parts that overlap by the widest filter.
        step = 20_000
        parts = [self.maxima(rows[i:i + step + max(WIDTHS) - 1])[0] for i in range(0, len(rows), step)]
        return float(np.max(parts, axis=0) @ self.weights[:-1] + self.weights[-1])

    def score(self, rows: np.ndarray, language: int) -> float:
        """0 to 1; one half at the threshold of the text's language."""
        return float(1 / (1 + np.exp(-np.clip(self.logit(rows) - self.thresholds[language], -30, 30))))


def _model(weights: np.ndarray, thresholds: np.ndarray) -> Model:
    """Views of a table of weights, see PARTS."""
    embedding, filters, bias, logistic, _ = np.split(weights, PARTS)
    return Model(embedding, filters.T, bias.ravel(), logistic.ravel()[:len(WIDTHS) * FILTERS + 1], thresholds)


def _untrained(seed: int) -> np.ndarray:
    random = np.random.default_rng(seed)
    weights = np.zeros((PARTS[-1], SIZE), np.float32)
    m = _model(weights, np.zeros(0))
    m.embedding[:] = random.normal(0, 0.02, m.embedding.shape)
    m.filters[:] = random.normal(0, 0.4, m.filters.shape)
    m.weights[:-1] = random.normal(0, 0.3, len(m.weights) - 1)
    return weights


#: The filter of each column of Model.filters and the word in it that the column is for.
_FILTER_OF = np.concatenate([np.tile(np.arange(FILTERS), w) + i * FILTERS for i, w in enumerate(WIDTHS)])
_WORD_OF = np.concatenate([np.repeat(np.arange(w), FILTERS) for w in WIDTHS])


def learn(m: Model, past: Model, texts: list[np.ndarray], labels: list[int], passes: int, random: np.random.Generator) -> None:
    """Go over the texts by Adagrad. Changes the weights and the sums of squared gradients."""

    def step(which: int, index, gradient: np.ndarray, rate: float) -> None:
        past[which][index] += gradient**2
        m[which][index] -= rate * gradient / np.sqrt(past[which][index])

    for _ in range(passes):
        for i in random.permutation(len(texts)):
            # A random half of the words each time, so that no text is known by its rare words.
            rows = texts[i][random.random(len(texts[i])) < 0.5]
            if not len(rows):
                continue
            top, at = m.maxima(rows)
            error = 1 / (1 + np.exp(-np.clip(top @ m.weights[:-1] + m.weights[-1], -30, 30))) - labels[i]
            if abs(error) < 0.01:
                continue
            back = error * m.weights[:-1] * (top > 0)
            step(3, slice(None), error * np.append(top, 1).astype(np.float32), 0.05)
            step(2, slice(None), back.astype(np.float32), 0.05)
            places = at[_FILTER_OF] + _WORD_OF
            columns = np.flatnonzero((back[_FILTER_OF] != 0) & (places < len(rows)))
            share, words = back[_FILTER_OF[columns]][:, None], rows[places[columns]]
            into_filters = (share * m.embedding[words].sum(axis=1)).T
            buckets, of = np.unique(words, return_inverse=True)
            into_words = np.zeros((len(buckets), SIZE), np.float32)
            np.add.at(into_words, of.reshape(words.shape), (share * m.filters[:, columns].T)[:, None, :])
            step(1, (slice(None), columns), into_filters, 0.05)
            step(0, buckets, into_words, 0.1)


def _best_threshold(places: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The threshold with the fewest errors; of a range of equally good ones, its middle.

    The numbers of toxic and clean texts are given by ascending place, the logit in steps.
    """
    errors = np.cumsum(np.append(0, toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min())
    above, below = np.append(places[0] - 1 / LOGIT_STEP, places + 1), np.append(places, places[-1] + 1 / LOGIT_STEP)
    return float((above[best[0]] + below[best[-1]]) / 2 * LOGIT_STEP)


def _thresholds(checked: DataFrame, weights: np.ndarray) -> np.ndarray:
    """One threshold for each of LANGUAGES, from the counts of all texts by logit."""
    shared = checked.sparkSession.sparkContext.broadcast(weights)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = _model(shared.value, np.zeros(0))
        for batch in batches:
            logits = np.array([m.logit(rows) for rows in _rows_of(batch)])
            yield pa.RecordBatch.from_arrays([
                batch.column("language"), batch.column("toxic"),
                pa.array(np.floor(np.clip(logits, -100, 100) / LOGIT_STEP).astype(np.int64))], ["language", "toxic", "place"])

    found = checked.mapInArrow(places, "language int, toxic int, place long").groupBy("place", "language").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toArrow().sort_by("place")
    shared.unpersist()
    place, language, toxic, clean = (found[c].to_numpy() for c in ("place", "language", "toxic", "clean"))

    def threshold(of: np.ndarray, least: int) -> float | None:
        return _best_threshold(place[of], toxic[of], clean[of]) if min(toxic[of].sum(), clean[of].sum()) >= least else None

    common = threshold(np.ones(len(place), dtype=bool), 1) or 0.0
    own = [threshold(language == k, LEAST_CHECKED) for k in range(len(LANGUAGES))]
    return np.array([common if t is None else t for t in own])


def _likely_in(docs: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """``docs`` without most of those whose doc_id is in none of the ``n`` ``rows``.

    Texts without a label then need not be moved to meet the labels. What is broadcast
    takes one byte for each row: a set of bits, with the place of an id given by its hash.
    """
    size = 8 * max(n, 1)

    def place(of: DataFrame) -> Column:
        return F.pmod(F.xxhash64(of["doc_id"].cast("string")), F.lit(size)) + 1

    known = rows.groupBy(F.bitmap_bucket_number(place(rows)).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(rows))).alias("bits"))
    at = F.bitmap_bit_position(place(docs))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return docs.join(F.broadcast(known), (F.bitmap_bucket_number(place(docs)) == F.col("bucket")) & is_set, "left_semi")


def _examples(docs: DataFrame, rows: DataFrame, n: int, shares: int) -> DataFrame:
    """What is learned from: the features of the texts of ``n`` labelled ``rows``, in one
    partition for each share."""
    # Both sides are dealt out alike, so the join moves no text again. As a column is added
    # after that, Spark keeps the number of shares even if it has more shuffle partitions.
    return (_likely_in(docs.select("doc_id", "text"), rows, n).repartition(shares, "doc_id")
            .withColumn("checked", F.pmod(F.xxhash64("doc_id"), F.lit(CHECKED)) == 0)
            .join(rows.repartition(shares, "doc_id"), "doc_id")
            .select("doc_id", "text", "toxic", "checked")
            .sortWithinPartitions("doc_id", "toxic", "text")
            .mapInArrow(_for_training, "checked boolean, toxic int, language int, rows binary"))


def trained(docs: DataFrame, labels: DataFrame, usable: Column | None = None, seed: int = 7) -> Model:
    """A classifier learned from all ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    Four fifths of the labelled texts, by a hash of their doc_id, set the weights and the
    others the thresholds. Rows with a null label, and those for which ``usable`` is not
    true, are left out. Without labels of both classes, every text has the same score,
    below one half. The driver holds the weights, whose number is fixed, and no texts.
    """
    context = docs.sparkSession.sparkContext
    rows = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    if usable is not None:
        rows = rows.where(usable)
    n = rows.count()
    shares = max(1, round(n / SHARE))
    examples = _examples(docs, rows, n, shares).persist()
    weights = _untrained(seed)
    try:
        counts = examples.groupBy("toxic").agg(F.count("*").alias("n"), F.count_if(~F.col("checked")).alias("fitted")).collect()
        if len(counts) < 2:
            m = _model(weights, np.zeros(len(LANGUAGES)))
            m.weights[:-1], m.weights[-1] = 0, -1
            return m
        passes = max(1, round(STEPS * shares / ROUNDS / max(1, sum(r.fitted for r in counts))))
        past = np.full(weights.shape, 1e-2, np.float32)
        for number in range(ROUNDS):
            shared = context.broadcast((weights, past))
            with shuffle_files_removed(docs.sparkSession):
                found = examples.where("not checked").mapInArrow(_round(shared, passes, [seed, number]), _CHANGED).groupBy(
                    "place").agg(*(F.avg(c).alias(c) for c in _COLUMNS)).toArrow()
            at = found["place"].to_numpy()
            for i in range(SIZE):
                weights[at, i], past[at, i] = found[f"w{i}"].to_numpy(), found[f"p{i}"].to_numpy()
            shared.unpersist()
        return _model(weights, _thresholds(examples.where("checked"), weights))
    finally:
        examples.unpersist()


_COLUMNS = [f"{kind}{i}" for kind in "wp" for i in range(SIZE)]
_CHANGED = ", ".join(["place int", *(f"{c} float" for c in _COLUMNS)])


def _round(shared, passes: int, seed: list[int]):
    """What a task learns from its share: the rows of weights that changed."""

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += _rows_of(batch)
            labels += batch.column("toxic").to_pylist()
        if not texts:
            return
        weights, past = (a.copy() for a in shared.value)
        learn(_model(weights, np.zeros(0)), _model(past, np.zeros(0)), texts, labels, passes,
              np.random.default_rng([*seed, TaskContext.get().partitionId()]))
        at = np.flatnonzero((past != shared.value[1]).any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32)), *(pa.array(a[at, i]) for a in (weights, past) for i in range(SIZE))], ["place", *_COLUMNS])

    return changed


def _rows_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(r.as_buffer(), np.int32).reshape(-1, 1 + len(PREFIXES)) for r in batch.column("rows")]


def _for_training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, languages = zip(*features_of(batch.column("text"))) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays([
            batch.column("checked"), batch.column("toxic"), pa.array(languages, pa.int32()),
            pa.array([r.tobytes() for r in rows], pa.binary())], ["checked", "toxic", "language", "rows"])


def scored(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1, in ``column``.

    Only ``text`` is sent to Python, and only scores come back. Null and empty texts get the score of a text without words.
    Every other column stays as it is; one named ``column`` is overwritten.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            yield pa.array([model.score(*x) for x in features_of(batch)], pa.float64())

    return docs.withColumn(column, score("text"))
