"""Tag toxic spans with a conditional random field (CRF) and score documents for toxicity.

The tagger trains on token-level labels. Given only document-level labels, `train` first selects
cues (words and prefixes) that occur almost exclusively in toxic documents, and labels their
occurrences in those documents. A text's marginals sum to its expected toxic word count; a
logistic model of that count and the text length gives the document score.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain as chained

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    log,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from weatherstream.llm.batches import (
    Batches,
    Rows,
    batch_by_size,
    map_rows,
    select_texts,
)
from weatherstream.llm.crf import FEATURE_SLOTS, SequenceBatch, Crf
from weatherstream.llm.sampling import bounded_sample
from weatherstream.llm.storage import stored, write_table

MAX_CUES = 20_000

_WORD = re.compile(r"\w+")
_PREFIX_LENGTHS = (3, 4, 5, 7)
_MIN_CUE_PRECISION = 0.6
_CHARS_PER_CHAIN = 1_000_000
_WORDS_PER_SEGMENT = 16
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the calibration coefficients that map its marginals to a document score."""

    tagger: Crf
    # With the uncalibrated defaults, a single toxic word classifies the document as toxic.
    curve: tuple[float, ...] = (-4.0, 8.0, 0.0)

    def judge(
        self, texts: Iterable[str]
    ) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Yield each text's toxicity score and the offsets of its predicted toxic spans."""
        for text, marginals in _predict_marginals(self.tagger, texts):
            score = _sigmoid(np.dot(_score_features(marginals), self.curve))
            yield float(score), _extract_toxic_spans(text, marginals >= 0.5)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new `path` so later data loads are scored with the same model."""
        parameters = {
            "weights": [self.tagger.weights],
            "transitions": [self.tagger.transitions.tolist()],
            "curve": [self.curve],
        }
        write_table(spark.createDataFrame(pa.table(parameters)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`, raising an error if it does not exist."""
        parameters = spark.read.parquet(path).first()
        tagger = Crf(
            np.array(parameters.weights, np.float32), np.array(parameters.transitions)
        )
        return cls(tagger, tuple(parameters.curve))


def train_tagger(examples: Sequence[tuple[Sequence[str], Sequence[bool]]]) -> Crf:
    """Fit the tagger on word sequences with a binary toxicity label per word."""
    tags = np.fromiter(chained.from_iterable(tags for _, tags in examples), np.int64)
    return Crf.fit(_build_chain([words for words, _ in examples]), tags)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_tokens: int = 400_000,
) -> ToxicityModel:
    """Train a model on the documents listed in `labels`, which has `doc_id` and `toxic` (0 or 1).

    Cue selection and calibration use a sample of at most `max_documents` labelled documents, and
    the tagger trains on at most `max_tokens` of their words. These limits bound the data
    collected to the driver. Null ids and labels are ignored, and conflicting labels resolve to
    toxic. If there are no toxic examples, the model flags nothing as toxic.
    """
    sample = _sample_labelled_documents(docs, labels, max_documents)
    tagger = train_tagger(
        _build_training_sequences(sample, _select_toxic_cues(sample), max_tokens)
    )
    return ToxicityModel(tagger, _fit_calibration_curve(sample, tagger))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and toxic `spans`.

    Each span has `start` and `end` code point offsets. Scoring uses only the text, without
    truncation; null or empty text gets a low score and no spans. Every row is scored, including
    those with null or duplicate ids. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            predictions = list(model.judge(text.as_py() for text in batch["text"]))
            scores = pa.array([score for score, _ in predictions], pa.float64())
            spans = pa.array([spans for _, spans in predictions], _SPANS_TYPE)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "spans": spans}
            )

    schema = "doc_id long, score double, spans array<struct<start: long, end: long>>"
    return select_texts(docs).mapInArrow(score_batches, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows that `score_toxicity` scores below `threshold`, keeping all columns."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["row"].field("text").cast(pa.large_binary()).fill_null(b"")
            predictions = model.judge(
                text.as_py().decode(errors="replace") for text in texts
            )
            yield batch.filter(
                pa.array([score < threshold for score, _ in predictions], pa.bool_())
            )

    rows = docs.select(struct("*").alias("row"))
    return rows.mapInArrow(filter_batches, rows.schema).select("row.*")


def _extract_cues(word: str) -> list[str]:
    """Return the lowercased word and its prefixes, which are also the tagger's features."""
    word = word.lower()
    return [word] + [f"{word[:length]}-{length}" for length in _PREFIX_LENGTHS]


def _build_chain(sequences: Sequence[Sequence[str]]) -> SequenceBatch:
    words = pa.array(
        list(chained.from_iterable(sequences)), pa.large_string()
    ).dictionary_encode()
    cues = map(
        str.encode,
        chained.from_iterable(map(_extract_cues, words.dictionary.to_pylist())),
    )
    feature_slots = (
        np.fromiter(map(xxhash.xxh32_intdigest, cues), np.int64) % FEATURE_SLOTS
    )
    lengths = np.fromiter(map(len, sequences), np.int64)
    return SequenceBatch(
        feature_slots.reshape(-1, 1 + len(_PREFIX_LENGTHS)),
        words.indices.to_numpy(),
        lengths,
    )


def _predict_marginals(
    tagger: Crf, texts: Iterable[str]
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batch_by_size(texts, lambda text: len(text) + 1, _CHARS_PER_CHAIN):
        sequences = _build_chain(list(map(_WORD.findall, batch)))
        yield from zip(
            batch, np.split(tagger.marginals(sequences), np.cumsum(sequences.lengths))
        )


def _extract_toxic_spans(text: str, toxic_mask: np.ndarray) -> list[tuple[int, int]]:
    if not toxic_mask.any():
        return []
    words = list(_WORD.finditer(text))
    runs = np.flatnonzero(np.diff(toxic_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [(words[start].start(), words[stop - 1].end()) for start, stop in runs]


def _score_features(marginals: np.ndarray) -> list[float]:
    """Return the scoring features, including a length term to discount chance hits in long texts.

    Marginals are squared so that small probabilities don't accumulate over a very long text.
    """
    toxic_mass = float(marginals @ marginals)
    return [
        1.0,
        math.log1p(toxic_mass),
        min(toxic_mass, 1.0) * math.log1p(len(marginals) / 100),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return `text` and `toxic` for a sample of labelled documents, without near-duplicates."""
    doc_labels = (
        labels.select(
            col("doc_id").cast("long"), (col("toxic").cast("int") > 0).alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = bounded_sample(doc_labels, max_documents, "doc_id", labels.count())
    # Deduplicate on a bottom-k MinHash signature, which near-duplicates usually share. Counting
    # each copy of a toxic document separately would make all of its words look toxic.
    word_hashes = transform(split("text", " "), lambda word: xxhash64(word))
    signature = F.slice(sort_array(array_distinct(word_hashes)), 1, 4)
    sample = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("toxic", signature.alias("lowest"))
        .agg(F.min("text").alias("text"))
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return stored(
        sample.select("text", "toxic").repartition(parallelism), "toxicity-sample"
    )


def _select_toxic_cues(sample: DataFrame) -> frozenset[str]:
    """Select toxic cues by precision and a likelihood-ratio test corrected for multiple testing."""
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = map_rows(
        sample, _count_cues, "cue string, toxic long, clean long"
    ).groupBy("cue")
    counts = stored(counts.agg(*sum_exprs).filter("toxic + clean > 1"), "toxicity-cues")
    num_cues, total_toxic, total_clean = (
        counts.agg(F.count("*"), *sum_exprs).fillna(0).first()
    )
    base_rate = (total_toxic + 0.5) / (total_toxic + total_clean + 1)
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    clean_term = when(
        clean > 0, clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0.0)
    log_ratio = toxic * log(precision / base_rate) + clean_term
    candidates = counts.filter(precision >= max(_MIN_CUE_PRECISION, base_rate))
    candidates = candidates.filter(log_ratio >= math.log(num_cues + 1))
    top_cues = candidates.orderBy(log_ratio.desc(), "cue").limit(MAX_CUES)
    return frozenset(row.cue for row in top_cues.collect())


def _count_cues(sample: Rows) -> Rows:
    """Count cue occurrences in toxic and clean documents, counting each word once per document."""
    for batch in batch_by_size(sample, lambda row: len(row[0]), 8 * _CHARS_PER_CHAIN):
        word_counts = defaultdict(Counter)
        cue_counts = defaultdict(Counter)
        for text, is_toxic in batch:
            word_counts[is_toxic].update(set(_WORD.findall(text.lower())))
        for is_toxic, counts in word_counts.items():
            for word, count in counts.items():
                for cue in _extract_cues(word):
                    cue_counts[is_toxic][cue] += count
        for cue in cue_counts[True].keys() | cue_counts[False].keys():
            yield cue, cue_counts[True][cue], cue_counts[False][cue]


def _build_training_sequences(
    sample: DataFrame, cues: frozenset[str], max_tokens: int
) -> list[tuple[list[str], list[bool]]]:
    """Sample labelled word segments, using up to a third of the token budget for toxic ones."""

    def has_cue(word: str) -> bool:
        return not cues.isdisjoint(_extract_cues(word))

    def split_into_segments(rows: Rows) -> Rows:
        cached_has_cue = lru_cache(2**17)(has_cue)
        for text, is_toxic in rows:
            words = _WORD.findall(text)
            for start in range(0, len(words), _WORDS_PER_SEGMENT):
                segment = words[start : start + _WORDS_PER_SEGMENT]
                yield " ".join(segment), is_toxic and any(map(cached_has_cue, segment))

    segments = stored(
        map_rows(sample, split_into_segments, "words string, toxic boolean"),
        "toxicity-stretches",
    )
    shuffled = segments.orderBy(xxhash64("words"))
    max_segments = max_tokens // _WORDS_PER_SEGMENT
    sampled_rows = shuffled.filter("toxic").limit(max_segments // 3).collect()
    sampled_rows += (
        shuffled.filter("NOT toxic").limit(max_segments - len(sampled_rows)).collect()
    )
    examples = [(row.words.split(" "), row.toxic) for row in sampled_rows]
    return [
        (words, [is_toxic and has_cue(word) for word in words])
        for words, is_toxic in examples
    ]


def _fit_calibration_curve(sample: DataFrame, tagger: Crf) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method, weakly regularised towards the default curve."""
    extract_features = partial(_extract_calibration_features, tagger)
    rows = map_rows(
        sample, extract_features, "evidence array<double>, toxic boolean"
    ).collect()
    prior = np.array(ToxicityModel.curve)
    features = np.array([row.evidence for row in rows]).reshape(-1, len(prior))
    labels = np.array([row.toxic for row in rows], float)
    coefficients, l2_penalty = prior, 0.05
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - scores) - l2_penalty * (coefficients - prior)
        hessian = (features.T * scores * (1 - scores)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def _extract_calibration_features(tagger: Crf, sample: Rows) -> Rows:
    for batch in batch_by_size(sample, lambda row: len(row[0]) + 1, _CHARS_PER_CHAIN):
        texts, labels = zip(*batch)
        for (_, marginals), is_toxic in zip(_predict_marginals(tagger, texts), labels):
            yield _score_features(marginals), is_toxic
