"""Toxicity of documents by multiple-instance learning.

Labels say whether a document is toxic, not which sentence makes it so. Each sentence gets a
probability from its words, and a document is toxic unless none of its sentences is (noisy-or):
P = 1 - prod(1 - p_i). Trained on document labels alone, the sentence model learns where the
offence lies, and points at the offending sentences afterwards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import text_slices, texts

THRESHOLD = 0.7
TRAINING_DOCS = 6_000
TRAINING_CHARS = 24_000_000
TRAINING_TEXT_CHARS = 200_000
MIN_EVIDENCE = 12.0
STEPS = 400
L2 = 0.01
SENTENCE_END = regex.compile(r"(?<=[.!?])\s+|\n+")
WORD = regex.compile(r"\p{L}+")


def words_of(sentence: str) -> set[str]:
    """The distinct words of a sentence, in lower case."""
    return set(WORD.findall(sentence.lower()))


def sentences_of(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each sentence that has any characters."""
    start = 0
    for gap in SENTENCE_END.finditer(text):
        if gap.start() > start:
            yield start, gap.start()
        start = gap.end()
    if start < len(text):
        yield start, len(text)


@dataclass
class SentenceModel:
    """Log odds of a sentence without known words, and what each known word adds."""

    base: float
    weights: dict[str, float]

    def sentence_scores(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, probability) of the sentences with known words."""
        known, found = self.weights, []
        if known.keys().isdisjoint(words_of(text)):
            return []
        for start, end in sentences_of(text):
            hits = known.keys() & words_of(text[start:end])
            if hits:
                odds = self.base + sum(known[w] for w in hits)
                found.append((start, end, float(1 / (1 + np.exp(-odds)))))
        return found

    def document_score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or over a document's sentences; those without known words count once, as background."""
        background = 1 / (1 + np.exp(-self.base))
        return float(1 - (1 - background) * np.prod([1 - p for *_, p in sentences]))


def telling_words(documents: list[str], toxic: np.ndarray, min_evidence: float = MIN_EVIDENCE) -> list[str]:
    """Words commoner in toxic documents, by the log-likelihood ratio of their document counts."""
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    of_toxic = Counter(w for d, t in zip(documents, toxic) if t for w in words_of(d))
    of_clean = Counter(w for d, t in zip(documents, toxic) if not t for w in words_of(d) if w in of_toxic)
    found = []
    for word, a in of_toxic.items():
        b = of_clean[word]
        share = (a + b) / (n1 + n0)
        cells = ((a, n1 * share), (b, n0 * share), (n1 - a, n1 * (1 - share)), (n0 - b, n0 * (1 - share)))
        evidence = 2 * sum(x * np.log(x / e) for x, e in cells if x and e)
        if a * n0 > b * n1 and evidence >= min_evidence:
            found.append(word)
    return sorted(found)


def fit(documents: list[str], labels: list[int], steps: int = STEPS) -> SentenceModel:
    """Train the sentence model on document labels. Without both labels, every score is the labels' mean."""
    toxic = np.array(labels, bool)
    if toxic.all() or not toxic.any():
        mean = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6))
        return SentenceModel(float(np.log(mean / (1 - mean))), {})
    vocabulary = {w: i for i, w in enumerate(telling_words(documents, toxic))}
    # One background sentence per document, then those with known words.
    owner, entries, columns = list(range(len(documents))), [], []
    for d, text in enumerate(documents):
        for start, end in sentences_of(text):
            hits = [vocabulary[w] for w in words_of(text[start:end]) if w in vocabulary]
            if hits:
                entries += [len(owner)] * len(hits)
                columns += hits
                owner.append(d)
    owner, entries, columns = (np.array(x, np.int64) for x in (owner, entries, columns))
    weights, base = np.zeros(len(vocabulary)), -3.0
    moments = np.zeros((2, len(vocabulary) + 1))
    for step in range(1, steps + 1):
        odds = base + np.bincount(entries, weights[columns], len(owner))
        p = 1 / (1 + np.exp(-odds))
        none = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(documents)))
        pull = np.where(toxic, -none / np.maximum(1 - none, 1e-9), 1.0)[owner] * p
        slope = np.append(np.bincount(columns, pull[entries], len(vocabulary)) + L2 * weights, pull.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, base = weights - move[:-1], base - move[-1]
    return SentenceModel(float(base), {w: float(weights[i]) for w, i in vocabulary.items()})


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the crc32 of the id as text leaves the remainder ``fold``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def train(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1, max_docs: int = TRAINING_DOCS,
          max_chars: int = TRAINING_CHARS, max_text_chars: int = TRAINING_TEXT_CHARS, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> SentenceModel:
    """Fit on a sample of the labelled rows outside the held-out fold, taken in the order of a hash of the id.

    The sample has at most ``max_docs`` documents and ``max_chars`` characters of whole texts. Texts of
    over ``max_text_chars`` characters are passed over, so that a few huge ones can't use it up. Rows
    without a label are left out; of a repeated id's labels the highest counts.
    """
    marks = labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(
        F.col(id_column).alias("_id")).agg(F.max(label_column).cast("int").alias("_label"))
    chosen = marks.filter(~in_fold(F.col("_id"), folds, held_out_fold)).withColumn("_order", F.xxhash64("_id"))
    length = F.coalesce(F.length(text_column), F.lit(0))
    usable = docs.filter(length <= min(max_text_chars, max_chars))
    lengths = usable.select(F.col(id_column).alias("_d"), length.alias("_n"))
    sizes = chosen.join(lengths, F.col("_id") == F.col("_d")).select("_order", "_n").orderBy("_order").limit(max_docs).collect()
    chars = np.cumsum([n for _, n in sizes])
    taken = int(np.searchsorted(chars, max_chars, side="right"))
    if not taken:
        return fit([], [])
    sample = chosen.filter(F.col("_order") <= sizes[taken - 1][0])
    rows = usable.select(F.col(id_column).alias("_d"), F.col(text_column).alias("_text")).join(
        F.broadcast(sample), F.col("_id") == F.col("_d")).select("_text", "_label").toArrow()
    return fit([t or "" for t in rows.column(0).to_pylist()], rows.column(1).to_pylist())


def score_documents(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, score, toxic_sentences) of every row, whole texts read.

    ``toxic_sentences`` lists start, end and score of the sentences at or over the threshold, in
    characters from 0. Null and empty texts get the background score. Other columns are not used.
    """
    spans = "array<struct<start:int,end:int,score:double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in text_slices(batches, "text"):
            found = [model.sentence_scores(t) for t in texts(batch, "text")]
            offending = [[{"start": a, "end": b, "score": p} for a, b, p in s if p >= threshold] for s in found]
            yield pa.record_batch([batch.column("id"), pa.array([model.document_score(s) for s in found]),
                                   pa.array(offending, kind)], ["id", "score", "toxic_sentences"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id long, score double, toxic_sentences {spans}").withColumnRenamed("id", id_column)


def keep_clean(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """The rows whose score stays under the threshold, with all their columns."""
    @F.pandas_udf("double")
    def score(values):
        return values.map(lambda t: model.document_score(model.sentence_scores(t or "")))

    return docs.filter(score(F.col(text_column).cast("string")) < threshold)
