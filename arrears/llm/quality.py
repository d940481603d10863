"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE_WORDS`` words. Every passage is
encoded from counts of its characters and from how much more often its words and
pairs of words stand in good documents than in bad ones; gated attention weighs the
encoded passages, and the weighted sum gives the document's score. Labels exist
for documents only; the attention learns from them which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.words import PIECE_BYTES, hash_words, mix, text_groups

PASSAGE_WORDS = 64
HIDDEN = 12
TRAINING_ROWS = 3_000
STEPS, RATE, SHRINK = 200, 0.03, 1e-3

# Bytes counted per passage; what is left are lower-case letters and white space.
CLASSES = (range(65, 91), range(48, 58), b"!", b"|", b"#$%&*@^~_=+<>{}[]\\", b".,;:?\"'()-", range(128, 256))
COUNTED = len(CLASSES) + 5
FEATURES = COUNTED + 2
# Words and pairs of neighbouring words are told apart by hash, each in half of a table.
WORD_TABLE = 1 << 17
# Of a longer training document, so many passages are used, evenly spread.
TRAINING_PASSAGES = 64
FOLDS = 4


@dataclass
class Passages:
    """Passages of several texts: their counts, each text's first passage, and all words and pairs as places in the word table."""

    counted: np.ndarray
    first: np.ndarray
    words: np.ndarray
    passage: np.ndarray

    def features(self, odds: np.ndarray) -> np.ndarray:
        """The counts with the mean odds of the passage's words and of its pairs."""
        pair = self.words >= WORD_TABLE // 2
        sums = [np.bincount(self.passage[kind], odds[self.words[kind]], len(self.counted)) /
                np.maximum(1, np.bincount(self.passage[kind], minlength=len(self.counted))) for kind in (~pair, pair)]
        return np.column_stack([self.counted, *sums])


def cut_passages(data: np.ndarray, offsets: np.ndarray) -> Passages:
    """The passages of texts; a text without words has one passage of zeros."""
    words, text, start, end = hash_words(data, offsets)
    in_text = np.bincount(text, minlength=len(offsets) - 1)
    passages = np.maximum(1, -(-in_text // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    features = np.zeros((int(first[-1]), COUNTED))
    cells = passage = np.zeros(0, np.int64)
    if len(words):
        position = np.arange(len(words)) - np.repeat(np.cumsum(in_text) - in_text, in_text)
        passage = first[text] + position // PASSAGE_WORDS
        opens = np.flatnonzero(np.diff(passage, prepend=-1))
        rows, closes = passage[opens], np.append(opens[1:], len(words))
        count, size = closes - opens, end[closes - 1] - start[opens]
        for i, members in enumerate(CLASSES):
            table = np.zeros(256, np.uint8)
            table[list(members)] = 1
            so_far = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
            features[rows, i] = (so_far[end[closes - 1]] - so_far[start[opens]]) / size
        for i, back in enumerate((1, 2, 3)):
            same = np.zeros(len(words))
            same[back:] = (words[back:] == words[:-back]) & (passage[back:] == passage[:-back])
            features[rows, len(CLASSES) + i] = np.add.reduceat(same, opens) / count
        features[rows, COUNTED - 2] = np.log(np.add.reduceat(end - start, opens) / count)
        features[rows, COUNTED - 1] = np.log1p(count) / 4
        half, together = WORD_TABLE // 2, passage[1:] == passage[:-1]
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])[together]
        cells = np.concatenate([words % half, pairs % half + half]).astype(np.int64)
        passage = np.concatenate([passage, passage[1:][together]])
    return Passages(features, first[:-1], cells, passage)


def word_odds(documents: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log odds of every place of the word table: the share of good documents that have it against that of bad ones."""
    held = np.zeros((2, WORD_TABLE))
    for words, label in zip(documents, good):
        held[int(label), np.unique(words)] += 1
    shares = (held + 1) / (np.array([[np.sum(good == 0)], [np.sum(good == 1)]]) + 2)
    return np.where(held.sum(0) > 1, np.log(shares[1] / shares[0]), 0.0).astype(np.float32)


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the scoring layer."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]
    odds: np.ndarray = field(default_factory=lambda: np.zeros(WORD_TABLE, np.float32))

    def scores(self, passages: Passages) -> np.ndarray:
        """Score of each text."""
        return self.forward(passages.features(self.odds), passages.first)["score"]

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        coded = np.tanh(x @ w["encode"] + w["encode_0"])
        content, gate = np.tanh(coded @ w["content"]), 1 / (1 + np.exp(-(coded @ w["gate"])))
        energy = (content * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        raised = np.exp(energy - np.maximum.reduceat(energy, first)[bag])
        attention = raised / np.add.reduceat(raised, first)[bag]
        document = np.add.reduceat(attention[:, None] * coded, first)
        score = 1 / (1 + np.exp(-(document @ w["score"] + w["score_0"])))
        return {"x": x, "coded": coded, "content": content, "gate": gate, "attention": attention, "bag": bag,
                "document": document, "score": score}

    def slopes(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss, by hand through score, attention and encoder."""
        w, f = self.weights, self.forward(features, first)
        coded, content, gate, attention, bag = (f[k] for k in ("coded", "content", "gate", "attention", "bag"))
        d_score = (f["score"] - labels) / len(labels)
        d_document = (d_score[:, None] * w["score"])[bag]
        worth = (d_document * coded).sum(1)
        d_energy = attention * (worth - np.add.reduceat(attention * worth, first)[bag])
        d_content = d_energy[:, None] * w["attend"] * gate * (1 - content**2)
        d_gate = d_energy[:, None] * w["attend"] * content * gate * (1 - gate)
        d_coded = attention[:, None] * d_document + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encode = d_coded * (1 - coded**2)
        return {"encode": f["x"].T @ d_encode, "encode_0": d_encode.sum(0), "content": coded.T @ d_content,
                "gate": coded.T @ d_gate, "attend": (content * gate).T @ d_energy, "score": f["document"].T @ d_score,
                "score_0": d_score.sum(keepdims=True)}


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, seed: int = 0) -> AttentionModel:
    """Fit by Adam on all bags at once; ``first`` is each bag's first passage."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_0": (HIDDEN,), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "score": (HIDDEN,), "score_0": (1,)}
    model = AttentionModel(features.mean(0), features.std(0) + 1e-3,
                           {k: rng.normal(0, 0.3, shape) for k, shape in shapes.items()})
    mean = {k: np.zeros(v) for k, v in shapes.items()}
    square = {k: np.zeros(v) for k, v in shapes.items()}
    for step in range(1, STEPS + 1):
        for k, slope in model.slopes(features, first, labels).items():
            slope = slope + SHRINK * model.weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            model.weights[k] -= RATE * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def learn(documents: list[Passages], good: np.ndarray) -> AttentionModel:
    """Fit to documents of one text each. Word odds for training come from the other folds' documents, or they would seem too telling."""
    fold = np.arange(len(good)) % FOLDS
    features = [np.zeros(0)] * len(good)
    for k in range(FOLDS):
        odds = word_odds([d.words for d, f in zip(documents, fold) if f != k], good[fold != k])
        for i in np.flatnonzero(fold == k):
            features[i] = documents[i].features(odds)
    first = np.cumsum([0] + [len(f) for f in features[:-1]])
    model = fit(np.concatenate(features), first, good.astype(np.float64))
    model.odds = word_odds([d.words for d in documents], good)
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> AttentionModel | None:
    """Learn from documents with a label: ``labels`` has doc_id and quality (1 good, 0 bad).

    At most ``most_rows`` labelled documents are used, those with the smallest
    hash of doc_id, and at most ``TRAINING_PASSAGES`` passages of each. Labels
    without a value are ignored; if a document has several, the lowest counts.
    Without any labelled document there is no model (None).
    """
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for quality, text in zip(batch.column(0), batch.column(1)):
                for _, _, data, offsets in text_groups(pa.array([text.as_py()], pa.large_string())):
                    p = cut_passages(data, offsets)
                    kept = np.unique(np.linspace(0, len(p.counted) - 1, TRAINING_PASSAGES).astype(np.int64))
                    inside = np.isin(p.passage, kept)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([quality.as_py()], pa.int32())] + [pa.array([x.tobytes()], pa.binary()) for x in (
                            p.counted[kept], p.words[inside].astype(np.int32), np.searchsorted(kept, p.passage[inside]).astype(np.int32))],
                        ["quality", "counted", "words", "passage"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text") \
        .mapInArrow(encode, "quality int, counted binary, words binary, passage binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (bytes(r.counted), bytes(r.words), r.quality))  # the same folds and sums whatever the partitions
    return learn([Passages(np.frombuffer(r.counted).reshape(-1, COUNTED), np.zeros(1, np.int64), np.frombuffer(r.words, np.int32),
                           np.frombuffer(r.passage, np.int32)) for r in rows], np.array([r.quality for r in rows]))


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """The documents with the added column ``quality_score``, from 0 to 1; higher is better.

    Only the text is read. Null and empty texts count as one empty passage. Without
    a model every score is 0.5. An older column of that name gives way.
    """
    if model is None:
        return documents.withColumn("quality_score", F.lit(0.5))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [model.scores(cut_passages(data, offsets)) for _, _, data, offsets in text_groups(column, PIECE_BYTES)]
            yield pa.array(np.concatenate(found) if found else np.zeros(0))

    return documents.withColumn("quality_score", score("text"))
