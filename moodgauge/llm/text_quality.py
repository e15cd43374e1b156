"""Quality scores for documents, learned from document labels by attention over their passages.

A document is a bag of passages, and only the bag has a label. Each passage is encoded; a gated attention weighs
the passages; their weighted mean is scored. So one bad stretch in a long document can decide, and nothing says
beforehand which one it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.optimiser import Adam

#: Bytes of UTF-8 in a passage; the last one of a text may be shorter.
PASSAGE_BYTES = 400
#: Texts are measured in portions of about this many bytes.
PORTION_BYTES = 1 << 20
#: How far apart equal bytes are looked for; a word said over and over repeats at its length.
LAGS = range(2, 26)
#: At most so many labelled documents are learned from.
TRAINING_DOCUMENTS = 6000
#: Of a longer document, so many passages are learned from, evenly spread over it. Scores always cover all passages.
TRAINING_PASSAGES = 128
#: Documents that score at least this are kept.
THRESHOLD = 0.3


def _byte_kinds() -> np.ndarray:
    """A small number for each byte: letters by case, digits, white space, each common sign, UTF-8 parts."""
    kinds = np.zeros(256, np.int64)
    kinds[0x80:0xC0], kinds[0xC0:] = 1, 2
    for kind, signs in enumerate(
        ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!?"]
        + ["'\"()-:;", "|", "*#", "$%&@", "<>=/\\_{}[]"],
        start=3,
    ):
        kinds[list(signs.encode())] = kind
    return kinds


KINDS = _byte_kinds()
N_KINDS = int(KINDS.max()) + 1
N_FEATURES = N_KINDS * N_KINDS + len(LAGS)


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of some texts, and the number of passages of each text (one for an empty text).

    The features are how often each kind of byte follows each other kind, and how often a byte equals that a few
    places before it, as shares of the passage.
    """
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    flat = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    document = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(flat)) - (ends - sizes)[document]
    passage = (np.cumsum(counts) - counts)[document] + inside // PASSAGE_BYTES
    total = int(counts.sum())

    kinds = KINDS[flat]
    follows = inside[1:] > 0
    codes = (passage[1:] * N_KINDS + kinds[:-1]) * N_KINDS + kinds[1:]
    pairs = np.bincount(codes[follows], minlength=total * N_KINDS * N_KINDS).reshape(total, -1)
    repeats = [
        np.bincount(passage[lag:][(flat[lag:] == flat[:-lag]) & (inside[lag:] >= lag)], minlength=total) for lag in LAGS
    ]
    length = np.maximum(1, np.bincount(passage, minlength=total))[:, None]
    return np.concatenate([pairs, np.stack(repeats, 1)], axis=1, dtype=np.float32, casting="unsafe") / length, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Gated attention over encoded passages, trained with Adam on the logistic loss of whole documents."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        weights = {"encode": (N_FEATURES, hidden), "look": (hidden, gate), "open": (hidden, gate)}
        self.p = {name: draw.normal(0, shape[0] ** -0.5, shape) for name, shape in weights.items()}
        self.p |= {"bias": np.zeros(hidden), "weigh": draw.normal(0, 0.1, gate), "score": np.zeros(hidden), "base": np.zeros(1)}
        self.mean, self.spread = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.p, np.cumsum(counts) - counts
        bag = np.repeat(np.arange(len(counts)), counts)
        h = np.tanh(x @ p["encode"] + p["bias"])
        look, opened = np.tanh(h @ p["look"]), _sigmoid(h @ p["open"])
        energy = (look * opened) @ p["weigh"]
        weight = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        z = np.add.reduceat(weight[:, None] * h, starts)
        return {
            "h": h, "look": look, "open": opened, "weight": weight, "z": z, "bag": bag, "starts": starts,
            "chance": _sigmoid(z @ p["score"] + p["base"]),
        }

    def _gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, counts)
        error = (f["chance"] - labels) / len(labels)
        dz = np.outer(error, p["score"])[f["bag"]]
        dweight = (f["h"] * dz).sum(1)
        denergy = f["weight"] * (dweight - np.add.reduceat(f["weight"] * dweight, f["starts"])[f["bag"]])
        dgated = np.outer(denergy, p["weigh"])
        dlook = dgated * f["open"] * (1 - f["look"] ** 2)
        dopen = dgated * f["look"] * f["open"] * (1 - f["open"])
        dh = f["weight"][:, None] * dz + dlook @ p["look"].T + dopen @ p["open"].T
        dinner = dh * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ dinner, "bias": dinner.sum(0), "look": f["h"].T @ dlook, "open": f["h"].T @ dopen,
            "weigh": (f["look"] * f["open"]).T @ denergy, "score": f["z"].T @ error, "base": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 128) -> PassageAttention:
        """Learn from passages by document and a label 0 or 1 for each. Without documents all scores stay 0.5."""
        if not bags:
            return self
        every = np.concatenate(bags)
        self.mean, self.spread = every.mean(0), every.std(0) + 0.01
        bags = [(bag - self.mean) / self.spread for bag in bags]
        self.p["base"][0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        draw, adam = np.random.default_rng(3), Adam(self.p)
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(bags), batch):
                chosen = order[at : at + batch]
                x, counts = np.concatenate([bags[i] for i in chosen]), np.array([len(bags[i]) for i in chosen])
                adam.apply(self._gradients(x, counts, labels[chosen]), 0.005 * (1 - epoch / epochs))
        return self

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.spread, counts)["chance"]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for judging the classifier: a fifth of all, by a checksum of doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> PassageAttention:
    """Learn quality from the labelled documents that are not held out, or from a random sample of most of them.

    The sample is drawn by a hash of doc_id, so it is the same each time. Passages are measured in the tasks;
    only the features of the sample come here, of at most TRAINING_PASSAGES passages for each document. Rows whose quality is neither 0 nor 1 are not learned from.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = (
        marked.join(docs.select(F.col("doc_id").alias("id")), F.col("doc_id") == F.col("id"), "left_semi")
        .select(F.col("doc_id").alias("of"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("of"), "quality")
        .limit(most)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc_id, quality in zip(*(batch[c].to_pylist() for c in range(3)), strict=True):
                features = passage_features([(text or "").encode("utf-8", "surrogatepass")])[0]
                if len(features) > TRAINING_PASSAGES:
                    features = features[np.linspace(0, len(features) - 1, TRAINING_PASSAGES).astype(int)]
                row = {"id": [doc_id], "quality": [quality], "features": [features.astype(np.float16).tobytes()]}
                yield pa.RecordBatch.from_pydict(row, pa.schema([("id", pa.int64()), ("quality", pa.int32()), ("features", pa.binary())]))

    columns = texts.select(F.col("text").cast("string"), F.col("doc_id").cast("long"), "quality")
    rows = sorted(columns.mapInArrow(measured, "id long, quality int, features binary").collect())
    bags = [np.frombuffer(r["features"], np.float16).reshape(-1, N_FEATURES).astype(np.float32) for r in rows]
    return PassageAttention().fit(bags, np.array([r["quality"] for r in rows], float))


def quality_score(docs: DataFrame, model: PassageAttention, text: str = "text") -> Column:
    """Score from 0 to 1 of each whole text; higher means that good quality is likelier. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found, portion, held = [], [], 0
        values = texts.to_pylist()
        for n, value in enumerate(values, 1):
            portion.append((value or "").encode("utf-8", "surrogatepass"))
            held += len(portion[-1])
            if held >= PORTION_BYTES or n == len(values):
                found.append(shared.value.score(*passage_features(portion)))
                portion, held = [], 0
        return pa.array(np.concatenate([*found, np.empty(0)]))

    return score(docs[text].cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from threshold on) of each document, one row for each input row.

    Of docs only doc_id and text are read, of labels doc_id and quality; other columns may have any name. Every
    text has a score, null and empty ones too. Repeated rows score alike. Without labels all scores are 0.5. An
    empty table gives an empty result.
    """
    scored = docs.select("doc_id", quality_score(docs, train(docs, labels)).alias("score"))
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def drop_poor_texts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """docs, with all their columns, without the documents that score below the threshold."""
    return docs.where(quality_score(docs, train(docs, labels)) >= threshold)
