"""Language identification with string kernels.

The kernel of two texts is the blended spectrum of presence: for each n-gram
length, the number of distinct n-grams they share over the geometric mean of
how many each has.  A Nystroem map over landmark texts and one-versus-rest
kernel ridge regression learn from it.  As the kernel is a product of presence
vectors, landmarks and coefficients fold into one matrix, and whole batches of
texts are scored by a product with it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.llm.shared import join_small, stored

#: Slots of the presence vector for n-grams of 1, 2 and 3 bytes; longer tables
#: than slots are hashed.
SLOTS = (256, 8_192, 32_768)
OFFSETS = tuple(int(x) for x in np.cumsum((0, *SLOTS)))
#: Labelled texts per language to learn from, and how many are landmarks.  The
#: driver holds 5 kB for each.
TRAINING_TEXTS = 400
LANDMARKS = 60
RIDGE = 1e-3
#: Steepness that turns regression values into shares of 1.
STEEPNESS = 6.0
UNKNOWN = "und"
BATCH_TEXTS = 128


def presence(texts: list[bytes | None]) -> np.ndarray:
    """Which n-grams each whole text has, one row per text."""
    found = np.zeros((len(texts), OFFSETS[-1]), bool)
    for row, text in zip(found, texts):
        grams = np.frombuffer((text or b"").lower(), np.uint8).astype(np.uint32)
        row[grams] = True
        for extra, (slots, offset) in enumerate(zip(SLOTS[1:], OFFSETS[1:]), 1):
            if len(grams) < 2:
                break
            grams = (grams[:-1] << np.uint32(8)) | np.frombuffer(text.lower(), np.uint8)[extra:]
            row[offset + (grams * np.uint32(0x9E3779B1) >> np.uint32(32 - slots.bit_length() + 1))] = True
    return found


def kernel_rows(found: np.ndarray) -> np.ndarray:
    """Presence scaled so that the product of two rows is their kernel."""
    rows = found.astype(np.float32)
    for a, b in zip(OFFSETS, OFFSETS[1:]):
        rows[:, a:b] /= np.sqrt(np.maximum(1, rows[:, a:b].sum(1, keepdims=True)))
    return rows


def fit(packed: np.ndarray, langs: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages and the matrix that takes kernel rows to their values, from
    texts' presence in packed bits.  Only landmarks are held unpacked."""
    def rows(part: np.ndarray) -> np.ndarray:
        return kernel_rows(np.unpackbits(part, axis=1).astype(bool))

    classes = sorted(set(langs))
    codes = np.array([classes.index(x) for x in langs])
    chosen = np.concatenate([np.flatnonzero(codes == c)[:LANDMARKS] for c in range(len(classes))])
    marks = rows(packed[chosen])
    kernel = np.concatenate([rows(packed[a:a + BATCH_TEXTS]) @ marks.T for a in range(0, len(packed), BATCH_TEXTS)])
    kernel = kernel.astype(float)
    values, vectors = np.linalg.eigh(kernel[chosen])
    strong = values > 1e-6 * values.max()
    to_features = vectors[:, strong] / np.sqrt(values[strong])
    features = kernel @ to_features
    targets = np.eye(len(classes))[codes]
    # Each language weighs the same, however many texts it has.
    weights = 1 / np.bincount(codes)[codes][:, None]
    normal = features.T @ (features * weights) + RIDGE * np.eye(features.shape[1])
    coefficients = np.linalg.solve(normal, features.T @ (targets * weights))
    return classes, marks.T @ (to_features @ coefficients).astype(np.float32)


def identify(documents: DataFrame, trains: Column) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Learns from a bounded sample (``TRAINING_TEXTS`` per language, chosen by a
    hash of ``doc_id``) of rows with non-null ``lang`` for which ``trains`` holds.
    Returns every row with its columns, ``lang_pred`` and ``score`` (0 to 1), which
    replace columns of these names; null texts, texts without a letter and, if there is nothing to learn from,
    all texts are ``und`` with score 0.
    """
    labelled = documents.where(trains & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = stored(labelled.groupBy("lang").agg((F.lit(1.0 * TRAINING_TEXTS) / F.count(F.lit(1))).alias("share")))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = join_small(labelled, shares, ["lang"]).where(drawn < F.col("share")).select("doc_id", "lang", "text")

    def packed(batches):
        for batch in batches:
            texts = [t.encode() for t in batch["text"]]
            for a in range(0, len(texts), BATCH_TEXTS):
                found = np.packbits(presence(texts[a:a + BATCH_TEXTS]), axis=1)
                part = batch[["doc_id", "lang"]].iloc[a:a + BATCH_TEXTS]
                yield part.assign(found=[row.tobytes() for row in found])

    known = sample.mapInPandas(packed, "doc_id bigint, lang string, found binary").toPandas().sort_values(
        ["lang", "doc_id"])
    documents = documents.drop("lang_pred", "score")
    if known.empty:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    texts = documents.withColumn("lang_pred", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    bits = np.frombuffer(b"".join(known["found"]), np.uint8).reshape(len(known), -1)
    classes, matrix = fit(bits, list(known["lang"]))

    names = [*documents.columns, "lang_pred", "score"]

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            readable = batch.column("lang_pred").to_numpy(zero_copy_only=False)
            best, sure = [], []
            for a in range(0, len(texts), BATCH_TEXTS):
                values = kernel_rows(presence(texts.slice(a, BATCH_TEXTS).to_pylist())) @ matrix
                shares = np.exp(STEEPNESS * (values - values.max(1, keepdims=True)))
                best.append(values.argmax(1))
                sure.append(1 / shares.sum(1))
            best, sure = np.concatenate(best), np.concatenate(sure).astype(float)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.array([classes[b] if r else UNKNOWN for b, r in zip(best, readable)]),
                pa.array(np.where(readable, sure, 0.0))], names)

    schema = T.StructType([*documents.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return texts.mapInArrow(score, schema)
