"""The language of whole texts, told by the character sequences that occur in them.

Two texts are alike as far as they share character n-grams of several lengths:
the kernel is the number of n-grams present in both, divided by the geometric
mean of how many each has.  A sample of texts serves as landmarks; a text is
described by its kernel values with them, and ridge regression of each
language against the rest turns those values into scores.  N-grams are hashed
to columns, so scoring a batch is a product of three matrices: the texts'
n-grams, the landmarks' n-grams and the regression's weights.  The last two are
multiplied once, after training.  Long texts are cut into pieces, and their
scores are the mean over all pieces.

Results on odd input: a null text or one without any letter is undetermined,
with score 0; texts of any length are read whole; repeated rows each get their
result; rows without a language or an id are left out of training; without
training rows every text is undetermined; an empty table gives an empty result.
"""

from __future__ import annotations

import dataclasses
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Lengths of the n-grams go from 1 to this; their hashes have this many bits.
LONGEST = 4
BITS = 15

# Characters of a piece, and pieces scored at once.
PIECE = 4096
BATCH = 64

_LETTER = regex.compile(r"\p{L}")
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def pieces(text: str | None) -> list[str]:
    """The text in lower case, words separated by single blanks, in pieces; none without a letter."""
    if not text or not _LETTER.search(text):
        return []
    plain = f" {_BETWEEN_WORDS.sub(' ', text.lower()).strip()} "
    return [plain[i:i + PIECE] for i in range(0, len(plain), PIECE)]


def mark_present(piece: str, row: np.ndarray) -> None:
    """Set the places of the piece's n-grams in ``row`` to 1."""
    points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = np.zeros(len(points) + 1, np.uint32)
    for n in range(min(LONGEST, len(points))):
        grams = grams[:-1] * np.uint32(0x01000193) + points[n:] + np.uint32(1)
        row[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = 1


@dataclasses.dataclass(frozen=True)
class Model:
    """What each n-gram adds to the score of each language (a column each)."""

    languages: list[str]
    weights: np.ndarray


def lengths(present: np.ndarray) -> np.ndarray:
    """The length of each row of ones and zeros, as a column; 1 for empty rows."""
    return np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def unpack(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32)


def fit(samples: pd.DataFrame, n_landmarks: int, ridge: float) -> Model:
    """Kernel ridge regression in the span of the first ``n_landmarks`` samples (Nystrom approximation).

    ``samples``: ``language`` and packed presence ``bits``.
    """
    languages = sorted(set(samples["language"]))
    if not languages:
        return Model([], np.zeros((1 << BITS, 0), np.float32))
    bits = np.stack([np.frombuffer(b, np.uint8) for b in samples["bits"]])
    landmarks = unpack(bits[:n_landmarks])
    landmarks /= lengths(landmarks)
    blocks = (unpack(bits[i:i + 256]) for i in range(0, len(bits), 256))
    near = np.concatenate([b @ landmarks.T / lengths(b) for b in blocks]).astype(np.float64)
    among = near[:len(landmarks)]
    targets = np.where(samples["language"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    # Rare languages weigh as much as frequent ones.
    weight = 1 / samples.groupby("language")["language"].transform("size").to_numpy(np.float64)[:, None]
    normal = near.T @ (weight * near) + ridge * among + 1e-9 * np.eye(len(among))
    return Model(languages, landmarks.T @ np.linalg.solve(normal, near.T @ (weight * targets)).astype(np.float32))


def train(docs: DataFrame, *, per_language: int = 500, max_rows: int = 4_000, n_landmarks: int = 256, ridge: float = 1e-3,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model of the languages that ``docs`` state.

    It is fitted on one piece each of at most ``max_rows`` documents, chosen by a
    hash of their id: as many of each language, up to ``per_language``.
    """
    known = docs.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull() & F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    # Few of a frequent language's rows leave their task: a rank limit is applied before the shuffle.
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = (known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("language"))
              .withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= per_language)
              .orderBy("rank", "language").limit(max_rows))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["id"].astype(str), batch["text"]):
                own = pieces(text)
                row = np.zeros(1 << BITS, np.uint8)
                if own:
                    mark_present(own[zlib.crc32(key.encode()) % len(own)], row)
                found.append(np.packbits(row).tobytes())
            yield batch.drop(columns="text").assign(bits=found)

    texts = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    samples = (texts.join(F.broadcast(chosen), "id").select("id", "language", "rank", "text")
               .mapInPandas(describe, f"id {kind}, language string, rank int, bits binary")
               .groupBy("language", "rank").agg(F.min("bits").alias("bits")).toPandas())
    return fit(samples.sort_values(["rank", "language"], ignore_index=True), n_landmarks, ridge)


def identify(docs: DataFrame, model: Model, *, text_col: str = "text") -> Column:
    """The language of each text and its score from 0 to 1, as a struct of ``language`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, weights = shared.value.languages, shared.value.weights
        present, owners, sizes = np.zeros((BATCH, 1 << BITS), np.float32), [], []

        def add_scores(totals: np.ndarray) -> None:
            own = present[:len(owners)]
            np.add.at(totals, owners, np.array(sizes)[:, None] * (own @ weights / lengths(own)))
            own[:] = 0
            owners.clear()
            sizes.clear()

        for texts in batches:
            totals, characters = np.zeros((len(texts), len(languages))), np.zeros(len(texts))
            for k, text in enumerate(texts if languages else ()):
                for piece in pieces(text):
                    mark_present(piece, present[len(owners)])
                    owners.append(k)
                    sizes.append(len(piece))
                    characters[k] += len(piece)
                    if len(owners) == BATCH:
                        add_scores(totals)
            if owners:
                add_scores(totals)
            known = characters > 0
            out = pd.DataFrame({"language": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))})
            if known.any():
                means = totals[known] / characters[known, None]
                out.loc[known, "language"] = np.array(languages, object)[means.argmax(axis=1)]
                # Ridge scores aim at -1 and 1.
                out.loc[known, "score"] = np.clip((means.max(axis=1) + 1) / 2, 0, 1)
            yield out

    return score(F.col(text_col))
