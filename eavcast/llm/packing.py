"""Packing of tokenised documents into sequences of fixed length, as few as possible.

Documents are tokenised where they lie; only short descriptions of their pieces
are shuffled.  Each task then packs the pieces of many documents online: a
fixed number of sequences is open, a bit mask keyed by free space finds the one
that a piece fits best, and when another one must open, the fullest closes.

Results on odd input: a null or empty text is the end token alone; texts of any
length are read whole; repeated rows are packed each on their own; an empty
table gives an empty result.  The input's other columns are never read.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.llm.byte_bpe import ByteEncoder, read_vocabulary, token_encoder
from eavcast.llm.pair_merging import byte_letters

# The split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Input splits whose pieces one task packs: about a million short rows at Spark's usual split size.
SPLITS_PER_TASK = 8


class OpenSequences:
    """A bounded number of partly filled sequences; ``place`` finds room by best fit."""

    def __init__(self, capacity: int, at_most: int) -> None:
        self._capacity, self._at_most = capacity, at_most
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = 0  # bit s is set while a sequence with s tokens of free space is open
        self._open = self._made = 0

    def _take(self, space: int) -> int:
        own = self._by_space[space]
        sequence = own.pop()
        if not own:
            self._spaces ^= 1 << space
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes ``length`` tokens, and where in it they start."""
        if fitting := self._spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self._capacity, self._made
            self._made += 1
        if left := space - length:
            if self._open == self._at_most:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            self._by_space[left].append(sequence)
            self._spaces |= 1 << left
            self._open += 1
        return sequence, self._capacity - space


def read_tokens(vocabulary: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a byte-level tokenizer file in JSON form, by the tokens' bytes, and those of its special strings."""
    spec = json.loads(vocabulary)
    ids = spec["model"]["vocab"]
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"]]
    made = [ids[m] for m in merges]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or made != sorted(made):
        raise ValueError("expected a byte-level vocabulary with ids in the order of its merges")
    byte_of = {letter: b for b, letter in byte_letters().items()}
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in ids.items() if t not in specials}, specials


class TextEncoder:
    """Ids of whole texts, special strings included."""

    def __init__(self, vocabulary: bytes) -> None:
        import tiktoken

        self._tokens, self._specials = read_tokens(vocabulary)
        self._library = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=self._tokens, special_tokens=self._specials)
        self._own: ByteEncoder | None = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._library.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the library's matcher gives up on runs of several hundred thousand blanks
            self._own = self._own or token_encoder(self._tokens)
            special = re.compile("(" + "|".join(map(re.escape, self._specials)) + ")") if self._specials else re.compile("(?!)")
            parts = [np.array([self._specials[p]]) if p in self._specials else np.frombuffer(next(self._own.encode([p])), "<u4")
                     for p in special.split(text)]
            return np.concatenate(parts)


@functools.lru_cache(maxsize=2)
def worker_encoder(vocabulary: bytes) -> TextEncoder:
    """One per worker process."""
    return TextEncoder(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_file: str, *, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """The documents' tokens, with ``end_id`` behind each document, in pieces of at most ``capacity``.

    Only a document's first piece may be shorter.  Columns: the id, ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (packed, little-endian unsigned 32-bit).
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    names = ["piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(vocabulary.value)
        for batch in batches:
            rows, owners = [], []
            for k, text in enumerate(batch[text_col]):
                ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    own = ids[a:b].tobytes()
                    rows.append((piece, a, b - a, zlib.crc32(own), *[own] * keep_ids))
                    owners.append(k)
            yield pd.DataFrame(rows, columns=names).assign(**{id_col: batch[id_col].take(owners).array})[[id_col, *names]]

    read = docs.select(id_col, text_col)
    kind = read.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return read.mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, vocabulary_file: str, *, capacity: int = 1024, end_id: int = 2,
                   open_sequences: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                   keep_ids: bool = False) -> DataFrame:
    """``token_pieces`` with ``sequence_id`` and ``offset``, each piece's place in a sequence of ``capacity`` tokens.

    The pieces of a sequence follow each other from 0 without gaps.
    """
    pieces = token_pieces(docs, vocabulary_file, capacity=capacity, end_id=end_id, id_col=id_col, text_col=text_col,
                          keep_ids=keep_ids)
    tasks = -(-docs.rdd.getNumPartitions() // SPLITS_PER_TASK)
    # A fixed order that mixes sizes: best fit with few open sequences needs small pieces early, and a task that
    # runs again must pack as before.
    mixed = pieces.repartition(max(1, tasks)).sortWithinPartitions(F.xxhash64(id_col, "piece"), id_col, "piece")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch["length"].tolist()]
            yield batch.assign(sequence_id=[base + s for s, _ in placed], offset=[o for _, o in placed])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return mixed.mapInPandas(pack, f"{kept}, sequence_id long, offset long")
