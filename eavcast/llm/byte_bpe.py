"""Byte-level byte-pair encoding and decoding of whole texts.

The texts of a batch are laid end to end as one array of code points.  A class
table turns it into letters, numbers, white space and others, and the places
where pre-tokens start follow from a small automaton over those classes.  Its
steps are functions on eight states; composing functions is associative, so
the array is cut into equal rows that all advance at once: one pass finds each
row's function, a second one replays the rows from their known first state.
Each slice between two starts is merged once per worker and kept in a bounded
cache.  Ids and the byte offsets of their tokens are kept together, and
decoding writes every token's bytes at its offset.

Results on odd input: a null or empty text has no tokens and decodes to no
bytes; texts of any length are read whole; repeated rows each get their
result; an empty table gives an empty one.  The input's other columns are
never read.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from eavcast.llm.pair_merging import byte_letters, merge_pairs

# Bytes of pre-tokens and ids that a worker keeps; a full cache is emptied, so its memory stays bounded on any corpus.
CACHE_BYTES = 64 << 20
ENTRY_BYTES = 150  # what an entry takes beside its text and ids

# Characters whose results leave a worker at once.
SLICE_CHARACTERS = 1 << 22

# Code points pre-tokenised at once, and rows they are cut into.
BATCH_POINTS = 1 << 20
ROWS = 1 << 11

# What a code point does to the automaton.  Contractions are an apostrophe with s, t, m, d or re, ve, ll behind it.
LETTER, NUMBER, OTHER, SPACES, PREFIX, LONE_SPACE, SHORT_CONTRACTION, LONG_CONTRACTION = range(8)
FIRST = 8  # added to the first code point of a text
# What the automaton is in.  PREFIXED: behind a blank that belongs to the next pre-token; TAIL_n: n contraction letters to come.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, PREFIXED, TAIL_1, TAIL_2 = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a pre-token starts, by 8 * symbol + state."""
    after, starts = np.zeros((16, 8), np.int64), np.ones((16, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACES: IN_SPACES}
    for symbol in range(8):
        for state in range(8):
            if state in (TAIL_1, TAIL_2):
                after[symbol, state], starts[symbol, state] = (FREE if state == TAIL_1 else TAIL_1), False
            elif symbol in (SHORT_CONTRACTION, LONG_CONTRACTION) and state in (IN_OTHERS, PREFIXED):
                after[symbol, state], starts[symbol, state] = IN_OTHERS, False
            elif symbol in runs:
                after[symbol, state] = runs[symbol]
                starts[symbol, state] = state != runs[symbol] and not (state == PREFIXED and symbol != SPACES)
            else:
                after[symbol, state] = {PREFIX: PREFIXED, LONE_SPACE: FREE, SHORT_CONTRACTION: TAIL_1,
                                        LONG_CONTRACTION: TAIL_2}[symbol]
        after[symbol + FIRST] = after[symbol, FREE]
    return after.ravel(), starts.ravel()


AFTER, STARTS = _automaton()


def run_automaton(symbols: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each symbol; the first symbol must be the first of a text."""
    n = len(symbols)
    width = -(-n // ROWS)
    # Column-wise: step k of all rows lies together.  Padding goes at the end and is cut off again.
    steps = np.full(ROWS * width, FIRST + SPACES, np.int64)
    steps[:n] = symbols
    steps = np.ascontiguousarray(steps.reshape(ROWS, width).T) * 8
    made = np.tile(np.arange(8), (ROWS, 1))
    for step in steps:
        made = AFTER[made + step[:, None]]
    state, entered = FREE, np.empty(ROWS, np.int64)
    for row, function in enumerate(made.tolist()):
        entered[row] = state
        state = function[state]
    out = np.empty((width, ROWS), bool)
    for k, step in enumerate(steps):
        at = entered + step
        out[k] = STARTS[at]
        entered = AFTER[at]
    return out.T.ravel()[:n]


def pre_token_starts(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Positions where pre-tokens start.  ``first``: positions of the texts' first code points (no text is empty)."""
    kind = classes[points]
    begins = np.zeros(len(points) + 1, bool)
    begins[first] = begins[-1] = True
    space = kind == SPACES
    # A run of white space gives its last code point away when something else follows in the same text.
    last = space & ~begins[1:]
    last[:-1] &= ~space[1:]
    symbols = kind.astype(np.int64)
    symbols[last] = np.where(points[last] == 0x20, PREFIX, LONE_SPACE)
    quotes = np.flatnonzero((points == 0x27) & ~begins[1:])
    if len(quotes):
        ends = np.append(points, [0, 0])
        one, two = ends[quotes + 1], ends[quotes + 2]
        same_text = ~np.append(begins, True)[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        symbols[quotes[long & same_text]] = LONG_CONTRACTION
    symbols += FIRST * begins[:-1]
    return np.flatnonzero(run_automaton(symbols))


def class_table(matches: Callable[[str, str], str]) -> np.ndarray:
    """The class of every code point.  ``matches(pattern, text)`` returns the characters that the pattern matches.

    Asking the tokenizer library's own matcher keeps both on one Unicode version.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACES, r"\s")):
        table[np.frombuffer(matches(pattern, every).encode("utf-32-le"), np.uint32)] = kind
    return table


class ByteEncoder(dict):
    """Packed ids (little-endian unsigned 32-bit) by pre-token; merged when first asked for."""

    def __init__(self, tokens: dict[bytes, int], classes: np.ndarray) -> None:
        super().__init__()
        self._letters = [tokens[bytes([b])] for b in range(256)]
        self._tokens, self._classes, self._held = tokens, classes, 0
        every = {i: t for t, i in tokens.items()}
        self._spelled = [every.get(i, b"") for i in range(max(every) + 1)]
        # Every token's bytes end to end, for decoding.
        self._bytes = np.frombuffer(b"".join(self._spelled), np.uint8)
        self._sizes = np.array([len(t) for t in self._spelled], np.int64)
        self._at = np.cumsum(self._sizes) - self._sizes

    def _merge_of(self, pair: tuple[int, int]) -> tuple[int, int] | None:
        made = self._tokens.get(self._spelled[pair[0]] + self._spelled[pair[1]])
        return None if made is None else (made, made)

    def __missing__(self, piece: str) -> bytes:
        symbols = [self._letters[b] for b in piece.encode()]
        merge_pairs(symbols, self._merge_of)
        ids = np.array([s for s in symbols if s >= 0], "<u4").tobytes()
        self._held += len(piece) + len(ids) + ENTRY_BYTES
        if self._held > CACHE_BYTES:
            self.clear()
            self._held = len(piece) + len(ids) + ENTRY_BYTES
        self[piece] = ids
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text, in order."""
        batch, size = [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= BATCH_POINTS:
                yield from self._encode_batch(batch)
                batch, size = [], 0
        yield from self._encode_batch(batch)

    def _encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        whole = "".join(texts)
        if not whole:
            yield from (b"" for _ in texts)
            return
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        starts = pre_token_starts(points, (ends - lengths)[lengths > 0], self._classes)
        cuts = np.searchsorted(starts, ends).tolist()
        bounds = [*starts.tolist(), len(whole)]
        done = 0
        for cut in cuts:
            own = bounds[done:cut + 1]
            yield b"".join([self[whole[a:b]] for a, b in zip(own, own[1:])])
            done = cut

    def offsets(self, ids: bytes) -> np.ndarray:
        """The byte offset of each token in its text, and the text's length."""
        return np.append(0, np.cumsum(self._sizes[np.frombuffer(ids, "<u4")])).astype("<u4")

    def decode(self, ids: bytes, offsets: np.ndarray) -> bytes:
        """The tokens' bytes, each written at its offset."""
        tokens = np.frombuffer(ids, "<u4")
        source = np.repeat(self._at[tokens] - offsets[:-1], self._sizes[tokens]) + np.arange(offsets[-1])
        return self._bytes[source].tobytes()


def token_encoder(tokens: dict[bytes, int]) -> ByteEncoder:
    """An encoder from the ids of tokens, which are in the order of their merges."""
    import tiktoken

    letters = {bytes([b]): b for b in range(256)}

    def matches(pattern: str, text: str) -> str:
        found = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=letters, special_tokens={})
        return bytes(found.encode_ordinary(text)).decode()

    return ByteEncoder(tokens, class_table(matches))


@functools.lru_cache(maxsize=2)
def rank_encoder(ranks: bytes) -> ByteEncoder:
    """An encoder from the content of a rank file; special strings are ordinary text.  One per worker process."""
    return token_encoder({base64.b64decode(t): int(rank) for t, rank in map(bytes.split, ranks.splitlines())})


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def slices(batch: pd.DataFrame, text_col: str) -> Iterator[pd.DataFrame]:
    """The rows of a batch in order, a bounded number of characters at a time (or one longer text)."""
    group = batch[text_col].str.len().fillna(0).cumsum() // SLICE_CHARACTERS
    for _, part in batch.groupby(group.to_numpy()):
        yield part


def encode_texts(docs: DataFrame, rank_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """One row per input row: the id, ``ids`` and ``offsets``, both packed as little-endian unsigned 32-bit integers.

    ``offsets`` has where each token starts in the text's UTF-8 bytes, and the
    text's length at the end.  ``rank_file`` is read on the driver and sent to
    the workers; its size doesn't depend on the data.  With ``decode``, the
    bytes that the ids stand for are in ``decoded``, as ``decode_texts`` would
    give them, but the workers hold the vocabulary once for both.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = rank_encoder(ranks.value)
        for batch in (part for whole in batches for part in slices(whole, text_col)):
            ids = list(encoder.encode(batch[text_col]))
            offsets = [encoder.offsets(x) for x in ids]
            out = pd.DataFrame({id_col: batch[id_col].array, "ids": ids, "offsets": [o.tobytes() for o in offsets]})
            if decode:
                out["decoded"] = [encoder.decode(i, o.astype(np.int64)) for i, o in zip(ids, offsets)]
            yield out

    read = docs.select(id_col, text_col)
    schema = f"`{id_col}` {read.schema[id_col].dataType.simpleString()}, ids binary, offsets binary"
    return read.mapInPandas(encode, schema + ", decoded binary" * decode)


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that the ids stand for, in place of ``offsets``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = rank_encoder(ranks.value)
        for batch in batches:
            decoded = [encoder.decode(i, np.frombuffer(o, "<u4").astype(np.int64)) for i, o in zip(batch["ids"], batch["offsets"])]
            yield batch.drop(columns="offsets").assign(decoded=decoded)

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "offsets"]
    return encoded.mapInPandas(decode, ", ".join([*kept, "decoded binary"]))
