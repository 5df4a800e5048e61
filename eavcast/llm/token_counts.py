"""Token counts of whole texts under a word-level byte-pair vocabulary, without making token ids.

Texts are cut at white space; each distinct run of other characters is
normalised, split by the vocabulary's own pattern and merged once per worker,
and its count is kept in a bounded cache.  A word's count is its number of
initial symbols less the number of merges.

Results on odd input: a null or empty text has 0 tokens; texts of any length
are read whole; repeated rows each get their count; an empty table gives an
empty result.  The input's other columns are never read.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.llm.pair_merging import byte_letters, merge_pairs

# Entries a worker keeps; a full cache is emptied, so its memory stays bounded on any corpus.
CACHE_ENTRIES = 1_000_000

# Characters that str.split() takes for white space and the vocabulary's \s does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class BoundedCache(dict):
    """A dict that empties itself once it holds ``CACHE_ENTRIES`` entries."""

    def keep(self, key: str, value: int) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[key] = value
        return value


class TokenCounter(BoundedCache):
    """Counts by run of characters without white space; computed when first asked for."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary``: the text of a tokenizer file in JSON form, of the kind with word ends."""
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or not split["invert"]:
            raise ValueError("expected a byte-pair vocabulary with word ends and a pattern of words")
        ids = model["vocab"]
        self._end = model["end_of_word_suffix"]
        self._ids = ids
        self._letters = byte_letters()
        self._words = BoundedCache()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._word = regex.compile(split["pattern"]["Regex"])
        self._special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def __missing__(self, run: str) -> int:
        # Capital sigma has one lower-case form here, whatever follows it.
        text = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        return self.keep(run, sum(map(self._count_word, self._word.findall(text))))

    def _count_word(self, word: str) -> int:
        if (known := self._words.get(word)) is not None:
            return known
        letters = [self._letters[b] for b in word.encode()]
        letters[-1] += self._end
        symbols = [self._ids[x] for x in letters]
        return self._words.keep(word, len(symbols) - merge_pairs(symbols, self._merges.get))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        specials = 0
        if "<" in text:
            parts = self._special.split(text)
            specials = len(parts) - 1
            text = " ".join(parts)
        runs = regex.split(r"\s+", text) if _SEPARATORS.search(text) else text.split()
        return specials + sum(map(self.__getitem__, runs))


@functools.lru_cache(maxsize=2)
def worker_counter(vocabulary: str) -> TokenCounter:
    """The counter that all tasks of one worker process share, with its cache."""
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary_file`` is read on the driver and sent to the workers, so they
    need no copy of it; its size doesn't depend on the data.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(vocabulary.value)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
