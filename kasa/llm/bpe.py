"""Byte-level BPE: token ids of whole texts, and the bytes back from the ids.

Merges are replayed over many words at once.  An index from token pair to the
positions where it stands is worked off in rank order; each merge updates only
the pairs with the merged token's two neighbours.  Each distinct word is merged
once per task and its ids are then reused.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.llm.text import slices
from kasa.sources.tables import read_table

# The public split pattern of this vocabulary family; \s is spelled out because
# Python's blanks differ from Unicode's White_Space in four control characters.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_KNOWN_WORDS = 200_000
MAX_KNOWN_IDS = 1 << 20
RANKS_AT_ONCE = 512
BYTES_AT_ONCE = 2 << 20
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a rank file (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> dict[bytes, int]:
    """The multilingual 50k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


class MergeReplay:
    """Encodes words by replaying a vocabulary's merges over all of them together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids_of_bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.size = max(ranks.values()) + 2
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right + 1] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[key] for key in self.pairs.tolist()], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each two symbols, or -1; symbol -1 merges with nothing."""
        key = left * self.size + right + 1
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the bounds of each word in it.

        The result is that of merging each word's lowest rank first, leftmost
        first.  A merge never makes a pair of lower rank than its own, since the
        vocabulary's longer tokens are themselves made by merges, so one pass in
        rank order is enough.
        """
        # The words lie in one row of symbols, with -1 before the first and after each.
        text = b"\0" + b"".join([word + b"\0" for word in words])
        symbols = self.ids_of_bytes[np.frombuffer(text, dtype=np.uint8)]
        bounds = np.cumsum([0, *(len(word) + 1 for word in words)])
        symbols[bounds] = -1
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        # Rank of the pair that starts at each position; an index entry is stale once this has changed.
        rank_at = np.append(self._rank(symbols[:-1], symbols[1:]), -1)
        start = np.flatnonzero(rank_at >= 0)
        later = [rank_at[start] << 32 | start]
        for limit in range(RANKS_AT_ONCE, self.size + RANKS_AT_ONCE, RANKS_AT_ONCE):
            entries = np.concatenate(later)
            now = entries < limit << 32
            later = [entries[~now]]
            places: dict[int, list[np.ndarray]] = {}
            waiting: list[int] = []
            _index(entries[now], places, waiting)
            while waiting:
                rank = heappop(waiting)
                found = places.pop(rank)
                at = np.sort(np.concatenate(found))
                at = at[(rank_at[at] == rank) & np.append(True, at[1:] != at[:-1])]
                right = after[at]
                if len(at) > 1 and (overlap := at[1:] == right[:-1]).any():
                    # In a chain of overlapping pairs every second one is merged, from the left.
                    n = np.arange(len(at))
                    first = np.maximum.accumulate(np.where(np.append(False, overlap), 0, n))
                    at = at[(n - first) % 2 == 0]
                    right = after[at]
                symbols[at], symbols[right], rank_at[right] = rank, -2, -1
                follower, leader = after[right], before[at]
                after[at], before[follower] = follower, at
                touched = np.concatenate([leader, at])
                ranks = self._rank(symbols[touched], symbols[after[touched]])
                rank_at[touched] = ranks
                made = ranks >= 0
                entries = ranks[made] << 32 | touched[made]
                soon = entries < limit << 32
                if soon.any():
                    _index(entries[soon], places, waiting)
                    entries = entries[~soon]
                later.append(entries)
        left = np.append(0, np.cumsum(symbols >= 0))
        return symbols[symbols >= 0].astype(np.int32), left[bounds]


def _index(entries: np.ndarray, places: dict[int, list[np.ndarray]], waiting: list[int]) -> None:
    """File entries (rank and position in one number) under their ranks."""
    entries = np.sort(entries)
    ranks = entries >> 32
    cuts = np.flatnonzero(np.diff(ranks)) + 1
    for part in np.split(entries, cuts) if len(entries) else []:
        rank = int(part[0] >> 32)
        if rank not in places:
            places[rank] = []
            heappush(waiting, rank)
        places[rank].append(part & 0xFFFFFFFF)


class TextEncoder:
    """Ids of whole texts; each word is merged once and then remembered.

    The memory is emptied once it has passed ``MAX_KNOWN_WORDS`` or their ids ``MAX_KNOWN_IDS``.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._replay = MergeReplay(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        # Looking up a new word gives it the next number.
        self._known: defaultdict[str, int] = defaultdict(count().__next__)
        self._ids = np.zeros(0, dtype=np.int32)
        self._bounds = np.zeros(1, dtype=np.int64)

    def _words(self, text: str | None) -> np.ndarray:
        """The number of each word of a text; only the numbers outlive the call."""
        pieces = self._split(text) if text else []
        return np.fromiter(map(self._known.__getitem__, pieces), dtype=np.int32, count=len(pieces))

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        if len(self._known) > MAX_KNOWN_WORDS or len(self._ids) > MAX_KNOWN_IDS:
            self._forget()
        merged = len(self._known)
        numbers = [np.zeros(0, dtype=np.int32), *map(self._words, texts)]
        ids, bounds = self._replay.encode([word.encode() for word in islice(self._known, merged, None)])
        self._bounds = np.append(self._bounds, bounds[1:] + len(self._ids))
        self._ids = np.append(self._ids, ids)

        word = np.concatenate(numbers)
        begin, length = self._bounds[word], np.diff(self._bounds)[word]
        ends = np.append(0, np.cumsum(length))
        places = np.repeat((begin - ends[:-1]).astype(np.int32), length)
        places += np.arange(len(places), dtype=np.int32)
        ids = self._ids[places]
        return ids, ends[np.cumsum(list(map(len, numbers)))]


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", check: bool = False) -> DataFrame:
    """Replace column ``text`` by its token ids, an array of int in column ``ids``.

    Null and empty texts have no tokens.  Special tokens are never produced:
    their strings are ordinary text.  All other columns stay as they are.  With
    ``check`` the job fails if the ids of any text do not give its bytes back.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    kept = [name for name in documents.columns if name not in (text, ids)]
    schema = ", ".join([*(f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in kept), f"`{ids}` array<int>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        bytes_of = {rank: token for token, rank in shared.value.items()}.__getitem__ if check else None
        for batch in slices(batches, text, BYTES_AT_ONCE):
            texts = batch.column(text).to_pylist()
            tokens, bounds = encoder.encode(texts)
            for row, begin, end in zip(texts, bounds, bounds[1:]) if check else ():
                if b"".join(map(bytes_of, tokens[begin:end].tolist())) != (row or "").encode():
                    raise ValueError("token ids do not give the text back")
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), lists], names=[*kept, ids])

    return documents.select(*kept, text).mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``, the bytes that the token ids stand for (null ids: no bytes)."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    kept = [name for name in tokens.columns if name != decoded]
    schema = ", ".join([*(f"`{k}` {tokens.schema[k].dataType.simpleString()}" for k in kept), f"`{decoded}` binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
            texts = [b"".join(map(bytes_of, row.values.tolist())) if row.is_valid else b"" for row in batch.column(ids)]
            columns = [*(batch.column(k) for k in kept), pa.array(texts, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, decoded])

    return tokens.mapInArrow(run, schema)


def documents_tokenized(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = default_ranks()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(documents, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
