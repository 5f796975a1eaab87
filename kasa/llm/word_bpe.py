"""BPE with word ends: token ids of whole texts through a table of distinct words, and the pieces back.

Spark splits all texts into words and counts them.  Each distinct word of the
table is encoded once, and its ids are joined back wherever it stands.  The
table holds the most frequent words, so that its size is bounded and every task
can hold it.  The few words outside it are encoded together, slice by slice:
joining those too would move every document to save almost no work.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.llm.text import slices
from kasa.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# The vocabulary's split pattern; \s is spelled out because Python's blanks differ from Unicode's.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
WORD_END = "</w>"
TABLE_WORDS = 1 << 19
LONGEST_TABLE_WORD = 64
COUNTED_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 500
NO_MERGE = np.iinfo(np.int64).max


def read_vocabulary(path: str) -> dict:
    """The vocabulary file's content (the format of the tokenizers library)."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def default_vocabulary() -> dict:
    """The lower-case 49k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordSplitter:
    """Cuts texts into the words that merges never cross, lower-cased and composed."""

    def __init__(self, special: list[str]):
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._findall = regex.compile(SPLIT_PATTERN).findall

    def __call__(self, text: str | None) -> list[str]:
        if not text:
            return []
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        # Every second part is a special token, which stays one word.
        parts = self._special.split(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self._plain(part))]

    def _plain(self, text: str) -> list[str]:
        # Letters are lowered one by one, so a final sigma gets no form of its own.
        return self._findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class WordMerger:
    """Applies a vocabulary's merges to many words at once."""

    def __init__(self, vocabulary: dict):
        ids = vocabulary["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in vocabulary["model"]["merges"]]
        self.special = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
        letters = byte_letters()
        self.inner = np.array([ids[letter] for letter in letters], dtype=np.int64)
        self.last = np.array([ids[letter + WORD_END] for letter in letters], dtype=np.int64)
        self.size = max(ids.values()) + 1
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64)
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.made = np.array([ids[a + b] for a, b in merges], dtype=np.int64)

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of merging each symbol with the next one of its word."""
        key = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (word[1:] == word[:-1])
        return np.append(np.where(found, self.rank_of[at], NO_MERGE), NO_MERGE)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the bounds of each word in it.

        In each turn every word merges all places of its lowest-ranked pair, from
        the left; words without a pair left are done.
        """
        encoded = [b"\0" if word in self.special else word.encode() for word in words]
        lengths = np.array([len(word) for word in encoded], dtype=np.int64)
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        symbols, ends = self.inner[data], np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        for i in (i for i, word in enumerate(words) if word in self.special):
            symbols[ends[i]] = self.special[words[i]]
        word, done = np.repeat(np.arange(len(words)), lengths), []
        while len(symbols):
            rank = self._ranks(symbols, word)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            going = lowest < NO_MERGE
            done.append((word[~going], symbols[~going]))
            at = np.flatnonzero(going & (rank == lowest))
            # Of pairs that overlap, every second one is merged.
            n = np.arange(len(at))
            chain = np.append(False, np.diff(at) == 1)
            at = at[(n - np.maximum.accumulate(np.where(chain, 0, n))) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            going[at + 1] = False
            symbols, word = symbols[going], word[going]
        word = np.concatenate([w for w, _ in done]) if done else np.zeros(0, dtype=np.int64)
        symbols = np.concatenate([s for _, s in done]) if done else word
        order = np.argsort(word, kind="stable")
        return symbols[order].astype(np.int32), np.append(0, np.cumsum(np.bincount(word, minlength=len(words))))


def word_table(documents: DataFrame, vocabulary: dict, text: str = "text") -> DataFrame:
    """``word`` and ``ids`` of the most frequent distinct words, at most ``TABLE_WORDS``, each encoded once."""
    special = [token["content"] for token in vocabulary["added_tokens"]]
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = WordSplitter(special), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in slices(batches, text):
            for row in batch.column(text):
                counts.update(split(row.as_py()))
            if len(counts) > COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
        yield counted()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = WordMerger(shared.value)
        for batch in batches:
            ids, bounds = merger.encode(batch.column("word").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("word"), lists], names=["word", "ids"])

    words = documents.select(text).mapInArrow(count, "word string, n long").where(F.length("word") <= LONGEST_TABLE_WORD)
    repeated = words.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").withColumn("class", F.floor(8 * F.log2("n"))).checkpoint()
    # Whole classes of frequency, from the top, as long as they fit.
    least, held = 0, 0
    for row in repeated.groupBy("class").count().orderBy(F.desc("class")).collect():
        held += row["count"]
        if held > TABLE_WORDS:
            least = row["class"] + 1
            break
    return repeated.where(F.col("class") >= least).select("word").mapInArrow(encode, "word string, ids array<int>")


def encode(documents: DataFrame, vocabulary: dict, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by its token ids, an array of int in column ``ids``.

    Null and empty texts have no tokens.  The names of special tokens in a text
    become these tokens; none are added.  All other columns stay as they are.
    """
    context = documents.sparkSession.sparkContext
    # At most TABLE_WORDS words of LONGEST_TABLE_WORD letters.
    table = word_table(documents, vocabulary, text).toArrow().combine_chunks()
    shared, rules = context.broadcast(table), context.broadcast(vocabulary)
    kept = [name for name in documents.columns if name not in (text, ids)]
    schema = ", ".join([*(f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in kept), f"`{ids}` array<int>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lists = shared.value.column("word"), shared.value.column("ids").combine_chunks()
        known = {word: i for i, word in enumerate(words.to_pylist())}
        merger = WordMerger(rules.value)
        split = WordSplitter(list(merger.special))
        table_ids = lists.flatten().to_numpy()
        table_sizes = lists.value_lengths().to_numpy().astype(np.int64)
        for batch in slices(batches, text):
            found = [split(row.as_py()) for row in batch.column(text)]
            places = [word for words in found for word in words]
            number = np.fromiter(map(known.get, places, repeat(-1)), dtype=np.int64, count=len(places))
            missing = np.flatnonzero(number < 0).tolist()
            new = {word: len(known) + i for i, word in enumerate(dict.fromkeys(places[i] for i in missing))}
            number[missing] = [new[places[i]] for i in missing]
            new_ids, bounds = merger.encode(list(new))
            all_ids, sizes = np.append(table_ids, new_ids), np.append(table_sizes, np.diff(bounds))
            begin = np.cumsum(sizes) - sizes
            length = sizes[number]
            ends = np.append(0, np.cumsum(length))
            at = np.repeat(begin[number] - ends[:-1], length) + np.arange(ends[-1])
            rows = ends[np.append(0, np.cumsum([len(words) for words in found]))]
            out = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(all_ids[at].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), out], names=[*kept, ids])

    return documents.select(*kept, text).mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: dict, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``, the pieces of the token ids with a space between them (null ids: empty)."""
    pieces: dict[int, str] = {i: piece for piece, i in vocabulary["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"] for token in vocabulary["added_tokens"]}
    shared = tokens.sparkSession.sparkContext.broadcast([pieces.get(i) for i in range(max(pieces) + 1)])
    kept = [name for name in tokens.columns if name != decoded]
    schema = ", ".join([*(f"`{k}` {tokens.schema[k].dataType.simpleString()}" for k in kept), f"`{decoded}` string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_of = pa.array(shared.value, pa.string())
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
            column = batch.column(ids)
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), piece_of.take(column.flatten())), " ")
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), texts], names=[*kept, decoded])

    return tokens.mapInArrow(run, schema)


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded pieces of every document."""
    vocabulary = default_vocabulary()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(documents, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
