"""Packing tokenised documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import functools
import itertools
import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cashflux.llm.texts import bound_batches
from cashflux.session import written

END_OF_DOCUMENT = 0
ID_BYTES = 4
#: Pieces that one task packs; each task leaves at most a few sequences partly filled.
PIECES_PER_TASK = 1 << 15
#: What the tokenizer appends to the last token of a word.
WORD_END = "</w>"
#: Signs that form a token run of their own after a word.
TRAILING = b".,;:!?|#%&$*)"
#: Distinct words whose ids a Python worker remembers; beyond that it keeps those of the last texts.
WORDS_KEPT = 450_000


def _is_plain(word: bytes) -> bool:
    """Whether the tokenizer sees nothing but letters, which it composes and folds first."""
    return word.isalpha() or unicodedata.normalize("NFC", word.decode()).lower().isalpha()


class WordTokenizer:
    """Token ids of whole texts as bytes, each id a little-endian unsigned 32-bit number.

    For byte-pair tokenizers that drop white space, fold case and mark the last token
    of each word: a run of other characters gives the same ids in any text, so each is
    tokenised once.  Plain words are tokenised many at a time and told apart by the
    marks; signs after a word are tokenised on their own.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.runs: dict[bytes, bytes] = {}
        self.words: dict[bytes, bytes] = {}
        self.tails: dict[bytes, bytes] = {b"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, new: list[bytes]) -> None:
        """Fill ``runs`` for all of ``new``."""
        stems = [run.rstrip(TRAILING) for run in new]
        tails = [run[len(stem) :] for run, stem in zip(new, stems, strict=True)]
        unknown = set(stems).difference(self.words)
        plain = [w for w in unknown if _is_plain(w)]
        if plain:
            ids = self._ids(b" ".join(plain).decode())
            cuts = (np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES
            data = ids.tobytes()
            cuts = [0, *cuts.tolist()]
            self.words.update((w, data[a:b]) for w, a, b in zip(plain, cuts[:-1], cuts[1:], strict=True))
        self.tails.update((tail, self._ids(tail.decode()).tobytes()) for tail in set(tails).difference(self.tails))
        mixed = unknown.difference(plain)
        parts = map(self.words.get, stems, itertools.repeat(b""))
        self.runs.update(zip(new, map(bytes.__add__, parts, map(self.tails.get, tails)), strict=True))
        if mixed:
            self.runs.update((run, self._ids(run.decode()).tobytes()) for run, stem in zip(new, stems, strict=True) if stem in mixed)

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        split = [(text or "").encode().lower().split() for text in texts]
        seen = set().union(*split)
        self._learn(list(seen.difference(self.runs)))
        found = [b"".join(map(self.runs.__getitem__, runs)) for runs in split]
        if len(self.runs) > WORDS_KEPT:
            self.runs = {run: self.runs[run] for run in seen}
            self.tails = {b"": b""}
        if len(self.words) > WORDS_KEPT:
            self.words = {word: self.words[word] for word in {run.rstrip(TRAILING) for run in seen}.intersection(self.words)}
        return found


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Documents as pieces ``(doc_id, piece, start, length, ids_crc32[, ids])`` of at most ``capacity`` tokens.

    Each whole text is tokenised and ends with id 0; a null text is empty and has that
    id alone.  Only a document longer than ``capacity`` is cut, into full pieces and a
    rest.  ``ids`` holds the ids as bytes.
    """
    bound_batches(docs.sparkSession)
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    step = capacity * ID_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode_all(batch["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    row = (doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            frame = pd.DataFrame(rows, columns=names)
            yield frame.astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


class OpenSequences:
    """Sequences with room left, placed into by the sum-of-squares rule.

    A piece goes to the open sequence whose new gap makes the sum of the squared
    counts of sequences per gap smallest; among equals, to the fullest.  A new
    sequence starts only if no open one has room.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[int]] = {}
        self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset of a piece of ``length`` tokens."""
        before = self.counts[length:]
        # moving one sequence from gap g to g - length changes the sum by 2 * (count there - count here) + 2
        change = 2 * (self.counts[: len(before)] - before) + 2
        change[0] -= 1  # a full sequence leaves the counts
        fits = np.flatnonzero(before)
        if len(fits):
            gap = length + int(fits[change[fits].argmin()])
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, sequence = self.capacity, self.started
            self.started += 1
        if left := gap - length:
            self.counts[left] += 1
            self.open.setdefault(left, []).append(sequence)
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` of each piece in its sequence.

    Pieces are dealt evenly to tasks, which place them from the longest to the
    shortest.  The deal and the order depend on the rows alone, so a task that runs
    again gives the same sequences.  Other columns of ``pieces`` are kept.
    """
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        room = OpenSequences(capacity)
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = np.array([room.place(n) for n in batch["length"].tolist()], dtype=np.int64).reshape(-1, 2)
            yield batch.assign(sequence_id=first + placed[:, 0], offset=placed[:, 1])

    key = F.xxhash64("doc_id", "piece", "length", "ids_crc32")
    dealt = pieces.repartition(tasks, key).sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    return dealt.mapInPandas(place, schema)


def packed(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Every piece of ``docs`` with its place in the packed sequences."""
    return pack(written(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from packed pieces that carry their ``ids``: the training sequences themselves."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
