"""Packing documents into fixed training windows by best-fit decreasing.

Every document becomes its token ids plus one end id. Documents longer than a
window are first cut into full windows. What remains is placed largest first,
each piece into the open window with the least room that still holds it; a
segment tree indexed by remaining room finds that window. Windows that are
still visibly short are then topped up by cutting pieces of the emptiest ones.

Each Spark task packs its own rows in buffers of a bounded number of tokens,
so nothing is shuffled and a lost task is simply packed again.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
#: Tokens that a task holds before it packs them (4 bytes each).
BUFFER_TOKENS = 12_000_000
#: Share of a window that may stay empty before it is topped up.
SLACK = 0.01
#: Whitespace-separated chunks whose ids a task remembers.
KNOWN_CHUNKS = 600_000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class ByteLetters(dict):
    """Translation table from letters to the byte symbols of their lower case."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel
        self.symbols = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.symbols.pre_tokenize_str(chr(code).lower())[0][0]
        return self[code]


class ChunkIds(dict):
    """Token ids (little-endian uint32 bytes) of text chunks without spaces or line feeds.

    The tokenizer never joins characters across white space, nor letters with
    a full stop or comma after them, so a text's ids are those of its chunks
    in order, and frequent chunks are encoded once. A chunk of letters only
    goes straight to the merge model; everything else takes the tokenizer's
    whole path.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__({"": b""})
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.letters = self.tokenizer.model, ByteLetters()

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(",.")
        if word and word != chunk and word[-1].isalnum():
            ids = self[word] + self[chunk[len(word):]]
        elif chunk.isalpha() and unicodedata.is_normalized("NFC", chunk):
            ids = np.array([t.id for t in self.model.tokenize(chunk.translate(self.letters))], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
            self[""] = b""
        self[chunk] = ids
        return ids

    def of(self, text: str | None) -> np.ndarray:
        chunks = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), "<u4")


@lru_cache(maxsize=1)
def chunk_ids(tokenizer_file: str) -> ChunkIds:
    """The ids known to this process; a reused Python worker keeps them for its next task."""
    return ChunkIds(tokenizer_file)


class RoomTree:
    """Segment tree over remaining room 0..size: finds the tightest open window."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``needed``."""
        node = needed + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """Windows as lists of item numbers; every length is between 1 and ``window``."""
    tree, windows = RoomTree(window), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take_tightest(lengths[item])
        if found is None:
            found = (window, len(windows))
            windows.append([])
        room, at = found
        windows[at].append(item)
        tree.put(room - lengths[item], at)
    return windows


def top_up(windows: list[list[tuple]], window: int, slack: int) -> list[list[tuple]]:
    """Fill windows that lack more than ``slack`` tokens from the emptiest ones.

    Pieces are (document, start, length). At most one window stays short.
    """
    size = lambda w: sum(p[2] for p in w)
    short = sorted((w for w in windows if window - size(w) > slack), key=size)
    done = [w for w in windows if window - size(w) <= slack]
    first, last = 0, len(short) - 1
    while first < last:
        room = window - size(short[last])
        while room and first < last:
            if not short[first]:
                first += 1
                continue
            doc, start, length = short[first].pop()
            moved = min(room, length)
            short[last].append((doc, start + length - moved, moved))
            if length > moved:
                short[first].append((doc, start, length - moved))
            room -= moved
        if room == 0:
            done.append(short[last])
            last -= 1
    return done + [w for w in short[first:last + 1] if w]


def _powers_of_two(pieces: list[tuple]) -> list[list[tuple]]:
    """Cut the pieces of one short window into sequences whose lengths are powers of two."""
    out, left = [], sum(p[2] for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            doc, start, length = pieces.pop()
            taken = min(room, length)
            sequence.append((doc, start, taken))
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
            room -= taken
        out.append(sequence)
    return out


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, window: int) -> Iterator[pa.RecordBatch]:
    encode = chunk_ids(tokenizer_file)
    end = np.array([END_ID], "<u4")
    next_id = TaskContext.get().partitionId() << 36
    docs: list[tuple] = []  # (doc_id, ids)
    held = 0
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def emit(sequences: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        nonlocal next_id
        rows: list[tuple] = []
        for sequence in sequences:
            offset = 0
            for doc, start, length in sequence:
                doc_id, ids = docs[doc]
                rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), next_id, offset))
                offset += length
            next_id += 1
            if len(rows) >= 4000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal docs, held
        full, rest = [], []
        for i, (_, ids) in enumerate(docs):
            cut = len(ids) // window * window
            full += [[(i, s, window)] for s in range(0, cut, window)]
            if cut < len(ids):
                rest.append((i, cut, len(ids) - cut))
        packed = [[rest[i] for i in w] for w in best_fit_decreasing([p[2] for p in rest], window)]
        packed = top_up(packed, window, int(window * SLACK))
        if packed and sum(p[2] for p in packed[-1]) < window * (1 - SLACK):
            packed[-1:] = _powers_of_two(packed[-1])
        yield from emit(full)
        yield from emit(packed)
        docs, held = [], 0

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.concatenate([encode.of(text.as_py()), end])
            docs.append((doc_id, ids))
            held += len(ids)
            if held >= BUFFER_TOKENS:
                yield from flush()
    yield from flush()


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pieces of documents placed in training sequences.

    One row per piece: ``doc_id``; ``start``, the ids of its document before
    it; ``length``; ``ids``, its token ids as little-endian unsigned 32-bit
    integers; ``doc_tokens``, all ids of the document with its end id;
    ``sequence_id``; and ``offset`` in that sequence. A sequence is padded to
    ``window`` unless its length is a power of two.

    A null or empty text is one end id. Repeated rows are packed as separate
    documents, a null id is kept, other columns are ignored, and an empty
    table gives no rows. Sequence ids follow the partitions of the input.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(lambda batches: _pack(batches, tokenizer_file, window), PIECES)


def packed_corpus(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the whole document table and describe each piece by the checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return describe_pieces(pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their CRC-32."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
