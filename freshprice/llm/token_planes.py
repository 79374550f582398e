"""Token ids of a corpus, stored as compressed byte planes with a chunk index.

A token store is a folder with two Parquet tables:

``chunks``  one row per run of whole documents, in ascending ``doc_id`` order.  The ids of the run
            are cut into blocks of ``BLOCK`` ids; a block is transposed into four planes (the first
            bytes of all its ids, then the second ones, ...) and each plane is compressed with
            zstandard.  ``planes`` holds the planes one after another, ``plane_sizes`` their lengths.
``index``   one row per chunk: its shard and number, its first and last ``doc_id``, and the number
            of ids before it and in it.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK = 65_536
CHUNK = 1_048_576
# Words and pieces that a task remembers, at about 150 bytes each.
CACHE_WORDS = 1_500_000

# Words of these characters alone are split by the pattern below just as the tokenizer splits them.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def _byte_letters() -> dict[int, int]:
    """Letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(rest)}


class _Pieces(dict):
    """Ids of each piece asked for, remembered."""

    def __init__(self, model):
        super().__init__()
        self._model = model
        self._letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self._letters)
        ids = [token.id for token in self._model.tokenize(letters)]
        value = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return value


class _Words(dict):
    """Ids of each word asked for, remembered."""

    def __init__(self, whole: Tokenizer, pieces: _Pieces):
        super().__init__()
        self._whole = whole
        self._pieces = pieces

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not _PLAIN.fullmatch(text) or "<|" in text:
            value = np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            value = b"".join(map(self._pieces.__getitem__, _PIECE.findall(text.lower())))
        self[word] = value
        return value


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    The tokenizer must lower-case, drop white space and never join words, as
    ``word_bpe_49k.json`` does; then the ids of a text are those of its words one after another.
    Nothing in here refers back to the encoder, so its words are freed as soon as a task drops it.
    """

    def __init__(self, path: str):
        whole = Tokenizer.from_file(path)
        self._pieces = _Pieces(whole.model)
        self._words = _Words(whole, self._pieces)

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if len(self._words) + len(self._pieces) > CACHE_WORDS:
            self._words.clear()
            self._pieces.clear()
        words = text.encode("utf-8", "replace").split() if text else []
        return b"".join(map(self._words.__getitem__, words))


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of all blocks of ``ids``, and the length of each plane."""
    squeeze = zstandard.ZstdCompressor(level=3)
    planes = []
    for start in range(0, len(ids), BLOCK):
        block = ids[start : start + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [squeeze.compress(block[:, i].tobytes()) for i in range(4)]
    return b"".join(planes), [len(p) for p in planes]


def unpack(planes: bytes, sizes: list[int]) -> np.ndarray:
    """The ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor()
    ends = np.cumsum([0, *sizes])
    parts = [np.frombuffer(expand.decompress(planes[a:b]), np.uint8) for a, b in zip(ends[:-1], ends[1:])]
    blocks = [np.stack(parts[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(parts), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode the whole text of every document, add ``end_id`` to each, and store the ids at ``path``.

    A null or empty text is stored as its end id alone.  Rows that repeat a ``doc_id`` are all
    stored, ordered by text; rows without one come first.  Only ``doc_id`` and ``text`` are read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        shard, chunk, held, ids = TaskContext.get().partitionId(), 0, [], []

        def row() -> pd.DataFrame:
            packed, sizes = pack(np.frombuffer(b"".join(ids), "<u4"))
            lengths = [len(x) // 4 for x in ids]
            known = [d for d in held if d is not None]
            bounds = (known[0], known[-1]) if known else (None, None)
            values = [shard, chunk, *bounds, sum(lengths), held, lengths, sizes, packed]
            return pd.DataFrame({name: pd.Series([v], dtype=object) for name, v in zip(_CHUNK_COLUMNS, values)})

        waiting = 0
        for part in parts:
            for doc_id, text in zip(part["doc_id"], part["text"]):
                held.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(encoder.encode(text) + end)
                waiting += len(ids[-1]) // 4
                if waiting >= CHUNK:
                    yield row()
                    chunk, held, ids, waiting = chunk + 1, [], [], 0
        if held:
            yield row()

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    chunks = ordered.mapInPandas(run, _CHUNK_SCHEMA)
    chunks.write.option("compression", "none").parquet(f"{path}/chunks")

    stored = documents.sparkSession.read.parquet(f"{path}/chunks")
    parts = stored.select("shard", "chunk", "first_doc_id", "last_doc_id", "n_ids")
    # Shards are few, one per task that wrote; only their totals are summed in one place.
    shards = parts.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")
    index = parts.withColumn("within", within).join(shards.select("shard", before.alias("before")), "shard")
    index = index.withColumn("start", F.col("before") + F.col("within")).drop("before", "within")
    index.write.parquet(f"{path}/index")


_CHUNK_SCHEMA = (
    "shard int, chunk int, first_doc_id bigint, last_doc_id bigint, n_ids bigint, doc_ids array<bigint>, "
    "lengths array<bigint>, plane_sizes array<int>, planes binary"
)
_CHUNK_COLUMNS = [column.split()[0] for column in _CHUNK_SCHEMA.split(", ")]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it) and ``ids`` as 32-bit integers."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for chunk in part.itertuples():
                data = unpack(chunk.planes, chunk.plane_sizes).tobytes()
                ends = np.cumsum([0, *chunk.lengths])
                texts = [data[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])]
                doc_ids = pd.array([None if pd.isna(d) else int(d) for d in chunk.doc_ids], "Int64")
                yield pd.DataFrame({"doc_id": doc_ids, "start": chunk.start + ends[:-1], "ids": texts})

    starts = spark.read.parquet(f"{path}/index").select("shard", "chunk", "start")
    chunks = spark.read.parquet(f"{path}/chunks").join(starts, ["shard", "chunk"])
    wanted = chunks.select("start", "doc_ids", "lengths", "plane_sizes", "planes")
    return wanted.mapInPandas(run, "doc_id bigint, start bigint, ids binary")
