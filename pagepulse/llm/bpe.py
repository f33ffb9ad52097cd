"""Byte-level BPE encoding and decoding with a public rank file.

The rank file is turned into a sentencepiece BPE model: every byte is
written as one printable character, every vocabulary entry becomes a piece
scored by its negative rank, and text is not normalised. Merging the
best-scored pair first is then merging the lowest rank first, so the ids
are those of the rank file. Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from pagepulse.llm.corpus import read_corpus, text_slices

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# The split pattern published with the rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Byte b is written as the character FIRST_CHAR + b: letters that no normaliser or splitter treats specially.
FIRST_CHAR = 0x4E00
_AS_CHARS = {b: FIRST_CHAR + b for b in range(256)}

# Encoded pre-tokens that a task remembers; beyond it, the memory is emptied and filled anew.
REMEMBERED = 300_000


def rank_path(ranks: str | None = None) -> str:
    """Path of the rank file; by default the multilingual one in the folder ``TOKENIZER_DIR`` names."""
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entries (bytes) and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _chars(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_AS_CHARS)


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model whose ids are the ranks."""
    by_rank = {rank: piece for piece, rank in ranks.items()}
    size = max(by_rank) + 1
    model = model_pb2.ModelProto()
    for rank in range(size):
        entry = model.pieces.add()
        if rank in by_rank:
            entry.piece, entry.score = _chars(by_rank[rank]), -float(rank)
        else:  # a rank the file leaves out keeps its id and never matches
            entry.piece, entry.type = f"<free{rank}>", model_pb2.ModelProto.SentencePiece.UNUSED
    unknown = model.pieces.add()
    unknown.piece, unknown.type = "<unk>", model_pb2.ModelProto.SentencePiece.UNKNOWN
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = size
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts pre-token by pre-token; ``encode`` returns the ids as a little-endian int32 array."""

    def __init__(self, path: str):
        self._ranks = read_ranks(path)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(self._ranks))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}

    def _learn(self, tokens: set[str]) -> None:
        if len(self._known) + len(tokens) > REMEMBERED:
            self._known.clear()
        merged = []
        for token in tokens:
            # A pre-token that is a vocabulary entry has that id, even where merging would not reach it.
            rank = self._ranks.get(token.encode())
            if rank is None:
                merged.append(token)
            else:
                self._known[token] = np.int32(rank).tobytes()
        coded = self._model.encode([_chars(token.encode()) for token in merged], num_threads=1)
        for token, ids in zip(merged, coded):
            self._known[token] = np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        tokens = self._split(text)
        distinct = set(tokens)
        if not distinct <= self._known.keys():
            new = distinct.difference(self._known)
            if len(self._known) + len(new) > REMEMBERED:
                new = distinct
            self._learn(new)
        return np.frombuffer(b"".join(map(self._known.__getitem__, tokens)), np.int32)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each rank file and Python worker."""
    return Encoder(path)


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return pieces


def encode_texts(df: DataFrame, ranks: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, the token ids of the whole text.

    No special tokens are added, and their strings in a text are ordinary
    text. NULL and empty texts have no ids. Other columns stay; one already
    named ``ids`` is replaced. The file ``ranks`` must exist on every worker.
    """
    path = rank_path(ranks)
    others = [field for field in df.schema.fields if field.name not in (text, ids)]
    schema = T.StructType([*others, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in text_slices(batches, text):
            coded = [encode(x) for x in batch.column(text).to_pylist()]
            offsets = np.cumsum([0, *map(len, coded)], dtype=np.int32)
            values = np.concatenate(coded) if coded else np.empty(0, np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), column], schema.names)

    return df.select(*(f.name for f in others), text).mapInArrow(run, schema)


def decode_ids(df: DataFrame, ranks: str | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for (NULL: no bytes); other columns stay."""
    path = rank_path(ranks)
    others = [field for field in df.schema.fields if field.name != decoded]
    schema = T.StructType([*others, T.StructField(decoded, T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = _pieces(path).__getitem__
        for batch in batches:
            texts = [b"".join(map(piece, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(texts, pa.binary())], schema.names
            )

    return df.select(*(f.name for f in others)).mapInArrow(run, schema)


def token_digests(df: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids (decimal, joined by commas) and of the decoded bytes."""
    coded = decode_ids(encode_texts(df.select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document's whole text with the multilingual vocabulary; one row of digests for each."""
    return token_digests(read_corpus(spark, folder, "documents"))
