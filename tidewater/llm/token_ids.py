"""Texts to token ids, and documents to pieces of limited length.

The vocabulary is a rank file of a public byte-level BPE tokenizer (one line per token:
base64 of its bytes, and its id), with the tokenizer's own JSON file beside it. The driver reads
both once and Spark hands them to the executors, so their size is fixed whatever the input.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

#: How the vocabulary's own tokenizer splits a text into words before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Texts that one output batch holds.
BATCH_ROWS = 500

PIECES = "doc_id long, piece int, start long, length long, ids binary"

_ENCODERS: dict[int, tiktoken.Encoding] = {}


def vocabulary_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once for each Python process."""
    key = hash(ranks)
    if key not in _ENCODERS:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _ENCODERS[key] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)
    return _ENCODERS[key]


#: The tokenizer of a JSON file, which takes texts of any kind but needs more time.
patient_encoder = functools.lru_cache(1)(tokenizers.Tokenizer.from_str)


def token_ids(encoding: tiktoken.Encoding, patient: str, text: str, end: int) -> np.ndarray:
    """Ids of a whole text and the end mark; names of special tokens stand for those tokens."""
    try:
        ids = encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern runs out of stack on very long white space
        ids = np.array(patient_encoder(patient).encode(text, add_special_tokens=False).ids, np.uint32)
    return np.append(ids, np.uint32(end)).astype("<u4")


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """``(start, end)`` of a document's pieces: only the first may be shorter than ``most``."""
    first = length % most or most
    return [(0, first), *((a, a + most) for a in range(first, length, most))]


def document_pieces(docs: DataFrame, most: int, vocabulary: str | None = None, end: int = 0) -> DataFrame:
    """Pieces of at most ``most`` tokens: ``doc_id, piece, start, length, ids``.

    ``ids`` are little-endian unsigned 32-bit numbers. Each document ends with token
    ``end``; a null or empty text is that token alone. Repeated rows give repeated pieces,
    and other columns of ``docs`` are not read.
    """
    path = vocabulary or vocabulary_path()
    with open(path, "rb") as file, open(os.path.splitext(path)[0] + ".json") as patient:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), patient.read()))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, patient = shared.value
        encoding = encoder(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = token_ids(encoding, patient, (text or b"").decode("utf-8", "replace"), end)
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(cut(len(ids), most))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").mapInArrow(encode, PIECES)
