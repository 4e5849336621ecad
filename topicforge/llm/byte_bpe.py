"""Byte-level BPE encoding and decoding with a given table of ranked merges.

A split pattern cuts each text into pieces.  Every distinct piece is encoded
once per Python worker, by folding the ranked merges over its bytes; documents
are put together from their pieces' ids.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from topicforge.llm.text import binary_values, documents, slices

# The split pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_CACHED = 600_000
_ids_of_piece: dict[str, bytes] = {}  # kept between the tasks of a Python worker
_cached_for: list[int] = []


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token of a ``.tiktoken`` file: lines of base64 bytes and a number."""
    lines = Path(path).read_bytes().split(b"\n")
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Fold the ranked merges over the bytes of a piece: the lowest rank first, the leftmost of equals.

    A heap holds the merges that are possible, so long pieces take little more
    than linear time.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts at each byte
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has been merged meanwhile
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heappush(heap, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[before[i] : stop])) is not None:
            heappush(heap, (rank, before[i], stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


def _known_pieces(ranks_path: str) -> dict[str, bytes]:
    """The worker's cache of pieces' ids."""
    if _cached_for != [ranks_path]:
        _ids_of_piece.clear()
        _cached_for[:] = [ranks_path]
    return _ids_of_piece


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The token ids of every document: doc_id and ids.

    A null or empty text has no ids.  Every row of ``docs`` gives a row; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, find, known = shared.value, regex.compile(PATTERN).findall, _known_pieces(ranks_path)
        for batch in batches:
            texts = binary_values(batch, "text")
            for a, b in slices(batch):
                ids = []
                if len(known) > MOST_CACHED:
                    known.clear()
                for text in texts[a:b]:
                    pieces = find(str(text, "utf-8"))
                    for piece in set(pieces).difference(known):
                        known[piece] = np.array(merge(piece.encode(), ranks), dtype=np.int32).tobytes()
                    ids.append(b"".join(map(known.__getitem__, pieces)))
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                column = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), column], ["doc_id", "ids"])

    return documents(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add the bytes that each row's ids stand for, as column decoded; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        for batch in batches:
            column = batch.column("ids")
            decoded = [b"".join(map(token, column[i].values.to_numpy().tolist())) if column[i].is_valid else b"" for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
