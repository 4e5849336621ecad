"""Packing of tokenised documents into fixed windows by minimum bin slack.

Documents longer than a window are cut into whole windows and a rest.  The
driver sees only how many pieces there are of each length.  For the longest
piece left it finds, by subset sums kept as bits of an integer, the other
lengths that fill the window best, and uses that filling as often as the counts
allow.  Tasks then look up the window and offset of each piece by its length
and its place among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicforge.llm.text import binary_values, documents, slices
from topicforge.runtime import store

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, part int, place long"
)
MOST_CACHED = 300_000
# Lower-case Latin letters, after which other ASCII signs than an apostrophe are separate tokens.
PLAIN = re.compile("([a-z\xdf-\xf6\xf8-\xff]+)([!-&(-/:-@[-`{-~]*)")


class WordEncoder:
    """Ids of words, as little-endian 32-bit numbers.

    Words that several slices of text had in common stay known, up to
    ``MOST_CACHED``; as many others are kept until they come up again or are too many.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.source = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        signs = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {i: signs.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}
        self.often: dict[bytes, bytes] = {}
        self.new: dict[bytes, bytes] = {}

    def _plain(self, letters: str) -> bytes:
        """The ids of letters that the tokenizer neither changes nor splits before it merges them."""
        return array("I", [t.id for t in self.model.tokenize(letters if letters.isascii() else letters.translate(self.signs))]).tobytes()

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        ids, ends, others = {}, {}, []
        for word in words:
            plain = PLAIN.fullmatch(word.decode())
            if plain is None:
                others.append(word)
                continue
            letters, end = plain[1].encode(), plain[2]
            if end and end not in ends:
                ends[end] = array("I", self.tokenizer.encode(end, add_special_tokens=False).ids).tobytes()
            known = self.often.get(letters) or self.new.get(letters) or ids.get(letters)
            if known is None:
                known = ids[letters] = self._plain(plain[1])
            ids[word] = known + ends[end] if end else known
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        ids.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, encoded, strict=True))
        return ids

    def encode(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of all these words."""
        ids = {w: self.often[w] for w in words & self.often.keys()}
        again = {w: self.new.pop(w) for w in words & self.new.keys()}
        ids.update(again)
        new = self._encode([w for w in words if w not in ids])
        ids.update(new)
        if len(self.often) + len(again) <= MOST_CACHED:
            self.often.update(again)
        if len(self.new) + len(new) > MOST_CACHED:
            self.new.clear()
        self.new.update(islice(new.items(), MOST_CACHED))
        return ids

    def forget(self) -> None:
        """Give up the memory of all known words."""
        self.often.clear()
        self.new.clear()


_encoders: list[WordEncoder] = []  # the last one, kept between the tasks of a Python worker


def _encoder(tokenizer_json: str) -> WordEncoder:
    if not _encoders or _encoders[0].source != tokenizer_json:
        _encoders[:] = [WordEncoder(tokenizer_json)]
    return _encoders[0]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, window: int, with_ids: bool = False) -> DataFrame:
    """Tokenise every document and cut it into pieces of at most ``window`` tokens.

    The tokenizer drops white space and never joins what it separates, so each
    distinct word is encoded once and documents are put together from that.
    ``part`` and ``place`` number the pieces of each length within a task.
    ``ids`` is null unless asked for.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json.value)
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            texts, doc_ids = binary_values(batch, "text"), batch.column("doc_id").to_pylist()
            for a, b in slices(batch, 2 << 20):
                split = [bytes(t).lower().split() for t in texts[a:b]]
                ids_of_word = encoder.encode(set().union(*split))
                rows = []
                for doc_id, words in zip(doc_ids[a:b], split, strict=True):
                    data = b"".join(map(ids_of_word.__getitem__, words)) + end
                    for at in range(0, len(data), 4 * window):
                        piece = data[at : at + 4 * window]
                        length = len(piece) // 4
                        ids = np.frombuffer(piece, "<i4") if with_ids else None
                        rows.append((doc_id, at // 4, length, zlib.crc32(piece), len(data) // 4, ids, part, seen[length]))
                        seen[length] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, NAMES)
        encoder.forget()  # the worker lives on, and later jobs need its memory

    return documents(docs).mapInArrow(cut, PIECES)


NAMES = [column.split()[0] for column in PIECES.split(", ")]
TYPES = [*[pa.int64()] * 5, pa.list_(pa.int32()), pa.int32(), pa.int64()]


def best_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` tokens best, taking longer ones first.

    Bit s of ``sums`` says that the lengths so far can add up to s.
    """
    sums, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left and not sums >> room:
            some = min(some, left)
            steps.append((length, some, sums))
            sums = (sums | sums << length * some) & ((1 << room + 1) - 1)
            left, some = left - some, 2 * some
        if sums >> room:
            break
    at, filling = sums.bit_length() - 1, Counter()
    for length, some, before in reversed(steps):
        if not before >> at & 1:
            filling[length] += some
            at -= length * some
    return dict(filling)


def fill_windows(counts: dict[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """Fillings that use up all pieces: how many of each length share a window, and in how many windows."""
    left, found = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = Counter(best_filling({k: v for k, v in left.items() if v}, window - longest))
        left[longest] += 1
        filling[longest] += 1
        times = min(left[k] // v for k, v in filling.items())
        found.append((dict(filling), times))
        for k, v in filling.items():
            left[k] -= v * times
            if not left[k]:
                del left[k]
    return found


def _places(fillings: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first place, pieces per window, first sequence, first offset), sorted."""
    rows, used, sequence = [], Counter(), 0
    for filling, times in fillings:
        offset = 0
        for length, n in filling.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096, with_ids: bool = False) -> DataFrame:
    """Pack all documents, each with ``end_id`` after its tokens, into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids.
    A null or empty text is a piece with the end token alone.  Every row of
    ``docs`` is packed, repeated ones too; other columns are not read.
    """
    pieces = store(token_pieces(docs, tokenizer_path, end_id, window, with_ids), "token-pieces")
    by_task = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(fill_windows(counts, window))
    # One sortable number for (length, place).
    starts = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, at = batch.column("length").to_numpy(), batch.column("at").to_numpy()
            row = places[np.searchsorted(starts, (length << 48) + at, side="right") - 1]
            window_no, inside = np.divmod(at - row[:, 1], np.maximum(row[:, 2], 1))
            columns = [*batch.columns[:-1], pa.array(row[:, 3] + window_no), pa.array(row[:, 4] + inside * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    schema = ", ".join(f"{c} {'array<int>' if c == 'ids' else 'long'}" for c in [*kept, "sequence_id", "offset"])
    return pieces.join(before, ["part", "length"]).select(*kept, (F.col("before") + F.col("place")).alias("at")).mapInArrow(place, schema)
