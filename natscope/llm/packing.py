"""Pack tokenised documents into training sequences of a fixed length.

Sum-of-squares online packing. A task keeps an array with the number of open
windows at each fill level and puts every incoming piece where the sum of the
squared counts becomes least. That keeps windows of all levels in stock, so a
piece that completes one is nearly always at hand, without sorting or looking
ahead.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

PIECES = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


class ByteBpe:
    """Token ids of texts, as bytes of little-endian unsigned 32-bit numbers.

    Reads a byte-level BPE file of the ``tokenizers`` library and gives the ids
    that library gives when it adds no special tokens of its own; where a text holds
    the name of one, that is its id. ``tiktoken`` does the merging, several times faster.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        vocabulary, special = parts["model"]["vocab"], {t["content"]: t["id"] for t in parts["added_tokens"]}
        # The file writes each byte as a visible character: itself if it is one, else one from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in visible}
        shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(visible))}
        ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if all(c in shown for c in token)}
        # Words as the vocabulary was made for: contractions, letters, digits, other signs, white space.
        words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        ranks = {token: i for token, i in ranks.items() if i not in special.values()}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=words, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str | None) -> bytes:
        return np.array(self._encoding.encode(text or "", allowed_special="all"), "<u4").tobytes()


class LevelPacker:
    """Windows of ``size`` tokens filled online; a piece is ``(doc, start, length)``."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)  # open windows by fill level
        self.open: list[list[list]] = [[] for _ in range(size + 1)]

    def place(self, piece: tuple) -> list | None:
        """Put a piece shorter than a window somewhere; return the window if that completes it."""
        length = piece[2]
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (n[h + length] - n[h]) + 2. Level 0 is a new window, and full windows leave the stock.
        rise = 2 * self.counts[length:] + 1
        rise[-1] = 0
        rise[1:] -= 2 * self.counts[1 : self.size + 1 - length] - 1
        rise[1:][self.counts[1 : self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        level = len(rise) - 1 - int(rise[::-1].argmin())  # of equal choices the fullest window
        window = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        window.append(piece)
        if level + length == self.size:
            return window
        self.counts[level + length] += 1
        self.open[level + length].append(window)
        return None

    def close(self) -> Iterator[list]:
        """Empty the stock: pour all open windows together and cut the last one at powers of two."""
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        left = sum(p[2] for p in pieces)
        pieces.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc, start, length = pieces.pop()
                window.append((doc, start, min(length, room)))
                if length > room:
                    pieces.append((doc, start + room, length - room))
                room -= window[-1][2]
            yield window


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
         text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``size`` tokens.

    ``tokenizer`` is a byte-level BPE file, by default ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. Every document ends with id 0; a null or empty text is
    that id alone. Whole windows are cut from long documents as they come; what
    remains is packed online. Each task closes its own windows, and cuts its
    last one at powers of two, so no sequence needs padding.

    ``start`` and ``length`` count the document's ids, ``offset`` those of the
    sequence; ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    numbers (null with ``with_ids=False``). Null and repeated document ids are
    kept as they are; other columns of the input are ignored. Memory: the open
    windows of a task, a few thousand at most, and one Arrow batch of texts.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = PIECES.format(id=docs.schema[id_col].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = ByteBpe(path), LevelPacker(size)
        end, number = np.array([END_OF_DOCUMENT], "<u4").tobytes(), TaskContext.get().partitionId() << 36
        waiting: dict[int, list] = {}  # documents of open windows: id, first id kept, ids, tokens
        serial = 0

        def rows(windows: list[list]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    doc_id, first, ids, total = waiting[doc]
                    piece = ids[4 * (start - first) : 4 * (start - first + length)]
                    out.append((doc_id, start, length, zlib.crc32(piece), total, number, offset, piece if with_ids else None))
                    offset += length
                number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [id_type, *[pa.int64()] * 6, pa.binary()])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            full = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                total = len(ids) // 4
                whole = total // size * size
                waiting[serial] = [doc_id, 0, ids, total]
                full += [[(serial, s, size)] for s in range(0, whole, size)]
                if total > whole:
                    done = packer.place((serial, whole, total - whole))
                    if done:
                        full.append(done)
                serial += 1
            if full:
                yield rows(full)
            kept = {p[0] for level in packer.open for window in level for p in window}
            for doc in waiting.keys() - kept:
                del waiting[doc]
            for doc in waiting.values():  # of long documents only the rest is still needed
                first = doc[3] // size * size
                if doc[1] < first:
                    doc[1:3] = first, doc[2][4 * first :]
        last = list(packer.close())
        if last:
            yield rows(last)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
