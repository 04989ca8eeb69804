"""Encode texts into the pieces of a SentencePiece merge model and decode them, with a streaming Viterbi search.

A merge model joins neighbouring pieces, the best-ranked pair first. Its result is
also the only path through a text on which no two neighbours would have merged.
So a search over the characters finds the model's own ids: it keeps the last piece
before each boundary, and takes a step only if the new piece can stand after that one.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the model's pieces
SIGN = "\ud800"  # stands for that character where a text itself has it; no text holds this one
KNOWN = 500_000  # entries, about, of each table that a Python worker keeps between texts
SHORT = 40  # characters of a word that is searched together with others
OPEN, FREE = -2, -1  # of a boundary: not reached yet; reached by a character without a piece, or the start


class _Pairs(dict):
    """Whether two pieces can stand side by side, by ``first << 16 | second``; worked out at first use."""

    def __init__(self, apart):
        self._apart = apart

    def __missing__(self, pair: int) -> bool:
        self[pair] = fits = self._apart(pair >> 16, pair & 0xFFFF)
        return fits


class PieceCodec:
    """Ids as the ``sentencepiece`` library gives them for a merge (BPE) model with byte pieces.

    Characters without a piece become byte pieces, so decoding restores every text.
    One character differs from the library: it reads U+2581 in a text as a space, while
    here its bytes are encoded, since the text could not be restored otherwise.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(count)]
        self._bytes = {int(names[i][3:5], 16): i for i in range(count) if model.is_byte(i)}
        pieces = {names[i]: i for i in range(count) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self._runs = {len(p): i for p, i in pieces.items() if not p.strip(SPACE)}  # of spaces
        scores = [model.get_score(i) for p, i in pieces.items() if len(p) > 1 and len(p) not in self._runs]
        if (len(self._bytes) < 256 or count > 1 << 16 or any(SPACE in p[1:] for p in pieces if p.strip(SPACE))
                or 1 not in self._runs or any(s != int(s) for s in scores)):
            raise ValueError("only merge models with byte pieces, and with spaces in front of words, are supported")
        self._texts = [b""] * count
        for piece, i in pieces.items():
            self._texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self._bytes.items():
            self._texts[i] = bytes([byte])
        self._size = [len(n) for n in names]
        self._sizes = np.array(self._size)
        self._learn_merges({p: i for p, i in pieces.items() if p == SPACE or p.strip(SPACE)}, model)
        self._words = re.compile(f"{SPACE}+[^{SPACE}]*")
        self._pairs = _Pairs(self._apart)
        self._known: dict[str, bytes] = {}

    def _learn_merges(self, pieces: dict[str, int], model) -> None:
        """The two halves of which the model makes each piece, and the beginnings of all pieces that it makes."""
        self._merges: dict[tuple[int, int], int] = {}
        self._rank = [-1] * len(self._size)
        self._halves = [(-1, -1)] * len(self._size)
        made = {p: i for p, i in pieces.items() if len(p) == 1}
        longer = sorted((p for p in pieces if len(p) > 1), key=lambda p: -model.get_score(pieces[p]))
        for rank, piece in enumerate(longer):
            for cut in range(1, len(piece)):
                pair = made.get(piece[:cut]), made.get(piece[cut:])
                if None not in pair and self._apart(*pair):
                    made[piece] = pieces[piece]
                    self._merges[pair] = self._rank[made[piece]] = rank
                    self._halves[made[piece]] = pair
                    break
        self.longest = max(map(len, made))
        self._starts = {p[:n]: OPEN for p in made for n in range(1, len(p))} | made
        self._build_trie()

    def _build_trie(self) -> None:
        """A table of steps between beginnings of pieces, for the 255 characters that most of them use."""
        nodes = {"": 0} | {p: i for i, p in enumerate(sorted(self._starts, key=len), 1)}
        common = [c for c, _ in Counter(p[-1] for p in self._starts if self._starts.get(p[-1], OPEN) >= 0).most_common(255)]
        self._class = np.zeros(0x110000, np.uint8)
        self._class[[ord(c) for c in common]] = np.arange(1, len(common) + 1)
        self._next = np.zeros((len(nodes), 256), np.int32)
        self._piece = np.array([OPEN, *map(self._starts.__getitem__, list(nodes)[1:])])
        for p, node in nodes.items():
            if p:
                self._next[nodes[p[:-1]], self._class[ord(p[-1])]] = node
        self._next[:, 0] = 0

    def _apart(self, a: int, b: int) -> bool:
        """Whether two pieces side by side stay as they are: no merge known so far joins them or their parts.

        Goes back in time, undoing the later merge of the two. Of equal merges, the left one comes first.
        """
        until = math.inf
        while self._merges.get((a, b), math.inf) >= until:
            left, right = self._rank[a], self._rank[b]
            if left < 0 and right < 0:
                return True
            if left > right:
                a, until = self._halves[a][1], left
            else:
                b, until = self._halves[b][0], right + 1
        return False

    def search(self, text: str) -> list[int]:
        """Ids of a text in which no spaces follow each other, keeping only what is undecided.

        Every later piece starts at one of the last ``longest`` boundaries. Once the
        paths to all of these run through one boundary, the ids up to it are certain
        and are committed, and what lies before is forgotten.
        """
        out: list[int] = []
        base, last = 0, [FREE]  # the last piece before each boundary from base on
        starts, pairs = self._starts, self._pairs
        for at in range(len(text)):
            here = at - base
            if here + self.longest >= len(last):
                if here > 4 * self.longest:
                    certain = self._meeting(last, here)
                    out += self._path(text, last, base, certain)
                    last, base = last[certain:], base + certain
                    here = at - base
                last += [OPEN] * max(4 * self.longest, len(last))  # doubled while the paths don't meet
            before = last[here]
            for end in range(at + 1, len(text) + 1):
                piece = starts.get(text[at:end])
                if piece is None:
                    break
                if piece >= 0 and last[end - base] == OPEN:
                    if before == FREE or pairs[before << 16 | piece]:
                        last[end - base] = piece
            if last[here + 1] == OPEN:
                last[here + 1] = FREE
        return out + self._path(text, last, base, len(text) - base)

    def _meeting(self, last: list[int], here: int) -> int:
        """The last boundary on the paths to all boundaries from which the text can go on."""
        alive = {i for i in range(here, len(last)) if last[i] != OPEN}
        while len(alive) > 1:
            end = max(alive)
            alive.remove(end)
            alive.add(end - (self._size[last[end]] if last[end] >= 0 else 1))
        return alive.pop()

    def _path(self, text: str, last: list[int], base: int, end: int) -> list[int]:
        """Ids from ``base`` to the boundary ``end`` places after it."""
        ids: list[int] = []
        while end:
            piece = last[end]
            if piece >= 0:
                ids.append(piece)
                end -= self._size[piece]
            else:
                end -= 1
                data = text[base + end].replace(SIGN, SPACE).encode("utf-8", "replace")
                ids += [self._bytes[b] for b in reversed(data)]
        return ids[::-1]

    def _search_together(self, words: list[str]) -> list[bytes]:
        """The same search for many short words, each after a space: all of them advance by one boundary at a time."""
        text = np.frombuffer(f"{SPACE}{f'\0{SPACE}'.join(words)}\0".encode("utf-32-le", "surrogatepass"), "<u4")
        kind = self._class[text]
        length = np.array([len(w) + 1 for w in words])
        start = np.cumsum(length + 1) - length - 1
        at, node, steps = np.arange(len(text)), self._next[0, kind], []
        for size in range(1, self.longest + 1):
            at, node = at[node > 0], node[node > 0]
            whole = self._piece[node] >= 0
            steps.append((at[whole], self._piece[node[whole]], np.full(whole.sum(), size)))
            if size < self.longest:
                node = self._next[node, kind[at + size]]
        at, piece, size = map(np.concatenate, zip(*steps))
        turn = (at - np.repeat(start, length + 1)[at]) * 64 + size
        order = np.argsort(turn, kind="stable")
        at, piece, end, turn = at[order], piece[order], (at + size)[order], turn[order]
        last = np.full(len(text), OPEN)
        last[start] = FREE
        cuts = np.flatnonzero(np.diff(turn, prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            new = np.flatnonzero(last[end[low:high]] == OPEN) + low
            before = last[at[new]]
            pairs = (before << 16 | piece[new]).tolist()
            fits = before == FREE if turn[low] < 64 else np.fromiter(map(self._pairs.__getitem__, pairs), bool, len(pairs))
            last[end[new[fits]]] = piece[new[fits]]
        used, end, first = np.zeros(len(text) + 1, np.int64), start + length, start
        while len(end):
            used[end + 1] = 1
            end = end - self._sizes[last[end]]
            end, first = end[end > first], first[end > first]
        ids, place = last[used[1:] > 0].astype("<u4").tobytes(), 4 * np.cumsum(used)
        return [ids[low:high] for low, high in zip(place[start].tolist(), place[start + length + 1].tolist())]

    def _learn(self, words: Iterable[str]) -> None:
        """Add words, each given without the one space before it, to the table of known ones."""
        short = [w for w in words if len(w) < SHORT]
        kinds = self._class[np.frombuffer("\0".join([*short, ""]).encode("utf-32-le", "surrogatepass"), "<u4")]
        edges = np.cumsum([0, *(len(w) + 1 for w in short)])
        plain = np.add.reduceat(kinds == 0, edges[:-1]) == 1 if short else []
        together = [w for w, p in zip(short, plain) if p and w[:1] != SPACE]
        if together:
            self._known |= zip(together, self._search_together(together))
        self._known |= {w: self._after_spaces(w) for w in words if w not in self._known}

    def _after_spaces(self, word: str) -> bytes:
        """Ids of a word with more spaces before it. Spaces merge last, from the left: all but one that the word takes."""
        letters = word.lstrip(SPACE)
        spaces, ids, runs = len(word) - len(letters), self.search(SPACE + letters), []
        if spaces and ids[0] == self._runs[1]:
            spaces, ids = spaces + 1, ids[1:]
        for size in sorted(self._runs, reverse=True) if spaces else ():
            count, spaces = divmod(spaces, size)
            runs += [self._runs[size]] * count
        return array("I", runs + ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for a null or empty text.

        No piece goes on from a character to a space, so all paths meet before each
        space. From there a word is searched once, and its ids are kept for its next use.
        """
        for table in (self._known, self._pairs):
            if len(table) > KNOWN:
                table.clear()
        known, parts = self._known, [self._split(text) for text in texts]
        new = set().union(*parts) - known.keys()
        self._learn(new)
        out = [b"".join(map(known.__getitem__, words)) for words in parts]
        for word in new:
            if len(word) > 100:  # hardly comes again
                del known[word]
        return out

    def _split(self, text: str | None) -> list[str]:
        """Parts that can be encoded one by one, each without the space that it begins with."""
        if not text:
            return []
        text = text.replace(SPACE, SIGN)
        if text[0] == " " or "  " in text:
            return [w[1:] for w in self._words.findall(SPACE + text.replace(" ", SPACE))]
        return text.split(" ")

    def decode(self, ids: bytes) -> str:
        """The text that was encoded."""
        data = b"".join(map(self._texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data[1:].decode("utf-8", "replace")  # every text was given a space in front


_codecs: dict[str, PieceCodec] = {}


def _codec(path: str) -> PieceCodec:
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: str | Column, model: str | None = None) -> Column:
    """Ids of each whole text as binary, four bytes each; a null text is encoded as an empty one."""
    path = model or default_model()

    def run(texts: pd.Series) -> pd.Series:
        codec = _codec(path)  # some texts at a time, for all their words are held in memory
        return pd.Series([ids for at in range(0, len(texts), 500) for ids in codec.encode(texts[at : at + 500])], dtype=object)

    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "binary")(text)


def decode(ids: str | Column, model: str | None = None) -> Column:
    """The texts that :func:`encode` was given; null for null."""
    path = model or default_model()

    def run(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else _codec(path).decode(x) for x in ids], dtype=object)

    run.__annotations__ = {"ids": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "string")(ids)
