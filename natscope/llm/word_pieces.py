"""Encode texts with a merge vocabulary (BPE) that marks word ends, by a search through a trie of words.

A merge tokenizer has a useful property: the last token of a text's beginning
depends on that beginning alone, and two tokens may stand side by side exactly if
they don't merge when encoded together. So the distinct words form a trie, and a
depth-first walk carries along the last token of every beginning on its path. What
words share at their start is encoded once.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections.abc import Iterable, Sequence
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from natscope.llm.hashing import RangeHash

KNOWN = 500_000  # entries, about, of each table that a Python worker keeps between texts
STRETCH = 2_000_000  # bytes of text whose new words form one trie; more only where no white space comes
# Below U+0250, characters are of the same kind in every version of Unicode, and none combines with another.
_UNCOMMON = re.compile("[^\0-\u024f]")
_NEXT_SPACE = re.compile(rb"[ \t-\r]")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class WordCodec:
    """Ids as the ``tokenizers`` library gives them for a file of its format.

    For merge vocabularies over bytes whose pattern drops white space and which have
    no decoder. That library cleans texts and splits them into words; the search for
    tokens is done here.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self._library = Tokenizer.from_file(path)
        parts = json.loads(self._library.to_str())
        model, added = parts["model"], parts["added_tokens"]
        self._end = model["end_of_word_suffix"] or ""
        self._ids: dict[str, int] = model["vocab"]
        names = {i: t for t, i in self._ids.items()} | {t["id"]: t["content"] for t in added}
        self._names = [names.get(i, "") for i in range(max(names) + 1)]
        self._special = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        self._specials = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")

        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._merges = {(self._ids[a], self._ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self._rank = [-1] * len(self._names)  # of the merge that makes a token
        self._halves = [(-1, -1)] * len(self._names)
        for (a, b), (left, right) in zip(self._merges, merges):
            made, rank = self._ids[left + right], self._merges[a, b]
            if self._rank[made] >= 0 or max(self._rank[a], self._rank[b]) >= rank:
                raise ValueError("a token is merged in two ways, or before its parts")
            self._rank[made], self._halves[made] = rank, (a, b)
        plain = all(not t["normalized"] and not t["lstrip"] and not t["rstrip"] and not t["single_word"]
                    and " " not in t["content"] for t in added)
        cleaning = [(n["type"], n.get("pattern"), n.get("content")) for n in (parts["normalizer"] or {}).get("normalizers", ())]
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", ())
        if (not plain or parts["decoder"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]
                or cleaning != [("NFC", None, None), ("Replace", {"Regex": r"\s+"}, " "), ("Lowercase", None, None)]
                or any(c + e not in self._ids for c in pre_tokenizers.ByteLevel.alphabet() for e in ("", self._end))):
            raise ValueError("this kind of tokenizer is not supported")
        self._pattern = regex.compile(steps[0]["pattern"]["Regex"] + r"|\n")
        by_byte = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: by_byte.pre_tokenize_str(chr(c))[0][0] for c in range(0x310) if c not in (0x0A, 0x20)}

        # Tokens by their text, inside a word and at its end; only those that their own text is encoded as.
        whole = [self._rank[i] < 0 for i in range(len(self._names))]
        for (a, b), rank in self._merges.items():
            whole[self._ids[self._names[a] + self._names[b]]] = whole[a] and whole[b] and self._apart(a, b, rank)
        self._inner = {t: i for t, i in self._ids.items() if whole[i] and not (self._end and t.endswith(self._end))}
        self._final = {t.removesuffix(self._end): i for t, i in self._ids.items() if whole[i] and t.endswith(self._end)}
        self._longest = max(map(len, (*self._inner, *self._final)))
        self._size = [len(t.removesuffix(self._end)) for t in self._names]
        self._pairs: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}  # ids of what stands between white space
        self._words: dict[str, bytes] = {}

    def _split(self, parts: list[str]) -> list[list[str]]:
        """The words in each part of a text, given with one character a byte; no part holds a space or line end."""
        common = [not _UNCOMMON.search(part) for part in parts]
        found = self._pattern.findall("\n".join(compress(parts, common)).lower())
        found = " ".join(found).translate(self._letters).split(" ") if found else []
        ends = [*(i for i, word in enumerate(found) if word == "\n"), len(found)]
        split = (found[low:high] for low, high in zip([0, *(i + 1 for i in ends)], ends))
        return [next(split) if c else self._split_by_library(part) for part, c in zip(parts, common)]

    def _split_by_library(self, text: str) -> list[str]:
        return [w for w, _ in self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))]

    def _apart(self, a: int, b: int, until: float = math.inf) -> bool:
        """Whether tokens side by side have no merge across their border before merge number ``until``.

        Takes back the latest merge on either side, again and again. Of equal merges, the left one goes first.
        """
        while self._merges.get((a, b), math.inf) >= until:
            left, right = self._rank[a], self._rank[b]
            if left < 0 and right < 0:
                return True
            if left > right:
                a, until = self._halves[a][1], left
            else:
                b, until = self._halves[b][0], right + 1
        return False

    def _last(self, text: str, end: int, last: Sequence[int], tokens: dict[str, int]) -> int:
        """The last token of ``text[:end]``, given that of every shorter beginning."""
        for start in range(end - 1, max(-1, end - 1 - self._longest), -1):
            token = tokens.get(text[start:end])
            if token is not None:
                if not start:
                    return token
                pair = last[start - 1], token
                fits = self._pairs.get(pair)
                if fits is None:
                    fits = self._pairs[pair] = self._apart(*pair)
                if fits:
                    return token
        raise AssertionError("every beginning has one last token")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, given with one character a byte.

        Sorted words are a trie in depth-first order: each one leaves the path of the
        word before it where the two begin to differ. So the path is all that is held.
        """
        out, path = {}, ""
        last: list[int] = []  # the last token of each beginning of the path
        for word in sorted(set(words)):
            size = len(word)
            shared = 0
            for ours, theirs, _ in zip(word, path, last):
                if ours != theirs:
                    break
                shared += 1
            del last[shared:]
            for end in range(shared + 1, size):
                last.append(self._last(word, end, last, self._inner))
            token = self._last(word, size, last, self._final)
            ids = [token]
            while size := size - self._size[token]:
                token = last[size - 1]
                ids.append(token)
            out[word] = array("I", reversed(ids)).tobytes()
            path = word
        return out

    def _learn(self, parts: list[str]) -> None:
        """Add what stands between white space to the table of known parts."""
        for table in (self._known, self._words, self._pairs):
            if len(table) > KNOWN:
                table.clear()
        self._known |= self._special
        new = [part for part in parts if part not in self._known]
        split = self._split(new)
        self._words |= self.encode_words(set().union(*split) - self._words.keys())
        self._known |= {part: b"".join(map(self._words.__getitem__, words)) for part, words in zip(new, split)}

    def _stretch(self, data: bytes) -> tuple[np.ndarray, ...]:
        """Where each part between white space begins, its number of ids, and all ids."""
        text = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(~_SPACE[text], prepend=False, append=False))
        start, stop = edges[::2], edges[1::2]
        _, first, which = np.unique(RangeHash(text)(start, stop), return_index=True, return_inverse=True)
        parts = [data[a:b].decode("utf-8", "replace") for a, b in zip(start[first].tolist(), stop[first].tolist())]
        self._learn(parts)
        ids = [self._known[part] for part in parts]
        count = np.array([len(x) // 4 for x in ids], int)
        source, count = (np.cumsum(count) - count)[which], count[which]
        take = np.repeat(source - np.cumsum(count) + count, count) + np.arange(count.sum())
        return start, count, np.frombuffer(b"".join(ids), "<u4")[take]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for a null or empty text."""
        texts = [self._specials.sub(r" \1 ", text) if any(map(text.__contains__, self._special)) else text
                 for text in (text or "" for text in texts)]
        texts = [text.encode("utf-8", "replace") + b"\n" for text in texts]
        data, at, found = b"".join(texts), 0, []
        while at < len(data):
            space = _NEXT_SPACE.search(data, at + STRETCH)
            end = space.end() if space else len(data)
            start, count, ids = self._stretch(data[at:end])
            found.append((start + at, count, ids))
            at = end
        if not found:
            return []
        start, count, ids = map(np.concatenate, zip(*found))
        total = np.concatenate([[0], np.cumsum(count)])
        cuts = total[np.searchsorted(start, np.cumsum([0, *map(len, texts)]))].tolist()
        return [ids[low:high].tobytes() for low, high in zip(cuts, cuts[1:])]

    def decode(self, ids: bytes) -> str:
        """The tokens' names with a space between them, as the library returns for a file without a decoder."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[str, WordCodec] = {}


def _codec(path: str) -> WordCodec:
    if path not in _codecs:
        _codecs[path] = WordCodec(path)
    return _codecs[path]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(text: str | Column, vocabulary: str | None = None) -> Column:
    """Ids of each whole text as binary, four bytes each; a null text is encoded as an empty one."""
    path = vocabulary or default_vocabulary()

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(_codec(path).encode(texts), dtype=object)

    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "binary")(text)


def decode(ids: str | Column, vocabulary: str | None = None) -> Column:
    """The text that a list of ids stands for; null for null."""
    path = vocabulary or default_vocabulary()

    def run(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else _codec(path).decode(x) for x in ids], dtype=object)

    run.__annotations__ = {"ids": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "string")(ids)
