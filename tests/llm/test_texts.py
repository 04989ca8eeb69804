"""Text operators against brute-force versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from natscope.llm import credentials, packing, parity_join, pieces, quality, language, samples, shard_table, suffix_index

SCHEMA = "doc_id long, text string, key string, kept int, row long"  # names that operators use inside, too


def texts() -> list[tuple]:
    """Random words; copies, near copies, shared passages, repeated and null ids, null, empty and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    some = lambda n: rng.choices(words, k=n)
    passage, base, out = some(70), some(150), []
    for n in (0, 1, 3, 5, 9, 14, 40, 300, 3000):
        out += [some(n), some(n)]
    for edits in range(0, 30, 2):  # from equal to unlike
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(copy)
    for _ in range(12):
        out.append(some(rng.randint(5, 60)) + passage + some(rng.randint(5, 60)))
    out += [some(12)] * 3 + [["Tick", "tock"] * 300, ["x"] * 900]
    rows = [(i, " ".join(w), "k", 1, 7) for i, w in enumerate(out)]
    return rows + [(900, None, None, None, None), (901, "  \n ", "k", 1, 7), (None, "no id", "k", 1, 7),
                   (None, None, "k", 1, 7), rows[20], (3, "another text of a repeated id", "k", 1, 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_equal_all_pairs(docs, nothing):
    sets = []
    for doc, text, *_ in texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc, frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (doc, _) in zip(group, sets):
        least[g].append(doc)
    expected = Counter((doc, len(s), min((d for d in least[g] if d is not None), default=None)) for g, (doc, s) in zip(group, sets))
    assert Counter(map(tuple, parity_join.near_copies(docs).collect())) == expected
    assert parity_join.near_copies(nothing).count() == 0


def test_large_clusters_are_compared_in_blocks(docs, monkeypatch):
    whole = Counter(map(tuple, parity_join.near_copies(docs).collect()))
    monkeypatch.setattr(parity_join, "BLOCK_DOCS", 4)
    assert Counter(map(tuple, parity_join.near_copies(docs).collect())) == whole


def without_repeats(data):
    """What must remain of ``(id, bytes)``, by a count of all strings of 200 bytes."""
    seen = Counter(t[i : i + 200] for _, t in data for i in range(len(t) - 199))
    expected = Counter()
    for doc, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"x" * 200
        expected[doc, bytes(b for b, g in zip(text, gone) if not g), len(text), gone.count(b"x"), len(re.findall(b"x+", gone))] += 1
    return expected


def remaining(cut):
    return Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cut.select("doc.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect())


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_repeats_equal_a_count_of_all_strings(docs, batches):
    expected = without_repeats([(row[0], (row[1] or "").encode()) for row in texts()])
    assert remaining(suffix_index.remove_repeats(docs, batches=batches)) == expected


def test_a_passage_in_very_many_texts_is_not_compared_in_one_task(spark, monkeypatch):
    rng = random.Random(8)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line, passage = some(90), some(230)
    rows = [(i, some(rng.randint(150, 250)) + (passage if i % 2 else line) + some(rng.randint(150, 250))) for i in range(1400)]
    scan, largest = suffix_index._scan, 256

    def watched(frames):
        frames = list(frames)
        met = Counter(key for frame in frames for key in frame.key)
        assert max(met.values(), default=0) <= largest
        yield from scan(iter(frames))

    monkeypatch.setattr(suffix_index, "_scan", watched)
    cut = suffix_index.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert remaining(cut) == without_repeats([(i, text.encode()) for i, text in rows])


def test_levels_grow_geometrically(docs):
    arrays = suffix_index.SuffixArrays()
    sizes = []
    for _ in range(5):
        arrays.add(docs.where("doc_id < 3").select(F.col("doc_id").alias("row"), F.col("text").cast("binary").alias("text")))
        sizes.append([n for n, _ in arrays.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]


def test_removing_repeats_merges_levels(docs, monkeypatch):
    merge, sizes = suffix_index.SuffixArrays._merge, []

    def watched(arrays, level):
        merge(arrays, level)
        sizes.append([n for n, _ in arrays.levels])

    monkeypatch.setattr(suffix_index.SuffixArrays, "_merge", watched)
    suffix_index.remove_repeats(docs.where("doc_id < 9"))
    assert sizes == [[1], [2]]


def test_packing_uses_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter((doc, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes())
                       for doc, text, *_ in texts() if doc not in (3, 20, None))
    parts, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(docs, size=64).collect():
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        parts[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert Counter((doc, b"".join(p[s] for s in sorted(p))) for doc, p in parts.items() if doc not in (3, 20, None)) == expected
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert packing.pack(nothing).count() == 0


def test_pieces_are_the_models_own_and_restore_every_text(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pieces.default_model())
    coded = docs.where("text IS NOT NULL").select("text", pieces.encode("text").alias("ids"))
    for r in coded.withColumn("back", pieces.decode("ids")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == model.encode(r.text) and r.back == r.text
    assert docs.where("text IS NULL").select(F.length(pieces.encode("text"))).distinct().collect() == [(0,)]

    codec, rng = pieces.PieceCodec(pieces.default_model()), random.Random(4)
    odd = ["", " ", "  two  ", "é😀\x00\n\n ", " " * 100 + "b" * 3000, "theothenandering" * 300, "中の\t文" * 50]
    odd += [" " * n + end for n in range(1, 50) for end in ("", "x", "\n")]
    odd += ["".join(rng.choices("abcdethe in  \n\té😀中0", k=rng.randint(1, 90))) for _ in range(3000)]
    for text, ids in zip(odd, codec.encode(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text), text
        assert codec.decode(ids) == text
    signs = ["▁ a▁", "▁▁"]  # the library would read these signs as spaces
    assert [codec.decode(x) for x in codec.encode(signs)] == signs


def test_pieces_equal_merging_pair_by_pair():
    from sentencepiece import SentencePieceProcessor

    model, codec, rng = SentencePieceProcessor(model_file=pieces.default_model()), pieces.PieceCodec(pieces.default_model()), random.Random(6)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 30))) for _ in range(300)]
    for word, ids in zip(words, codec.encode(words)):
        parts = ["▁", *word]
        while True:
            joined = [(model.get_score(i), -at) for at, i in enumerate(map(model.piece_to_id, map("".join, zip(parts, parts[1:])))) if i]
            if not joined:
                break
            at = -max(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        assert [model.id_to_piece(i) for i in np.frombuffer(ids, "<u4").tolist()] == parts
        assert codec.search("▁" + word) == np.frombuffer(ids, "<u4").tolist()


def test_a_long_word_commits_ids_before_its_end(monkeypatch):
    codec, windows = pieces.PieceCodec(pieces.default_model()), []
    meeting = codec._meeting
    monkeypatch.setattr(codec, "_meeting", lambda last, here: windows.append(len(last)) or meeting(last, here))
    codec.search("▁" + "theothenandering" * 500)
    assert len(windows) > 50 and max(windows) <= 10 * codec.longest


def test_credentials(spark):
    # All credentials here are made up for this test; the checksum belongs to the made-up token.
    body = "A" * 30
    value, end = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        end = credentials.BASE62[digit] + end
    text = f"é PassWord = 'abcdefghijkl' token=short AKIA{'Q' * 16} {'0f' * 9} ghp_{body}{end} ghp_{body}000000"
    found = credentials.find(text)
    assert [k for k, *_ in found] == ["assign", "access", "hex", "hosting"]
    assert text[slice(*found[0][1:])] == "PassWord = 'abcdefghijkl"
    assert credentials.find(None) == credentials.find("") == []
    rows = spark.createDataFrame([(1, text), (None, None), (1, "")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in credentials.credentials(rows).collect()) == [0, 0, 4]
    hidden = rows.select(credentials.redacted("text").alias("t")).collect()
    assert "AKIA" not in hidden[0].t and hidden[1].t is None and hidden[2].t == ""


def test_shards_are_even_and_stable(docs, nothing):
    names = [f"s{i}" for i in range(10)]
    table, fewer = shard_table.fill(names, 1009), shard_table.fill(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    moved = sum(a != b for a, b in zip(table, fewer) if a != "s9")
    assert moved < 0.15 * 1009
    placed = shard_table.assign_shards(docs, names, 1009).collect()
    assert len(placed) == len(texts()) and len({r.shard for r in placed if r.doc_id == 3}) == 1
    assert shard_table.assign_shards(nothing, names, 1009).count() == 0


def test_copies_of_a_text_take_one_place_in_a_sample(spark):
    rows = [(f"text {i}", "a") for i in range(30)] + [("text 0", "a")] * 50 + [("text 0", "b")]
    table = spark.createDataFrame(rows, "text string, label string")
    windows, labels = samples.labelled_windows(table, table.select(samples.text_key(), "label"), 100, 1, 16)
    assert len(windows) == 31 and sorted(labels) == ["a"] * 30 + ["b"]


def test_classifiers_learn_and_accept_odd_rows(spark, docs, nothing):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, make("abcde" if i % 2 else "uvwxy"), str(i % 2)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string")
    model = language.train(table.where("doc_id < 150"))
    found = language.identify(table.where("doc_id >= 150"), model).collect()
    assert all(int(r.lang_pred) == r.doc_id % 2 and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert odd[900] == odd[901] == "und"
    network = quality.train(table.drop("label"), table.where("doc_id < 150").select("doc_id", "label"))
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in quality.scored(table.where("doc_id >= 150"), network).collect())
    assert all(0 <= r.score <= 1 for r in quality.scored(docs, network).collect())
    nothing = nothing.withColumn("label", F.lit(None).cast("string"))
    assert language.identify(docs, language.train(nothing)).select("lang_pred").distinct().collect() == [("und",)]
    assert quality.scored(docs, quality.train(nothing, nothing)).select("score").distinct().collect() == [(0.5,)]


def test_names_of_special_tokens_in_a_text_are_their_ids():
    encode = packing.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(encode("a<|endoftext|>b"), "<u4").tolist() == [64, 50256, 65]
