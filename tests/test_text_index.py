"""The index of landed files by three-character texts."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter, defaultdict

import pytest

from natscope.operators.syslog import raw_log_search
from natscope.sources.landing import read_landing
from natscope.sources.text_index import TextIndex, line_texts, required_texts

# Made-up log files, the last of which lands later.
FILES = {"20260105T1000.log": ["proto TCP, NAT 1", "aaaa", "  ab ", "é😀é😀é", ""], "20260105T1010.log": ["proto udp, NAT", "aaaa", "aaaa"],
         "20260105T1020.log": ["login failed for root\r"], "20260105T1030.log": ["proto tcp, NAT 2"]}


def land(folder, names):
    folder.mkdir(exist_ok=True)
    for name in names:
        (folder / name).write_text("\n".join(FILES[name]) + "\n", newline="")


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("index")
    index = TextIndex(spark, str(root / "index"))
    assert index.texts().count() == index.files().count() == 0
    for names in (list(FILES)[:3], list(FILES)[3:], []):
        land(root / "landing", names)
        index.add_landing(str(root / "landing"))
    return index, str(root / "landing")


def test_counts_files_and_lines(index):
    files, lines = defaultdict(set), Counter()
    for name, content in FILES.items():
        for line in map(str.strip, content):
            for text in {line[i : i + 3] for i in range(len(line) - 2)}:
                files[text].add(name)
                lines[text] += 1
    assert {r.text: (r.files, r.lines) for r in index[0].texts().collect()} == {t: (len(files[t]), lines[t]) for t in files}


def test_time_grows_with_the_length_of_a_line_only(spark):
    line = "".join(chr(0x4E00 + i // 450) + chr(0x6E00 + i % 450) for i in range(450 * 450))  # made up, nearly all texts differ
    raw = spark.createDataFrame([(line, "f", dt.datetime(2026, 1, 5))] * 2, "value string, landing_file string, landed_at timestamp")
    start = time.monotonic()
    assert {(r.text, r.lines) for r in line_texts(raw).collect()} == {(line[i : i + 3], 2) for i in range(len(line) - 2)}
    assert time.monotonic() - start < 40


@pytest.mark.parametrize("pattern, opened", [("proto (TCP|tcp).*NAT", 3), ("udp", 1), ("root$", 1), ("nothing", 0), ("a|b", 4),
                                             ("(?i)PROTO", 4), ("é😀é", 1), ("NATx*", 3), ("proto? udp", 1), (r"fail\w+ for", 1)])
def test_searches_open_only_files_that_can_match(spark, index, pattern, opened):
    index, landing = index
    assert index.candidates(pattern).count() == opened
    found = index.search_landing(pattern)
    assert len(found.inputFiles()) == opened
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, raw_log_search(read_landing(spark, landing), pattern).collect()))


@pytest.mark.parametrize("pattern, texts", [("abcd", {"abc", "bcd"}), ("abc?d", set()), ("abcd{0,2}", {"abc"}), ("abcd+e", {"abc", "bcd"}), ("[]abc]", set()),
                                            (r"\x41bcd", set()), (r"\.abc", {"abc"}), ("a(b(cde)f)ghi", {"ghi"}), ("abc|def", set()), (r"\Qabc\E", set()),
                                            ("[a-z[xyz]]abc", {"abc"}), ("abc(", set()), ("", set())])
def test_texts_that_every_match_contains(pattern, texts):
    assert required_texts(pattern) == texts
