"""Importance resampling against plain checksums and a plain version of the draw, on rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cashflux.llm import resampling
from cashflux.llm.resampling import Features

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text, longest=1):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@given(st.binary(min_size=1, max_size=700))
def test_checksum_of_any_span(data):
    array = np.frombuffer(data, dtype=np.uint8)
    first = np.arange(len(data))
    got = resampling.checksums(array, np.concatenate([first, first * 0]), np.concatenate([first * 0 + len(data), first + 1]))
    assert got.tolist() == [zlib.crc32(data[i:]) for i in range(len(data))] + [zlib.crc32(data[: i + 1]) for i in range(len(data))]


@given(st.lists(st.none() | st.text() | st.text("aB 9.é\n", max_size=60)), st.integers(1, 3))
def test_features_of_any_texts(texts, longest):
    got = Counter((int(t), int(b)) for text, bucket in Features(longest).of(texts) for t, b in zip(text, bucket, strict=True))
    assert got == Counter((i, zlib.crc32(f.encode()) % 10_000) for i, text in enumerate(texts) for f in plain_features(text, longest))


def test_long_features_fold_in_blocks():
    data = bytes(range(256)) * 9_000
    array = np.frombuffer(data, dtype=np.uint8)
    ends = np.array([64, 65, 127, 128, 129, len(data)])
    assert resampling.checksums(array, ends * 0, ends).tolist() == [zlib.crc32(data[:e]) for e in ends]


def plain_draw(docs, target, percent, least):
    s, t = (Counter(zlib.crc32(f.encode()) % 10_000 for text in texts for f in plain_features(text)) for texts in ([d[1] for d in docs], target))
    total_s, total_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in s}
    rows = []
    for doc_id, text in docs:
        found = plain_features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = able[: len(able) * percent // 100]
    return Counter([(*r, i) for i, r in enumerate(drawn, 1)] + [(*r, None) for r in able[len(drawn) :]] + [(*r, None) for r in rows if r[1] < least])


def test_draw_equals_a_plain_version(spark):
    random = np.random.default_rng(5)
    texts = [" ".join(f"W{int(w)}" for w in random.zipf(1.4, int(random.integers(0, 60))) % 500) for _ in range(400)]
    docs = [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, "one two " * 20), (None, None), (900, None), (901, ""), (902, "é" * 5_000 + " x" * 90_000)]
    target = [" ".join(f"w{w}" for w in range(40)), None, ""]
    frame = spark.createDataFrame([(i, x, "other", 1) for i, x in docs], "doc_id long, text string, weight string, rank int")
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.resample(frame, wanted, percent=30)
    assert Counter(map(tuple, got.collect())) == plain_draw(docs, target, 30, 20)
    assert resampling.resample(frame.limit(0), wanted).count() == 0
    assert {r.weight for r in resampling.resample(frame.where("text is null"), wanted.limit(0)).collect()} == {0}
