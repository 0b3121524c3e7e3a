"""Drawing towards a target, common lines and clusters against brute force. All inputs are made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from marketflow.llm import common_lines, target_draw
from marketflow.llm.centroids import cluster_vectors
from marketflow.llm.common_lines import common_line_bitmaps, keep_lines
from marketflow.llm.target_draw import draw_like_target

#: The last columns clash with names used inside.
SCHEMA = "doc_id long, text string, rank string, weight string, lines string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return text.encode().lower().decode()


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "r", None, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["Ärger", "the", "OF", "x1", "naïve", "日本", "Qux", "zeta", "b_c", "É"]
    made = [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.choice([3, 19, 20, 60])))) for i in range(80)]
    made += [(90, None), (91, ""), (92, " .\x00. "), (93, made[0][1]), (94, "the qux " * 30_000), (None, made[1][1]), (95, made[2][1]), (95, made[2][1])]
    return made


def expected_draw(texts, target, percent, longest, number):
    def features(text):
        words = WORD.findall(lower(text or ""))
        return words, [crc32(" ".join(words[i : i + n]).encode()) % number for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t, rows = Counter(), Counter(), []
    for text in target:
        t.update(features(text)[1])
    for i, text in texts:
        words, own = features(text)
        s.update(own)
        rows.append((i, len(words), own))
    ratio = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + number) / ((s[b] + 1) * (t.total() + number))))
    scored = []
    for i, n, own in rows:
        weight = sum(map(ratio, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    able = sorted((-x[3], -1 if x[0] is None else x[0]) for x in scored if x[4] >= 20)
    ranks = defaultdict(list)
    for rank, key in enumerate(able[: percent * len(able) // 100], 1):
        ranks[key].append(rank)
    return [(*x[:4], ranks[key].pop(0) if x[4] >= 20 and ranks[key := (-x[3], -1 if x[0] is None else x[0])] else None) for x in scored]


@pytest.mark.parametrize("percent, longest, number", [(10, 1, 10_000), (60, 3, 50), (100, 1, 1)])
def test_draw(spark, texts, percent, longest, number):
    target = ["The qux naïve zeta", None, "", "x1 x1 日本"]
    got = draw_like_target(frame(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest, buckets=number)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected_draw(texts, target, percent, longest, number)))


def test_draw_of_long_texts_in_pieces(spark, texts, monkeypatch):
    split = target_draw.pre_tokenizers.Split(target_draw.Regex(target_draw.SEPARATORS), "removed")
    monkeypatch.setattr(target_draw, "PIECE", 7)
    for _, text in texts[:10]:
        text = lower(text)
        assert [(text[a:b], a, b) for a, b in (m.span() for m in WORD.finditer(text))] == list(target_draw.words_with_offsets(text, split))


def test_draw_without_documents_or_target(spark, texts):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert draw_like_target(empty, frame(spark, texts)).count() == 0
    assert draw_like_target(frame(spark, texts), empty).count() == len(texts)


def expected_lines(texts, min_docs, min_chars):
    white = " \t\n\v\f\r"
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key := lower(line.strip(white))) >= min_chars:
                holders[key].add(-1 if i is None else i)
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(o := holders.get(lower(x.strip(white)), ())) < min_docs or max(o) == (-1 if i is None else i)]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("part_lines", [1_000_000, 20])
def test_common_lines(spark, monkeypatch, part_lines):
    monkeypatch.setattr(common_lines, "PART_LINES", part_lines)
    rng = random.Random(3)
    shared = [f"{'Line' if n % 2 else 'Zeile über'} number {n} of the notice that many pages carry" for n in range(12)]
    texts = [(i, "\n".join(
        rng.choice([str, str.upper, lambda x: f" \t{x}\r"])(rng.choice(shared[:3] if rng.random() < 0.7 else shared + ["", "short", f"only {i} " * 9])) for _ in range(rng.randrange(1, 30))
    )) for i in range(120)]
    texts += [(200, None), (201, ""), (202, "\n\n"), (203, shared[0]), (204, (shared[1] + "\n") * 3000), (None, shared[0]), (5, texts[5][1]), (6, shared[11])]
    texts += [(300 + i, "é" * 40 + "\n" + "é" * 39) for i in range(5)]
    docs = frame(spark, texts)
    got = keep_lines(docs, common_line_bitmaps(docs))
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_text"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected_lines(texts, 5, 40)))


def test_common_lines_of_an_empty_table(spark):
    docs = frame(spark, [])
    assert keep_lines(docs, common_line_bitmaps(docs)).count() == 0


def expected_clusters(rows, clusters, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        for n, own in groups.items():
            centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, n, d in found:
        inertia[n] += d
    return [(i, n, d, inertia[n], sum(inertia.values()), centroids[n]) for i, n, d in found]


@pytest.mark.parametrize("count, clusters, rounds", [(300, 16, 3), (300, 5, 0), (7, 16, 3)])
def test_clusters(spark, count, clusters, rounds):
    rng = random.Random(count)
    rows = [(i, [rng.gauss(i % 4, 0.3) for _ in range(8)]) for i in range(count)]
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [math.nan] * 8), (905, [math.inf] * 8), (906, [0.0] * 8), (906, [0.0] * 8), (None, [-0.01] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x")).repartition(5)
    got = [tuple(r) for r in cluster_vectors(vectors, clusters, rounds, size=8).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected_clusters(rows, clusters, rounds, 8)))


def test_clusters_of_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 0
