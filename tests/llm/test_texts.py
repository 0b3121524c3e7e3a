"""Text operators against brute force on small corpora. All texts are made up for these tests."""

import random
import re

import numpy as np
import pytest

from marketflow.llm.phrase_index import build_index, find_phrases
from marketflow.llm.repeated_passages import remove_repeated_passages
from marketflow.llm.shingle_join import similar_documents
from marketflow.llm.suffix_repeats import remove_repeated_strings, suffix_array

SCHEMA = "doc_id long, text string, rank string, others string"  # the last two clash with names used inside
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies, shared passages, one very long text, and odd rows."""
    rng = random.Random(7)
    word = lambda: rng.choice(["the", "of", "Über", "x1"]) if rng.random() < 0.3 else "".join(rng.choices("abcdeéß", k=6))
    passage = [word() for _ in range(70)]
    texts = {i: [word() for _ in range(rng.choice([3, 40, 120]))] for i in range(20)}
    for i in range(20, 30):
        texts[i] = [*texts[i - 20][:50], *passage, word()]
    for i in range(30, 40):
        texts[i] = list(texts[25])
        texts[i][rng.randrange(len(texts[i]))] = word()
    texts[40] = ["la"] * 300
    texts[41] = [word() for _ in range(5000)] + passage
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(w), None, "x") for i, w in texts.items()]
    return [*rows, (50, None, None, None), (51, "", "", ""), (52, " \n ", None, None), (53, rows[1][1], None, None), (None, rows[2][1], None, None)]


def test_passages(spark, corpus):
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(corpus, SCHEMA), size=50, joined_by=" ").collect()}
    assert len(got) == len(corpus)
    words = {(-1 if i is None else i): WORD.findall(t or "") for i, t, *_ in corpus}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        row = got[None if i == -1 else i]
        assert (row.n_words, row.n_removed, row.kept_text) == (len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g))
        assert sum(s.end - s.start for s in row.removed_spans) == sum(gone)


def test_passages_keep_white_space_of_untouched_texts(spark, corpus):
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(corpus, SCHEMA)).collect()}
    assert all(got[i].kept_text == (t or "") for i, t, *_ in corpus if got[i].n_removed == 0)


def test_strings(spark, corpus):
    again = [corpus[3], corpus[3], corpus[25], (60, "alone " * 10 + "once and only once " * 3 + "x" * 90, None, None)]
    rows = [*corpus, *again, again[-1]]  # rows with equal id and text count once
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    times = {}
    for b in texts.values():
        for k in range(len(b) - 199):
            times[b[k : k + 200]] = times.get(b[k : k + 200], 0) + 1
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        b = texts[r.doc_id]
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - 199):
            if times[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert (r.n_bytes, r.n_removed) == (len(b), gone.sum()), r.doc_id
        assert r.n_spans == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        assert bytes(r.kept_bytes) == np.frombuffer(b, dtype=np.uint8)[~gone].tobytes()


def test_strings_around_a_crowded_phrase(spark, corpus, monkeypatch):
    docs = spark.createDataFrame(corpus, SCHEMA)
    whole = {r.doc_id: r.n_removed for r in remove_repeated_strings(docs).collect()}
    monkeypatch.setattr("marketflow.llm.suffix_repeats.CROWD", 0)
    assert {r.doc_id: r.n_removed for r in remove_repeated_strings(docs).collect()} == whole


def test_suffix_array_orders_suffixes():
    rng = random.Random(3)
    for _ in range(100):
        text = bytes(rng.choices(b"abc", k=rng.randrange(1, 80))) + b"\0"
        assert suffix_array(np.frombuffer(text, dtype=np.uint8), 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_near_copies(spark, corpus):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t, *_ in corpus:
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    lowest = {i: -(1 << 63) if i is None else i for i in sets}
    group = dict(lowest)
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["rank"]: (r.n_shingles, r.component) for r in similar_documents(spark.createDataFrame(corpus, SCHEMA)).collect()}
    assert got == {lowest[i]: (len(sets[i]), group[i]) for i in sets}


def test_many_edited_copies(spark):
    """Most copies differ too much from the text that all were made from, and some of these are like each other."""
    rng = random.Random(3)
    original = [f"w{i}" for i in range(90)]
    texts = []
    for _ in range(150):
        copy = [rng.choice(["the", "of", "and"]) if rng.random() < 0.05 else w for w in original[: rng.choice([75, 88, 90])]]
        texts.append(copy)
        if rng.random() < 0.3:
            texts.append([*copy[:40], *copy[41:], "end"])
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in texts]
    group = list(range(len(sets)))
    links = [(a, b) for a in group for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < len(group) - 20
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    got = {r["rank"]: r.component for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(group))


def test_phrases(spark, corpus):
    items = [("b", corpus[25][1]), ("a", "The OF"), ("c", None), ("d", "..."), ("e", "nowhere at all")]
    index = build_index(spark.createDataFrame(corpus, SCHEMA))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r["rank"]: r for r in find_phrases(index, table).collect()}
    one_by_one = {r["rank"]: r for r in find_phrases(index, table, block_chars=1).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, t, *_ in corpus:
        w, gone, names = split(t), set(), set()
        for name, text in items:
            p = split(text)
            n = min(10, len(p))
            for a in range(len(p) - n + 1 if n else 0):
                for k in range(len(w) - n + 1):
                    if w[k : k + n] == p[a : a + n]:
                        gone |= set(range(k, k + n))
                        names.add(name)
        row = got[-(1 << 63) if i is None else i]
        assert (row.n_words, {k for s in row.spans for k in range(s.start, s.end)}, row["items"]) == (len(w), gone, sorted(names))
        assert one_by_one[row["rank"]] == row


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red big house"), (2, "red house"), (3, "red a b c house")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red house")], "item_id long, text string")
    found = lambda slop: {r["rank"] for r in find_phrases(build_index(docs), items, slop=slop).collect() if r["items"]}
    assert (found(0), found(1)) == ({2}, {1, 2})


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, similar_documents, build_index])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
