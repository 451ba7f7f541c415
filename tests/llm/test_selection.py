"""Quality limits, resampling and vector codes against plain Python.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs, quality, resampling, vector_codes

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, weight double"


def documents(spark, rows):
    """A table with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, *row, "x", 0.5) for i, row in enumerate(rows)], SCHEMA)


def prose(rng, words, vocabulary=300):
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(words))


def odd_texts(rng):
    texts = [prose(rng, rng.randrange(1, 200), 12) for _ in range(40)]
    texts += [prose(rng, 30_000), "a b c a b c a b c", "a a a a", "a a a", "x\n\nx\n x\nx", " \t\r\n ",
              "Ünï #1 <b>|漢字 *&$%\x0b", "\x00a\x00", None, "", "same words here", "same words here"]
    return texts


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + n for i, w in enumerate(windows) if seen[w] > 1 for n in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(spark):
    texts = odd_texts(random.Random(1))
    found = quality.measure(documents(spark, [(t, "en", None) for t in texts])).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines,
                row.n_repeat_words) == plain_counts(texts[row.doc_id]), texts[row.doc_id]


def test_each_group_sets_its_own_limits(spark):
    rng = random.Random(2)
    short = [(prose(rng, 80), "en", "web") for _ in range(300)]
    long = [(" ".join(f"{rng.randrange(10**19, 10**20)}" for _ in range(80)), "de", None)
            for _ in range(300)]
    strays = [(long[0][0], "en", "web"), (short[0][0], "de", None),
              (prose(rng, 60) + " ***" * 40, "en", "web"), (prose(rng, 20), "en", "web"),
              (None, "en", "web"), (prose(rng, 80), "en", "tiny")]
    found = {r.doc_id: r for r in quality.judge(documents(spark, short + long + strays)).collect()}
    assert len(found) == 606
    assert all(found[i].kept for i in range(600))
    assert [found[i].kept for i in range(600, 606)] == [False, False, False, False, False, True]
    assert found[600].reasons == ["word_length"] and "symbol_share" in found[602].reasons
    assert found[603].base_failed and found[604].base_failed and not found[600].base_failed


def test_operators_take_empty_tables(spark):
    empty = documents(spark, [("a", "en", None)]).limit(0)
    assert quality.judge(empty).count() == 0
    assert resampling.resample(empty, empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    coded, codebooks = vector_codes.compress(vectors)
    assert coded.count() == 0 and codebooks.size == 0


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def runs_of(text, longest):
    words = words_of(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    rng = random.Random(3)
    texts = odd_texts(rng) + [prose(rng, 40) for _ in range(60)]
    target = [prose(rng, 50, 20), "W1 w2, w3!", None]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 500
    source_counts = Counter(bucket(f) for t in texts for f in runs_of(t, longest))
    target_counts = Counter(bucket(f) for t in target for f in runs_of(t, longest))
    s_all, t_all = source_counts.total(), target_counts.total()
    gain = lambda b: math.floor(1000 * math.log((target_counts[b] + 1) * (s_all + 500)
                                                / ((source_counts[b] + 1) * (t_all + 500))))
    expected = {}
    for i, text in enumerate(texts):
        features = runs_of(text, longest)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in features)
        expected[i] = (len(features), weight,
                       weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = [i for i, text in enumerate(texts) if len(words_of(text)) >= 20]
    best = sorted(able, key=lambda i: (-expected[i][2], i))[:len(able) * 30 // 100]
    found = resampling.resample(
        documents(spark, [(t, None, None) for t in texts]), documents(spark, [(t, None, None) for t in target]),
        percent=30, seed=7, longest=longest, buckets=500).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in found} == expected
    assert {r.doc_id: r["rank"] for r in found if r["rank"]} == {i: n for n, i in enumerate(best, 1)}


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)], np.int64)
    path = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_codes(rows, parts, entries, rounds):
    cut = {i: np.floor(256 * np.array(v, float)).astype(int).reshape(parts, -1).tolist() for i, v, _ in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: (far(books[p][e], part), e))
    for _ in range(rounds):
        members = defaultdict(list)
        for vector in cut.values():
            for p, part in enumerate(vector):
                members[p, nearest(p, part)].append(part)
        for (p, e), found in members.items():
            books[p][e] = [sum(column) // len(found) for column in zip(*found)]
    numbers = {i: [nearest(p, part) for p, part in enumerate(v)] for i, v in cut.items()}
    errors = {i: sum(far(books[p][e], cut[i][p]) for p, e in enumerate(numbers[i])) for i in cut}
    return books, numbers, errors


def test_vector_codes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + rng.normal(size=64) * 0.05).astype("f4").tolist(),
             None if i % 5 == 0 else i % 3) for i in range(400)]
    rows += [(400, rows[0][1], 1), (401, [0.0] * 64, 1)]
    odd = [(1000, None, 1), (1001, [None] + [0.0] * 63, 1), (1002, [float("nan")] * 64, 2),
           (1003, [float("-inf")] * 64, 2), (1004, [], 2), (1005, [1.0] * 16, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    coded, codebooks = vector_codes.compress(table.withColumn("code", F.lit("x")))
    books, numbers, errors = plain_codes(rows, 16, 64, 2)
    assert codebooks.tolist() == books
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += errors[i]
    found = {r.vec_id: r for r in coded.collect()}
    assert found.keys() == numbers.keys()
    for i, _, label in rows:
        assert found[i].code == bytes(numbers[i]).hex()
        assert (found[i].error, found[i].label_error) == (errors[i], by_label[label])


def test_job_columns(spark, small_dir):
    assert jobs.quality_verdicts(spark, small_dir).columns[:8] == [
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    drawn = jobs.benchmark_like_sample(spark, small_dir)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    coded = jobs.compressed_vectors(spark, small_dir)
    assert dict(coded.dtypes) == {"vec_id": "bigint", "code": "string", "error": "bigint",
                                  "label_error": "bigint", "codebooks_sha256": "string"}
    assert coded.where(F.length("code") != 32).count() == 0
