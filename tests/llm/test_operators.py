"""The training-data operators against brute force, round trips and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    chat,
    contamination,
    language,
    markov,
    neighbours,
    repeats,
    similarity,
    token_counts,
    token_files,
    word_tokens,
)
from skyledger.session import checkpoint_root

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ,
                                      reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, score double, id string, spans string"


def documents(spark, texts):
    """A table with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, "x", None) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(words))


@needs_tokenizers
def test_bpe_matches_the_library(spark):
    ranks = bpe.parse_ranks(bpe.rank_file())
    theirs = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["a", "aa", "the", " ", "\n", "é", "漢", "🙂", "'s", "ing", "=", "12", "     ", "́", "tion"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)]
    texts += [None, "", "a" * 50_000, "same", "same"]
    rows = sorted(bpe.encode_texts(documents(spark, texts), bpe.rank_file()).collect())
    for row, text in zip(rows, texts, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == theirs.encode_ordinary(text or "")
        assert row.decoded == (text or "")


def test_utf8_stream_holds_cut_characters():
    data = "aé漢🙂".encode() + b"\xff\xe6" + "漢".encode() + b"\xf0\x9f"
    for size in range(1, 6):
        stream = bpe.Utf8Stream()
        parts = [stream.feed(data[i:i + size]) for i in range(0, len(data), size)]
        assert "".join([*parts, stream.close()]) == data.decode("utf-8", "replace")


@pytest.mark.parametrize("block_bytes", [1 << 20, 50])
def test_contamination_equals_brute_force(spark, block_bytes):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (3, 10, 14, 25)] + ["", None, "w1"]
    texts = [prose(rng, 40) for _ in range(30)]
    texts += [f"{texts[0]} {items[2].upper()} {texts[1]}", items[3][:-3], items[0], None, "", "..."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_items(
        documents(spark, texts), benchmark, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        words, hit, names = contamination.words((text or "").encode()), set(), set()
        for name, item in enumerate(items):
            wanted = contamination.words((item or "").encode())
            size = min(10, len(wanted))
            windows = {tuple(wanted[s:s + size]) for s in range(len(wanted) - size + 1)} if size else set()
            for s in range(len(words) - size + 1):
                if tuple(words[s:s + size]) in windows:
                    hit |= set(range(s, s + size))
                    names.add(str(name))
        row = found[i]
        assert row.n_words == len(words) and row["items"] == sorted(names)
        assert {w for span in row.spans for w in range(span.start, span.stop)} == hit


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_contamination_keeps_rows_that_share_an_id(spark, block_bytes):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "a b c"), (None, "x"), (None, None)]
    benchmark = spark.createDataFrame([("p", "a b c"), ("q", "d e f"), ("r", "A, B, C!")],
                                      "item_id string, text string")
    found = contamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark,
                                     block_bytes=block_bytes).collect()
    assert sorted((str(r.doc_id), r.n_words, r["items"]) for r in found) == sorted(
        [("1", 3, ["p", "r"]), ("1", 3, ["p", "r"]), ("1", 3, ["q"]), ("None", 3, ["p", "r"]),
         ("None", 1, []), ("None", 0, [])])


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        words = prose(rng, rng.randrange(5, 200), 100_000).split()
        for _ in range(12):  # copies that drift apart
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"x{rng.random()}"
    shared = prose(rng, 150, 100_000)
    texts += [f"{shared} {prose(rng, 40, 100_000)}" for _ in range(60)]
    texts += [None, "", "  ", "one", "ONE", "one two"]
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 4]) for i in range(max(len(w) - 3, min(len(w), 1)))} for w in split]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    found = similarity.similar_groups(documents(spark, texts), shingle_words=4, frequent_shingles=500)
    assert sorted(map(tuple, found.collect())) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize(("words", "size", "percent"), [(9, 4, 85), (8, 5, 80)])
def test_short_texts_link_with_copies_one_word_longer(spark, words, size, percent):
    rare, common = (" ".join(f"{kind}{i}" for i in range(words)) for kind in "rc")
    texts = [rare, f"{rare} more", common, *(f"{common} more{i}" for i in range(6)), "", "one"]
    found = similarity.similar_groups(documents(spark, texts), shingle_words=size, percent=percent)
    assert [r.component_id for r in sorted(found.collect())] == [0, 0, *[2] * 7, 9, 10]


def test_shingle_sets_hold_each_distinct_shingle_once():
    texts = ["", "  ", "a", "A b", "a b c d e a b c d e", "x" * 100 + " y " + "x" * 101,
             "q" * 600_000 + " z", "\ta\nb", "abcdefgh abcdefghi abcdefg", "é" * 4 + " " + "é" * 5]
    for size in (1, 2, 4):
        found = similarity.shingle_sets([t.encode() for t in texts], size)
        for text, shingles in zip(texts, found):
            words = text.lower().split()
            n = min(size, len(words))
            assert len(shingles) == len({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} - {()})
            alone = similarity.shingle_sets([text.encode()], size)[0]
            assert shingles.tolist() == sorted(set(alone.tolist()))


def test_repeats_equal_brute_force(spark):
    rng = random.Random(9)
    shared = [prose(rng, 30) for _ in range(4)]
    texts = [" ".join(rng.choice([prose(rng, 8), rng.choice(shared), "é" * 9]) for _ in range(5))
             for _ in range(40)] + [None, "", "a" * 300, "short"]
    length, seen = 60, {}
    data = [(t or "").encode() for t in texts]
    for text in data:
        for s in range(len(text) - length + 1):
            seen[text[s:s + length]] = seen.get(text[s:s + length], 0) + 1
    for row in repeats.remove_repeats(documents(spark, texts), length=length).collect():
        text = data[row.doc_id]
        gone = {b for s in range(len(text) - length + 1) if seen[text[s:s + length]] > 1
                for b in range(s, s + length)}
        assert row.kept == bytes(b for i, b in enumerate(text) if i not in gone)
        assert {b for span in row.removed for b in range(span.start, span.stop)} == gone


def test_repeated_words_equal_brute_force(spark):
    rng = random.Random(10)
    shared = [prose(rng, 15) for _ in range(4)]
    texts = ["\n".join(rng.choice([prose(rng, 8), rng.choice(shared), "é\t é"]) for _ in range(6))
             for _ in range(40)] + [None, "", " a" * 30, "short"]
    length, seen = 12, {}
    split = [(t or "").split() for t in texts]
    for words in split:
        for s in range(len(words) - length + 1):
            seen[tuple(words[s:s + length])] = seen.get(tuple(words[s:s + length]), 0) + 1
    for row in repeats.remove_repeats(documents(spark, texts), length=length, words=True).collect():
        words = split[row.doc_id]
        gone = {w for s in range(len(words) - length + 1) if seen[tuple(words[s:s + length])] > 1
                for w in range(s, s + length)}
        assert row.kept.decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_language_of_held_out_texts(spark):
    rng = random.Random(11)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["schl", "ung", "er"], "cc": ["ción", "ell", "os"]}

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 60)]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)],
                                     "doc_id long, text string, lang string")
    model = language.train(labelled)
    tests = {1000 + i: (text(lang), lang) for i, lang in enumerate(list(sounds) * 10)}
    tests |= {2000: (None, "und"), 2001: ("", "und"), 2002: ("123 ...", "und")}
    found = language.identify(spark.createDataFrame([(i, t) for i, (t, _) in tests.items()],
                                                    "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, (_, lang) in tests.items()}
    assert all(0 <= r.score <= 1 and r.accepted == (r.lang_pred != "und") for r in found)


def test_markov_scores_are_exact_and_beat_word_counts(spark):
    rng = random.Random(13)
    texts = [" ".join(f"{kind}{rng.randrange(30)}" for _ in range(30)) for kind in "ab" * 150]
    docs = documents(spark, [*texts, None, "", "never seen"])
    scorer = markov.train(docs.where("doc_id < 280"), states=2)
    rows = {r.doc_id: r for r in markov.score(docs, scorer).collect()}
    held = [rows[i] for i in range(280, 300)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert rows[300].n_tokens == rows[301].n_tokens == 1 and rows[302].n_known == 1
    # The forward recursion against a sum over all state paths.
    model, ids = scorer.model, scorer.classes(texts[0].split()[0].encode().split())
    chance = sum(model.start[i] * model.emits[ids[0], i] * model.moves[i, j] * model.emits[ids[1], j]
                 for i in range(2) for j in range(2))
    _, scales, _ = model.forward(ids, [1, 1])
    assert np.isclose(scales.prod(), chance)


def test_markov_states_part_on_few_documents(spark):
    rng = random.Random(14)
    texts = [" ".join(f"{kind}{rng.randrange(5)}" for _ in range(60)) for kind in "ab" * 4]
    scorer = markov.train(documents(spark, texts), states=2)
    of_a = [i for word, i in scorer.frequent.items() if word.startswith(b"a")]
    low, high = sorted(scorer.model.emits[of_a].sum(axis=0))
    assert low < 0.1 and high > 0.9


@needs_tokenizers
def test_plain_words_share_the_encoding_of_their_letters():
    tokenizer = word_tokens.WordTokenizer(word_tokens.definition())
    words = ["tree", "Tree,", "TREE!!", "(tree)", "don't.", "É.", "É.", "x—.", "ª.", "a_b", "Σας", "ŉ,", "a\x01b",
             "<|endoftext|>.", "`a`", "12.", "..."]
    texts = [*words, " ".join(words)]
    library = tokenizer._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    tokenizer._tokenizer = None
    assert tokenizer.encode(["tree Tree, TREE!! É."])  # needs no encoding of whole words
    found = word_tokens.WordTokenizer(word_tokens.definition()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [encoding.ids for encoding in library]


def test_shingles_of_many_texts_take_little_memory():
    rng = random.Random(18)
    texts = [prose(rng, 2000, 10**6).encode() for _ in range(400)]
    tracemalloc.start()
    sets = similarity.shingle_sets(texts, 5)
    kept, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most - kept < 2 * sum(map(len, texts))
    for i in (0, 57, 399):
        assert np.array_equal(sets[i], similarity.shingle_sets([texts[i]], 5)[0])


def test_markov_training_leaves_only_word_counts(spark):
    def stored():
        root = checkpoint_root(spark).removeprefix("file:")
        return set(glob.glob(f"{root}/skyledger/markov-*/*"))

    before = stored()
    markov.train(documents(spark, ["one two two", "three", None]), states=2)
    assert [os.path.basename(path) for path in stored() - before] == ["counts"]


def test_markov_step_counts_each_token_once():
    rng = np.random.default_rng(17)
    model = markov.HiddenMarkov.guess(rng.uniform(1, 9, 50), 3)
    texts = [rng.integers(50, size=n) for n in (1, 400, 1, 9000, 30)]
    ids, active, text_of = markov._side_by_side(texts)
    assert all(np.array_equal(ids[text_of == i], text) for i, text in enumerate(texts))
    together = model.expected(ids, active)
    apart = [model.expected(text, [1] * len(text)) for text in texts]
    assert all(np.allclose(both, sum(parts)) for both, parts in zip(together, zip(*apart)))
    assert np.allclose(together[2].sum(axis=1), np.bincount(ids, minlength=50))


def test_neighbours_reach_most_true_ones(spark):
    rng = np.random.default_rng(15)
    vectors = (rng.normal(size=(20, 16))[rng.integers(20, size=600)] + 0.3 * rng.normal(size=(600, 16))).tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5).collect()
    right = 0
    for q in range(0, 600, 50):
        distance = np.linalg.norm(np.array(vectors) - vectors[q], axis=1)
        true = [i for i in np.argsort(distance, kind="stable") if i != q][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(np.isclose(score, distance[i]) for _, i, score in mine)
        right += len({i for _, i, _ in mine} & set(true))
    assert right >= 0.9 * 60


def test_packed_blocks_and_files(spark, scratch):
    rng = np.random.default_rng(17)
    for values in (np.array([7]), np.zeros(4096), rng.integers(0, 2**32, 4096),
                   np.where(rng.random(3000) < 0.01, 4_000_000_000, rng.integers(100, 300, 3000))):
        values = values.astype(np.uint32)
        assert (token_files.unpack_block(token_files.pack_block(values), len(values)) == values).all()
    ids = [rng.integers(0, 50_000, n).astype("<u4") for n in (0, 1, 5000, 0, 12_000, 3)]
    table = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(ids)],
                                  "doc_id long, token_ids binary").coalesce(2)
    index = token_files.write_token_files(table, scratch).collect()
    parts = spark.createDataFrame([(p,) for p in {r.part for r in index}], "part int")
    back = {(r.part, r.place): bytes(r.token_ids) for r in token_files.read_token_files(parts, scratch).collect()}
    assert {r.doc_id: back[r.part, r.place] for r in index} == {i: x.tobytes() for i, x in enumerate(ids)}


@needs_tokenizers
@pytest.mark.parametrize("block_tokens", [3, 1 << 20])
def test_flat_files_are_counted_across_blocks(spark, scratch, block_tokens):
    texts = ["one two three four five", None, "", "six", "a  b\nc"] * 3
    tokens = word_tokens.tokenize(documents(spark, texts), word_tokens.definition(), 49_407)
    places = token_counts.write_flat_files(tokens, scratch).collect()
    parts = spark.createDataFrame([(p,) for p in {r.part for r in places}], "part int")
    counts = {(r.part, r.place): r.n_tokens for r in
              token_counts.count_tokens(parts, scratch, 49_407, block_tokens).collect()}
    sizes = {r.doc_id: len(r.token_ids) // 4 - 1 for r in tokens.collect()}
    assert {r.doc_id: counts[r.part, r.place] for r in places} == sizes


def test_chat_roles_without_markers(spark):
    lines = ["User: how are you?", "Assistant: fine", "and you?", "User: good", "so long", "AI: bye"]
    roles = ["user", "assistant", "assistant", "user", "user", "assistant"]
    opens = [True, True, False, True, False, True]
    model = chat.train(spark.createDataFrame([(lines, roles, opens)] * 20 + [(None, None, None)],
                                             "lines array<string>, roles array<string>, opens array<boolean>"))
    made = spark.createDataFrame([(1, "### Human: hi\nthere\n<|bot|> yes"), (2, None), (3, " \n")],
                                 "conv_id long, text string")
    found = {r.conv_id: r for r in chat.format_transcripts(made, model).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi\nthere"), ("assistant", "yes")]
    assert found[1].rendered == "<|user|>\nhi\nthere\n<|end|>\n<|assistant|>\nyes\n<|end|>\n"
    assert found[2].turns == found[3].turns == [] and found[2].rendered == ""


def test_chat_lines_without_a_role_leave_the_others_in_training(spark):
    rows = [(["User: a", "b", "AI: c"], ["user", None, "assistant"], [True, True, True])]
    model = chat.train(spark.createDataFrame(rows * 20,
                                             "lines array<string>, roles array<string>, opens array<boolean>"))
    user, assistant = (2 * chat.ROLES.index(r) for r in ("user", "assistant"))
    assert model.start.argmax() == user
    seen = chat.symbols(rows[0][0])
    assert model.emits[user].argmax() == seen[0] and model.emits[assistant].argmax() == seen[2]
    assert np.allclose(model.moves, model.moves[0, 0])  # no two known lines are neighbours


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_items(none, benchmark).count() == 0
    assert similarity.similar_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert language.identify(none, language.train(none.withColumn("lang", F.lit("a")))).count() == 0
    assert markov.score(none, markov.train(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0
