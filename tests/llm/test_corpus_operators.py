"""Corpus operators against plain Python on small rows made up for the tests, odd rows included."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanflow.llm import bpe, fingerprints, language_model, line_dedup, mixing, token_files, toxicity, vector_search

SCHEMA = "doc_id bigint, text string, source string, size string, removed_lines string"
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [f"start\n{LONG}\nend", None, "", " \n\t", f"other\n{LONG}", "It's 12 o'clock!!  ÀÉ 日本語 😀", "same line\nsame line", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_later_passages_are_cut(docs, empty):
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == dict(enumerate(TEXTS)) | {4: "other", 7: "", None: "no id"}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_repeated_passages_are_cut_to_their_last_short_line(spark):
    short, more = " ".join(f"end{i}" for i in range(10)), " ".join(f"more{i}" for i in range(9))
    texts = [f"a\n{LONG}", f"b\n{LONG}\n{short}\n\n{more}\nc", f"d\n{short}\n{LONG}\n{short}\n\n{more}\ne", f"f\n{short}\n{more}"]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id")
    assert [r.text for r in got.collect()] == [texts[0], f"b\n{short}\n\n{more}\nc", f"d\n{short}\ne", texts[3]]


def test_cut_lines_equal_a_plain_search(spark):
    rng = np.random.default_rng(7)
    lines = [" ".join(f"w{i}" for _ in range(n)) for i, n in enumerate([1, 2, 3, 5, 8, 13])]
    texts = [[int(x) for x in rng.integers(0, len(lines), rng.integers(1, 16))] for _ in range(120)]
    want, seen = [], set()
    for text in texts:
        runs = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if sum(len(lines[x].split()) for x in text[a:b]) >= 15]
        cut, own = set(), set()
        for a, b in runs:  # shorter runs from earlier starts come first
            if tuple(text[a:b]) in seen | own:
                cut |= {*range(a, b)}
            own.add(tuple(text[a:b]))
        seen |= own
        want.append("\n".join(lines[x] for i, x in enumerate(text) if i not in cut))
    docs = spark.createDataFrame([(i, "\n".join(lines[x] for x in t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert [r.text for r in line_dedup.drop_repeated_lines(docs, 15).orderBy("doc_id").collect()] == want


def test_tokens_equal_the_tokenizer_library(docs, empty):
    with open(bpe.default_ranks(), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.encode_documents(docs, bpe.default_ranks(), with_ids=True).where("doc_id is not null").collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert bpe.encode_documents(empty, bpe.default_ranks()).count() == 0


def test_token_files_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in [(None, "no id"), *enumerate(TEXTS), (7, LONG)]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.stored_documents(docs, path).orderBy("start").collect()] == want
    assert token_files.stored_documents(empty, path).count() == 0


def test_words_are_encoded_as_in_their_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "a ~ b~c ~~ <|endoftext|> x<|startoftext|>y it's.~ \t \x00 \u0301e ΣΑΣ end"  # made up for the test
    with open(path, encoding="utf-8") as file:
        words = token_files.Words(file.read())
    words.learn(token_files.split(text))
    got = b"".join(words.known[w] for w in token_files.split(text))
    assert np.frombuffer(got, np.uint32).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_texts_are_encoded_as_a_whole_and_their_words_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Word word, WORD.\tword### (word) <|ENDOFTEXT|> <|endoftext|>! x<|endoftext|>", "", " \n", "H\u0331, É! E\u0301. İI; it's it' 12%. ~a~ a~ word\u00a0word\x0bword",
             "日本, ΣΑΣ. \u0338 >\u0338 ß. ×, a×. \x00 \x1c."]  # made up for the test
    with open(path, encoding="utf-8") as file:
        words = token_files.Words(file.read())
    library = Tokenizer.from_file(path)
    want = [[*library.encode(t, add_special_tokens=False).ids, token_files.END_ID] for t in texts]
    assert [np.frombuffer(b, np.uint32).tolist() for b in words.encode_texts(pa.array(texts))] == want
    assert words.encode_texts(pa.array([], pa.string())) == []
    words.known.clear()
    words.encode_texts(pa.array(["Word word, WORD. word###"]))
    assert set(words.known) == {"word", "", ",", ".", "###"}


def test_code_lengths_are_limited():
    lengths = token_files.code_lengths(np.array([0, *(2**i for i in range(30))]))
    assert lengths.max() == token_files.MAX_BITS and lengths[0] == 0
    assert sum(2.0 ** -lengths[lengths > 0]) == 1


@pytest.mark.parametrize("count", [1, token_files.STRIDE, token_files.CODES_AT_ONCE, 3 * token_files.CODES_AT_ONCE + 5])
def test_packed_ids_are_read_back(count):
    ids = np.random.default_rng(3).geometric(0.01, count).astype(np.uint32)
    lengths = token_files.code_lengths(np.bincount(ids))
    codes, *tables = token_files.canonical_codes(lengths)
    data, starts = token_files.pack(ids, codes, lengths)
    assert token_files.unpack(data, starts, count, *tables).tolist() == ids.tolist()


def test_mix_meets_targets(docs, empty, spark):
    rows = [(i, "w " * (i * 31 % 50), f"s{i % 5}", None, None) for i in range(4000)]
    got = mixing.mix_copies(spark.createDataFrame(rows, SCHEMA)).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("copies")).collect()
    assert all(abs(r.taken - r.target) <= 50 and r.copies <= 2 for r in got)
    assert mixing.mix_copies(docs).count() == docs.count() and mixing.mix_copies(empty).count() == 0


def test_toxicity_learns_and_handles_odd_rows(spark, docs, empty):
    rows = [(i, f"you are a {'stupid moron' if i % 3 == 0 else 'kind person'} number {i}", None, None, None) for i in range(600)]
    texts = spark.createDataFrame(rows, SCHEMA)
    labels = texts.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    got = toxicity.score_documents(texts, labels).where("held_out").collect()
    assert got and all(r.predicted == (r.doc_id % 3 == 0) for r in got)
    assert toxicity.score_documents(docs, labels.limit(0)).where("score = 0").count() == docs.count()
    assert toxicity.score_documents(empty, labels).count() == 0


def test_toxicity_learns_insults_of_any_language(spark):
    # Insults made up for the test, in words of no list.
    rude, kind = ["grolbig", "затупок", "vréluche"], ["sonnig", "добрый", "gentille"]
    rows = [(i, f"text {i} {(rude if i % 4 == 0 else kind)[i % 3]} und so weiter") for i in range(1200)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    got = toxicity.score_documents(texts, labels).where("held_out").collect()
    assert got and all(r.predicted == (r.doc_id % 4 == 0) for r in got)


def test_fingerprints(docs, empty):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert sorted(got) == list(range(len(TEXTS)))
    assert got[1].fingerprint == got[2].fingerprint == "" and got[2].near_next == 1
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(80)] + [(90, None), (91, [None]), (92, [float("nan")])]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 10 == 0)
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows[:80]}
    want = [(q, n + 1, v, -s) for q in range(0, 80, 10)
            for n, (s, v) in enumerate(sorted((-int(whole[q] @ x), v) for v, x in whole.items() if v != q)[:5])]
    assert sorted(map(tuple, got.collect())) == want


def test_language_model(docs, empty, spark):
    rows = [(1, "a b", None, None, None), (2, "a b", None, None, None), (3, "a c", None, None, None), (4, "a", None, None, None)]
    got = {r.doc_id: r.score for r in language_model.backoff_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[4] is None and got[1] == got[2] == pytest.approx(np.log(1 / 3)) and got[3] == pytest.approx(np.log(0.4 / 3))
    assert language_model.backoff_scores(docs).count() == docs.count() and language_model.backoff_scores(empty).count() == 0


def test_language_model_equals_plain_counts(spark):
    rng = np.random.default_rng(5)
    texts = [[f"w{int(w)}" for w in rng.zipf(1.5, rng.integers(0, 40)) % 200] for _ in range(300)]
    rows = [(i, " ".join(t), None, None, None) for i, t in enumerate(texts)]
    own = [Counter(zip(t, t[1:])) for t in texts]
    known, first, second = Counter(), Counter(), Counter()
    for pairs in own:
        known.update(pairs)
    for (a, b), n in known.items():
        first[a] += n
        second[b] += n

    def score(pairs, a, b):
        others = known[a, b] - pairs[a, b]
        return np.log(others / first[a] if others else 0.4 * second[b] / known.total())

    got = {r.doc_id: (r.pairs, r.score) for r in language_model.backoff_scores(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    for i, pairs in enumerate(own):
        n = pairs.total()
        want = sum(times * score(pairs, a, b) for (a, b), times in pairs.items()) / n if n else None
        assert got[i] == (n, want if want is None else pytest.approx(want))
