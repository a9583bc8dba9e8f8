"""Token counts, resampling and whitening on rows made up for these tests, against brute force."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from canopy.llm import resampling, token_counts, whitening
from tests.llm.test_text_operators import LONG, TEXTS, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
HARD = ["a" * 3000, " " * 900 + "x", "漢字かな交じり文" * 120, "😀é́▁ <s></s>" * 90, LONG.replace(" ", ""),
        "ab\n\n\n  \t" * 200, LONG * 3]


@pytest.mark.parametrize("size, overlap", [(400, 60), (1000, 8), (1 << 17, 256)])
def test_token_counts_equal_the_library(spark, size, overlap):
    from sentencepiece import SentencePieceProcessor

    coder = SentencePieceProcessor(model_file=MODEL)
    texts = [*TEXTS, *HARD, HARD[0]]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(7, LONG, 0, None), (7, LONG, 0, None),
                                                           (None, LONG, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, head string")
    found = token_counts.count_tokens(docs, MODEL, size=size, overlap=overlap).collect()
    wanted = [(i, len((t or "").encode()), len(coder.encode(t or ""))) for i, t, *_ in rows]
    assert Counter(map(tuple, found)) == Counter((*w, w[2] > 4096) for w in wanted)
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0


def test_parts_of_ordinary_text_meet_at_the_first_attempt(spark):
    docs = spark.createDataFrame([(1, LONG, len(LONG.encode()), len(LONG), 5)],
                                 "doc_id long, text string, n_bytes long, n_chars int, digest long")
    with open(MODEL, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    parts = token_counts._cut(docs, 500, 40)
    assert parts.count() == math.ceil(len(LONG) / 500)
    spliced = token_counts._splice(token_counts._encode_parts(parts, model, 40)).first()
    assert spliced["n_tokens"] == len(token_counts.Coder(model.value).encode(LONG))


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1)
                   for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    pick = random.Random(4)
    common = [prose(6, 50 + i) for i in range(5)]
    texts = [*TEXTS, "\n\n", "Ünï A1\nb\nÜNÏ c", "one\ntwo\n\nthree"] + [
        "\n".join(pick.choice([*common, prose(4, i), "", "x"]) for _ in range(9)) for i in range(60)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[30], 0), (None, texts[31], 0)]
    target = [common[0], common[1] + "\n" + prose(5, 7), None]
    buckets = 97
    corpus, aims = ([0] * buckets for _ in range(2))
    for counts, group in ((corpus, [r[1] for r in rows]), (aims, target)):
        for text in group:
            for f in features(text, longest)[1]:
                counts[zlib.crc32(f.encode()) % buckets] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + buckets)
                                        / ((s + 1) * (sum(aims) + buckets))))
             for s, t in zip(corpus, aims)]
    wanted = []
    for i, text, _ in rows:
        words, found = features(text, longest)
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        wanted.append((i, len(words), len(found), weight, score))
    able = sorted((r for r in wanted if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    ranks = {(r[0], r[4]): place + 1 for place, r in enumerate(able[:30 * len(able) // 100])}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int")
    weighed = resampling.weigh(docs, spark.createDataFrame([(t,) for t in target], "text string"),
                               longest, buckets)
    drawn = resampling.draw(weighed, 3, percent=30)
    assert ranks and Counter((r["doc_id"], r["n_words"], r["n_features"], r["weight"], r["score"],
                              r["rank"]) for r in drawn.collect()) == Counter(
        (*r, ranks.get((r[0], r[4]))) for r in wanted)


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, prose(30, 1))], "doc_id long, text string")
    assert resampling.draw(resampling.weigh(none, some), 2).count() == 0
    assert resampling.draw(resampling.weigh(some, none), 2, percent=100).first()["rank"] == 1


def test_whitening_equals_a_library_decomposition(spark):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(500, 12)) * np.r_[5, 5, 3, np.linspace(2, 0.1, 9)]) @ np.linalg.qr(
        rng.normal(size=(12, 12)))[0]
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v, "x") for i, v in enumerate([*values.astype("f4").tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")
    found = whitening.whiten(table).toPandas()
    x = np.floor(1024 * values.astype("f4").astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    e, v = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 500 * 8 and found.identity_error.max() < 1e-9
    by_row = found.pivot(index="vec_id", columns="component", values="whitened")
    for k in range(1, 9):
        own = centred @ v[:, -k] / np.sqrt(e[-k])
        assert min(np.abs(by_row[k] - own).max(), np.abs(by_row[k] + own).max()) < 1e-6
        assert np.allclose(found[found.component == k].explained, e[-k] / e.sum(), rtol=1e-9)
    exact = [sum((500 * int(a) - int(s)) ** 2 for a, s in zip(r, x.sum(axis=0))) for r in x]
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == exact


def test_whitening_of_degenerate_tables(spark):
    schema = "vec_id long, embedding array<float>"
    one = [0.5, 1.5, -2.0]
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, one), (2, one)], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, one), (2, [1.0, 3.0, -4.0])], schema)).collect()
    assert sorted(round(abs(r["whitened"]), 9) for r in line) == [1.0, 1.0]


@pytest.mark.parametrize("values", [[3, 3, 3, 1, 0], [1e-9, 5, 5, 5 + 1e-12, 2], [7], [2, 1]])
def test_components_of_close_eigenvalues_stay_orthogonal(values):
    base = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = base @ np.diag(values) @ base.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, len(values))
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values) * 10)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values) * 10)


def test_deviations_beyond_64_bits_are_null():
    steps = np.array([[1, 2], [1 << 39, 0], [11 << 26, 0]])
    assert whitening.exact_deviation(steps, 4, np.array([4, 8])) == [
        0, None, (4 * (11 << 26) - 4) ** 2 + 64]
