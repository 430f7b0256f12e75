"""Main text of pages, whitening and resampling, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicstar.llm import main_text, resampling, whitening

STORY = "The keeper of the lighthouse wrote down every ship that passed, and he never missed one."


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><script>if (a < b) x('</p>')</script></head><body>{body}</body></html>"


# Made-up pages with their main text.
PAGES = [
    (page(f"<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Light &amp; sea</h1><p>{STORY}<br>New\n line"
          f"<aside>Read this too</aside><form>Sign up</form><div class='ad'>Buy</div><p>A&nbsp;&lt; B < C</p>"
          f"<section id=comments><article class=comment>{STORY * 5}</article></section></article><footer>&copy; us</footer>"),
     f"Light & sea\n\n{STORY} New line\n\nA < B < C"),
    (page(f"<header><h1>The Site</h1></header><div class=menu><a href=/>Home</a></div><div id=content><h2>Ships</h2>"
          f"<p>{STORY}</p><ul><li>one<li>two</ul><p>{STORY}</p></div><div class='right sidebar'>{STORY}</div>"
          f"<div class='cookie-notice'>{STORY}</div><div>About us</div>"),
     f"Ships\n\n{STORY}\n\none\n\ntwo\n\n{STORY}"),
    (page(f"<div class='post has-comments'><p>{STORY}</p></div><!-- <p>no</p> -->"), STORY),
    (page("<ul>" + "<li><a href=x>Link</a></li>" * 9 + "</ul>" + f"<p title='a > b'>{STORY}</p>"), STORY),
    ("<article><p>cut <b>off", "cut off"), ("plain &amp text", "plain & text"), (page("<nav>x</nav>"), ""), ("", ""), (None, ""),
    ("<p>" + "word " * 50_000, ("word " * 50_000).strip()),
]


def test_main_text(spark):
    rows = [(k, source, "u") for k, (source, _) in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    found = main_text.extract_main_text(pages, main_text.learn_scores(pages))
    assert found.columns == ["page_id", "text", "n_chars"]
    assert sorted(map(tuple, found.collect())) == sorted([(k, text, len(text)) for k, (_, text) in enumerate(PAGES)] * 2)
    empty = pages.limit(0)
    assert main_text.extract_main_text(empty, main_text.learn_scores(empty)).collect() == []


def test_scores_follow_marked_articles(spark):
    pages = spark.createDataFrame([(page(f"<div><b>x</b>{STORY}</div><article><p>{STORY}</p></article>"),)] * 40, "html string")
    scores = main_text.learn_scores(pages)
    assert scores.of_kind["div"] < scores.of_kind["p"] < 0 < scores.of_kind["word 1"] < scores.of_kind["word 5"]


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(60, 40)), np.diag([3.0, 3, 3, 1, 0]), np.ones((4, 1)), np.zeros((3, 3)),
    np.random.default_rng(2).normal(size=(30, 2)) @ np.ones((2, 6)),
    np.random.default_rng(3).normal(size=(50, 20)) * 10.0 ** -np.arange(20)], ids=str)
def test_leading_directions_are_singular_vectors(matrix):
    factor = np.linalg.qr(np.concatenate([matrix, np.zeros((matrix.shape[1],) * 2)]), mode="r")
    values, vectors = whitening.leading_directions(factor, 4)
    expected = np.linalg.svd(factor, compute_uv=False)[:4] ** 2
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-25)
    used = vectors[:, values > 0]
    assert np.isnan(vectors[:, values == 0]).all()
    assert np.allclose(used.T @ used, np.eye(used.shape[1]), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ used), used * values[values > 0], atol=1e-12 * expected[0])


def test_whitening_matches_an_eigensolver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 2)
    rng = np.random.default_rng(5)
    vectors = [(k, row.tolist(), "x") for k, row in enumerate(rng.normal(size=(80, 7)) * [5, 4, 3, 2, 1, 1, 1])]
    odd = [(90, None, "x"), (91, [1.0] * 6 + [None], "x"), (92, [1.0] * 6 + [float("inf")], "x"), (93, [1.0], "x"), (94, [], "x")]
    rows = whitening.whole_rows(spark.createDataFrame(
        vectors + vectors[:30] + odd + [(None, *vectors[0][1:])], "vec_id bigint, embedding array<double>, x string").repartition(5))
    model = whitening.fit_whitening(rows)
    whole = np.array([np.floor(256 * np.array(v)) for _, v, _ in vectors])
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (whole - whole.mean(axis=0)) @ directions / np.sqrt(values)
    signs = np.sign((model.directions * directions).sum(axis=0))
    found = whitening.whiten(rows, model).collect()
    assert sorted(r.vec_id for r in found if r.vec_id is not None) == sorted([*range(80), *range(30)])
    for row in found:
        k = row.vec_id or 0
        assert np.allclose(np.array(row.whitened) * signs, expected[k], atol=1e-10)
        assert row.deviation == sum((80 * int(x) - int(s)) ** 2 for x, s in zip(whole[k], whole.sum(axis=0)))
    assert np.allclose(model.explained, values / np.cov(whole.T, bias=True).trace(), rtol=1e-10)
    assert model.identity_error < 1e-10


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    rows = whitening.whole_rows(same)
    assert [tuple(r) for r in whitening.whiten(rows, whitening.fit_whitening(rows)).collect()] == [
        (1, 0, [None, None]), (2, 0, [None, None])]
    none = whitening.whole_rows(same.limit(0))
    assert whitening.whiten(none, whitening.fit_whitening(none)).collect() == []


def test_deviations_beyond_64_bits():
    model = whitening.Whitening(10 ** 9, [5 * 10 ** 11], [], np.zeros((1, 0)))
    assert model.deviations(np.array([[7000]])) == [(7000 * 10 ** 9 - 5 * 10 ** 11) ** 2]


def test_checksums_of_joined_texts():
    rng = random.Random(3)
    parts = [(rng.randbytes(rng.randrange(9)), rng.randbytes(size)) for size in (0, 1, 2, 7, 255, 256, 70_001)]
    joined = resampling.joined_checksums(*(np.array([zlib.crc32(p[k]) for p in parts], np.uint32) for k in (0, 1)),
                                         np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_runs_of_a_slice_are_those_of_its_rows():
    texts = pa.array([f"Word{k} of {k % 7} ships" for k in range(300)])
    part = resampling.run_buckets(texts.slice(200, 50), 1000)
    alone = resampling.run_buckets(pa.array(texts.slice(200, 50).to_pylist()), 1000)
    assert [a.tolist() for a in part] == [a.tolist() for a in alone] and len(part[0]) == 200


def test_resampling_matches_brute_force(spark):
    rng = random.Random(8)
    words = ["Sea", "ship", "ÉTÉ", "été", "naïve", "42", "x" * 300, "𝒳", "light"]
    texts = [rng.choice([" ", "-", "\n", "\0"]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(90)]
    texts += [None, "", " ... ", "ship " * 50_000, texts[0], texts[0]]
    docs = [(k, text, "x") for k, text in enumerate(texts)] + [(None, texts[0], "x")]
    target = ["ship light ship light sea", None, "", "42 ships"]

    def runs(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(found), [zlib.crc32(run.encode()) % 500 for run in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    s, t = Counter(b for _, x, _ in docs for b in runs(x)[1]), Counter(b for x in target for b in runs(x)[1])
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    rows = []
    for key, text, _ in docs:
        count, buckets = runs(text)
        weight = sum(gains[b] for b in buckets) // len(buckets) if buckets else 0
        digits = hashlib.sha256(f"3:{'' if key is None else key}".encode()).hexdigest()[:8]
        score = weight + math.floor(-1000 * math.log(-math.log((int(digits, 16) + 0.5) / 2 ** 32)))
        rows.append((key, count, len(buckets), weight, score))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    ranks = {r: k + 1 for k, r in enumerate(long[:40 * len(long) // 100])}
    found = resampling.resample(
        spark.createDataFrame(docs, "doc_id bigint, text string, rank string").repartition(4),
        spark.createDataFrame([(x,) for x in target], "text string"), percent=40, seed=3, buckets=500).collect()
    assert {tuple(r) for r in found} == {(*r, ranks.get(r)) for r in rows} and len(found) == len(rows)
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert resampling.resample(none, none).collect() == []
