"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from civicstar.llm import blocks as blocks_of
from civicstar.llm import (bpe, decontaminate, near_copies, private_data, quality, secrets,
                           token_files, top_vectors, warc)

WORDS = ["river", "stone", "maps", "über", "ñandú", "it's", "green", "42", "of", "the", "a", "signal", "harbour"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) + str(rng.randrange(40)) for _ in range(words))


def documents(spark, texts, ids=None):
    """Texts with an extra column whose name the operators use themselves."""
    rows = [(i, t, "x") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row_key string")


ODD = [None, "", " \n ", "one", "one", "word " * 60_000, "𝒳 é　x"]


def test_near_copies_match_all_pairs(spark):
    base = [prose(k, 120) for k in range(12)]
    rng = random.Random(4)
    texts = list(ODD) + base
    for text in base[:6]:
        for _ in range(12):
            words = text.split(" ")
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = "edit" + str(rng.randrange(99))
            texts.append(" ".join(words))
    sets = [set(s.tolist()) for s in near_copies.document_sets(pa.array(texts, pa.string()), 3)]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_copies.near_copy_groups(documents(spark, texts), words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    kept = near_copies.without_near_copies(documents(spark, ["same words here", "same words here", None], [7, 7, 8]))
    assert sorted(r.doc_id for r in kept.collect()) == [7, 8]


def test_crowded_regions_lose_no_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "REGION_ROWS", 20)
    template = " ".join(f"t{k}" for k in range(84))
    # Every two filled-in templates share 80 of 100 shingles; every two of the others share 80 of 140.
    texts = [template + "".join(f" own{k}x{n}" for n in range(10 if k < 400 else 30)) for k in range(450)]
    found = near_copies.near_copy_groups(documents(spark, texts), words=5, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: 0 if k < 400 else k for k in range(450)}


def test_crowded_regions_are_sorted_deeper(spark, monkeypatch):
    """Sets that share a template but aren't alike part in deeper trees, and copies among them still meet."""
    monkeypatch.setattr(near_copies, "REGION_ROWS", 20)
    compared, deeper = [], []
    left_apart, deeper_regions = near_copies._left_apart, near_copies._deeper_regions
    monkeypatch.setattr(near_copies, "_deeper_regions", lambda sets, places: deeper.append(sets.count()) or deeper_regions(sets, places))
    monkeypatch.setattr(near_copies, "_left_apart", lambda crowded, tied: compared.append(crowded.count()) or left_apart(crowded, tied))
    template = " ".join(f"t{k}" for k in range(64))
    texts = [template + "".join(f" own{k}x{n}" for n in range(15)) for k in range(300)]
    texts += [text + " more" for text in texts[::10]]
    found = near_copies.near_copy_groups(documents(spark, texts), words=5, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k if k < 300 else (k - 300) * 10 for k in range(330)}
    # Of the rows that 130 trees make of 330 sets, few still share a long prefix with many others.
    assert deeper[0] > 200 and sum(compared) < 130 * 330 / 10


def test_long_prefixes_lose_no_pair():
    rng = np.random.default_rng(5)
    assert len(near_copies.long_prefixes(85)) == 130 and near_copies.long_prefixes(20) is None
    for percent in (80, 85, 95):
        places = near_copies.long_prefixes(percent)
        agree = rng.random((20_000, 256)) < percent / 100
        assert agree[:, places].all(axis=2).any(axis=1).mean() > 0.9998


def test_pairs_at_any_threshold_meet():
    assert near_copies.orders_for(85) == (16, 4)
    for percent in (5, 30, 50, 80, 85, 100):
        orders, depth = near_copies.orders_for(percent)
        assert (1 - (percent / 100) ** depth) ** orders <= 1e-5
        assert len(set(near_copies.order_keys(np.arange(256, dtype=np.uint64), orders, depth).tolist())) == orders


def test_large_clusters_meet_in_blocks(spark, monkeypatch):
    clusters = spark.createDataFrame([(k, 1, 10) for k in range(40)], "set_key bigint, root bigint, n_shingles bigint")
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 100)
    met = {}
    for row in near_copies._meetings(clusters).collect():
        met.setdefault(row.meeting, set()).add(row.set_key)
    assert len(met) > 1 and all(any({a, b} <= m for m in met.values()) for a in range(40) for b in range(a))


def testwanted_rows_are_found_whatever_their_bits(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "FILTER_WORDS", 4)
    rng = random.Random(8)
    keys = [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(400)]
    rows = spark.createDataFrame([(k, str(k)) for k in keys + keys[:5]], "row_key bigint, text string")
    wanted = spark.createDataFrame([(k, n) for n, k in enumerate(keys[:90])], "row_key bigint, set_key bigint")
    found = near_copies.wanted_rows(rows, wanted).collect()
    assert sorted((r["row_key"], r["text"], r["set_key"]) for r in found) == sorted(
        [(k, str(k), n) for n, k in enumerate(keys[:90])] + [(k, str(k), n) for n, k in enumerate(keys[:5])])


def test_encoding_matches_the_library(spark):
    import tiktoken

    ranks = bpe.read_ranks(bpe.default_ranks())
    library = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(" \t\n'stredvmlL1２é!.") for _ in range(30)) for _ in range(300)]
    found = bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text
    assert bpe.encode(documents(spark, []), ranks).count() == 0


def test_characters_have_the_classes_of_both_libraries():
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    classes = bpe.character_classes()
    for kind, pattern in ((bpe.SPACE, r"\s"), (bpe.LETTER, r"\p{L}"), (bpe.NUMBER, r"\p{N}")):
        split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        assert "".join(piece for piece, _ in split.pre_tokenize_str(text)) == "".join(
            c for c in text if classes[ord(c)] == kind)


def test_token_files_give_any_token(spark, scratch):
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 65_535, 65_536, 2 ** 31], 5000).astype(np.uint32)
    path = f"{scratch}/x.tokens"
    token_files.write_tokens(path, ids, pa.table({"doc_id": [1], "start": [0], "size": [5000]}))
    file = token_files.TokenFile(path)
    for first, end in ((0, 5000), (0, 0), (511, 513), (4999, 5000), (1024, 3000)):
        assert (file.read(first, end) == ids[first:end]).all()
    vocabulary = token_files.default_vocabulary()
    rows = token_files.read_token_files(token_files.write_token_files(documents(spark, ODD), vocabulary)).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == list(range(len(ODD)))
    assert [r.n_tokens for r in rows[:2]] == [1, 1] and rows[3].ids_crc32 == rows[4].ids_crc32


def test_salvage_goes_on_after_damage():
    records = [warc.build_record(f"urn:page:{k}", "http://x/", b"text %d " % k * 90, None, "2024-01-01T00:00:00Z")
               for k in range(5)]
    import gzip
    members = [gzip.compress(r) for r in records]
    for parts in (records, members):
        whole = bytearray(b"".join(parts))
        whole[len(parts[0]) + len(parts[1]) + len(parts[2]) // 2] ^= 255
        found = list(warc.salvage(pa.BufferReader(bytes(whole))))
        assert [f.get("record_id", "")[-1:] for f in found] == ["0", "1", "", "3", "4"]
        gap = found[2]
        assert (gap["start"], gap["end"]) == (len(parts[0]) + len(parts[1]), sum(map(len, parts[:3])))
        assert all(a["end"] == b["start"] for a, b in zip(found, found[1:]))
    assert list(warc.salvage(pa.BufferReader(b""))) == []


def test_equal_pages_are_stored_once(spark):
    pages = spark.createDataFrame([(1, "u", "é" * 600), (2, None, "é" * 600), (3, "u", "x"), (4, "u", "x"), (5, "u", None)],
                                  "page_id bigint, url string, html string")
    found = {r.record_id[9:]: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert found["1"].record_type == "revisit" and found["1"].refers_to == "urn:page:2"
    assert found["1"].payload_digest == found["2"].payload_digest == hashlib.sha1(("é" * 600).encode()).hexdigest()
    assert [found[str(k)].payload_bytes for k in range(1, 6)] == [1200, 1200, 1, 1, 0]
    assert {found[str(k)].record_type for k in (2, 3, 4, 5)} == {"response"}


def test_edited_benchmark_passages_are_found(spark):
    item = prose(99, 40)
    edited = item[:50].upper() + "x" + item[51:100] + item[102:]
    texts = ODD + [prose(1, 50), prose(2, 30) + edited + prose(3, 30), item]
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "short")], "item_id bigint, text string")
    found = decontaminate.benchmark_copies(documents(spark, texts), bench).collect()
    assert {r.doc_id for r in found} == {len(texts) - 2, len(texts) - 1} and {r.item_id for r in found} == {1}
    assert all(r.edits == 0 for r in found if r.doc_id == len(texts) - 1)
    assert decontaminate.without_benchmark(documents(spark, texts), bench).count() == len(texts) - 2


def test_excerpts_of_benchmark_items_are_found():
    for length in (150, 200, 201, 394, 1000):
        item = prose(length, 200)[:length]
        passages = decontaminate.Passages([(7, item)], 0.08)
        texts = [f"{prose(1, 20)} {item[k:k + 150]} {prose(2, 20)}" for k in range(0, length - 149, 7)]
        found = {row for row, *_ in decontaminate.find_passages(pa.array(texts), passages)}
        assert found == set(range(len(texts)))
        whole = list(decontaminate.find_passages(pa.array([item, prose(3, 200)]), passages))
        assert {row for row, *_ in whole} == {0} and min(c[2] for c in whole) == 0 and max(c[3] for c in whole) == length


def test_documents_are_read_once_for_all_blocks(spark, monkeypatch, capsys):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", 300)
    items = [prose(k, 30) for k in range(4)]
    docs, bench = documents(spark, [*items, prose(9, 30), None]), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert len(decontaminate.index_benchmark(bench, 0.08)) == 4
    found = decontaminate.benchmark_copies(docs, bench)
    assert len(found.collect()) == len(found.distinct().collect()) and {(r.doc_id, r.item_id) for r in found.collect()} == {
        (k, k) for k in range(4)}
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(docs, bench).collect()) == [4, 5]
    assert decontaminate.benchmark_copies(docs, bench.limit(0)).collect() == []


def test_blocks_hold_every_row_once(spark):
    rows = spark.range(1000).withColumn("size", F.col("id") % 7)
    blocks = [blocks_of.read_block(path) for path in blocks_of.write_blocks(
        rows, F.col("size"), 50, lambda block: (block["id"].to_pylist(), sum(block["size"].to_pylist())))]
    assert sorted(i for ids, _ in blocks for i in ids) == list(range(1000)) and max(size for _, size in blocks) <= 50


def test_quality_on_held_out_labels(spark):
    texts = [prose(k, 60) if k % 2 else " | ".join(prose(k, 60).upper().split()) for k in range(400)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(3, None), (None, 1)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[k] >= 0.7) == bool(k % 2) for k in range(300, 400))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts) + len(ODD)
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, unlabelled).collect()} == {0.5}


# Made-up strings that look like personal data and credentials.
PIECES = ["a@b.c", "@", ".", "_d", "-", "+1 (23", "4111 1111 1111 1111", "0", "1", "255.", "1.2.3.4", " ", "\n", "é", "token", "=",
          "secret", ":", "'", "API_KEY", "AKIA", "ABCDEFGHIJ0123456", "deadbeef", "0123456789abcdef", "(", ")", "+", "99"]


@pytest.mark.parametrize("find, kind, pattern", [
    (private_data.find_private_data, "email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    (secrets.find_secrets, "access", r"AKIA[A-Z0-9]{16,}"),
    (secrets.find_secrets, "hex", r"[0-9a-f]{24,}"),
])
def test_spans_match_python(spark, find, kind, pattern):
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choice(PIECES) for _ in range(rng.randrange(30))) for _ in range(400)]
    for row in find(documents(spark, texts)).collect():
        assert [(s.start, s.end) for s in row.spans if s.kind == kind] == [
            m.span() for m in re.finditer(pattern, texts[row.doc_id] or "")]


def test_trees_find_numbers_that_nothing_names(spark):
    # Made-up phone and order numbers. No fixed pattern finds a phone number without a plus sign.
    texts = [f"Please call 612-555-{k:04d} today" for k in range(300)]
    texts += [f"The order was 20{k:03d}-77{k:03d} as agreed" for k in range(300)]
    texts += ["She wrote 612-555-9876 on a note", "Nothing here but 20999-77888 again", None]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in private_data.find_private_data(documents(spark, texts)).collect()}
    assert found[600] == [("number", 10, 22)] and all(found[k] == [("number", 12, 24)] for k in range(300))
    assert not any(found[k] for k in [*range(300, 600), 601, 602])


def test_private_numbers_match_python(spark):
    def luhn(digits):
        return sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    # Made-up numbers.
    tests = {"ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15)}
    rng = random.Random(8)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (612) 555-0100", "10.0.0.255", "1.2.3.256", "0010.1.1.1", "+", ".", " ",
              " ", "-", "7", "x", "\n", "é𝒳", "+44 20 7946 0999", "5500005555555559"]
    texts = ODD + ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(600)]
    for row in private_data.find_private_data(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        for kind, (pattern, passes) in tests.items():
            assert [(s.start, s.end) for s in row.spans if s.kind == kind] == [
                m.span() for m in re.finditer(pattern, text) if passes(m[0])], (kind, text)


def test_assigned_secrets_match_python(spark):
    # Made-up credentials.
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rng = random.Random(9)
    pieces = ["password", "PassWd", "token", "api_key", "APIKEY", "secret", "=", ": ", " = ", '"', "'", "abc123", "x/+=", "hunter22", " ", "\n", "é"]
    texts = ODD + ["".join(rng.choice(pieces) for _ in range(rng.randrange(16))) for _ in range(600)]
    for row in secrets.find_secrets(documents(spark, texts)).collect():
        assert [(s.start, s.end) for s in row.spans if s.kind == "assign"] == [
            m.span() for m in re.finditer(pattern, texts[row.doc_id] or "", re.I | re.A) if len(m[2]) >= 6], texts[row.doc_id]


def test_trigram_queries_and_redaction(spark):
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [["aki", "kia"]]
    assert secrets.trigram_query("(passwd|token)=") == [["ass", "pas", "ssw", "swd", "wd="], ["en=", "ken", "oke", "tok"]]
    assert secrets.trigram_query("[0-9a-f]+") == secrets.trigram_query("(abc)?x") == []
    docs = documents(spark, ["my token=abcdef123 ends", "no secret", None])
    assert [r.text for r in secrets.without_secrets(docs).orderBy("doc_id").collect()] == [
        "my [ASSIGN] ends", "no secret", None]


def test_top_products_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 40)).round(1)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [])]
    data = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-int(whole[q] @ whole[k]), k) for k in range(300) if k != q)[:5]
        expected += [(q, n, k, -s) for n, (s, k) in enumerate(scores, 1)]
    for rows in (top_vectors.QUERY_ROWS, 2):
        monkeypatch.setattr(top_vectors, "QUERY_ROWS", rows)
        found = top_vectors.top_products(data, data.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
        assert [tuple(r) for r in found] == expected


def test_top_products_with_repeated_ids_and_large_numbers(spark):
    def search(rows):
        data = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
        return [(r.query_id, r.vec_id, int(r.score)) for r in
                top_vectors.top_products(data, data.filter("vec_id = 0"), scale=1).orderBy("query_id", "rank").collect()]

    # All rows of the query's id are better than the others.
    rows = [(0, [9.0] * 20)] * 8 + [(k, [1.0] * 20) for k in range(1, 8)] + [(7, [1.0] * 20)]
    assert search(rows) == [(0, k, 180) for k in range(1, 6)]
    large = 10.0 ** 12
    assert search([(0, [large, 1.0]), (1, [large, 1.0]), (2, [large, 2.0]), (3, [1e300, 0.0]), (4, [-large, 0.0])]) == [
        (0, 2, 10 ** 24 + 2), (0, 1, 10 ** 24 + 1), (0, 4, -10 ** 24)]


@pytest.mark.parametrize("kind", ["int", "string", "decimal(5,0)"])
def test_benchmark_ids_of_any_type(spark, kind):
    item = "the quick brown fox jumps over the lazy dog while seven wizards box"
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string").withColumn("item_id", F.col("item_id").cast(kind))
    found = decontaminate.benchmark_copies(documents(spark, ["a b", f"so {item} now"]), benchmark)
    assert [(r.doc_id, str(r.item_id)) for r in found.collect()] == [(1, "7")] and found.schema["item_id"].dataType.simpleString() == kind
