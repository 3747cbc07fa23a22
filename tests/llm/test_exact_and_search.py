"""Exact copies, ranked search and token alignment against brute force, on small made-up rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from demandgrid.llm import alignment, search
from demandgrid.llm.alignment import align_tokens, byte_characters, merge_path
from demandgrid.llm.exact import exact_copies, text_digest, track_copies

SCHEMA = "doc_id long, text string, digest string, score int, row string, n_a string"


def corpus():
    """Texts of few words, so that many terms and whole texts repeat."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Red", "blue", "été", "tin-foil", "x2", "the", "The"]) for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    texts += [None, "", "", "  ", "!?", "ＡＢ ﬁ", "▁ x", " lead", "<|endoftext|> </s>", "the " * 4000, "a\r\n\tb  ", "é" * 3000, texts[0], texts[0]]
    return [(i, t, "d", i, "r", "n") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def groups_of(rows):
    ids = defaultdict(list)
    for i, text, *_ in rows:
        ids[text or ""].append(i)
    return sorted((i, max(ids[t or ""]), len(ids[t or ""]), i == max(ids[t or ""])) for i, t, *_ in rows)


@pytest.mark.parametrize("digest", [text_digest, lambda text: F.length(text).cast("string")], ids=["sha256", "colliding"])
def test_copies_are_found_whenever_they_arrive(spark, docs, scratch_dir, digest):
    source, out = os.path.join(scratch_dir, "documents"), os.path.join(scratch_dir, "state")
    docs.where("doc_id % 3 > 0").repartition(3).write.parquet(source)
    track_copies(spark, source, out, digest, files_per_batch=1)
    docs.where("doc_id % 3 = 0").write.mode("append").parquet(source)
    track_copies(spark, source, out, digest)
    track_copies(spark, source, out, digest)
    found = exact_copies(spark, source, out, digest)
    assert sorted(tuple(r)[:4] for r in found.collect()) == groups_of(corpus())


def test_repeated_rows_and_empty_tables_of_copies(spark, docs, scratch_dir):
    repeated = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a")], "doc_id long, text string")
    for name, rows in {"empty": docs.limit(0), "repeated": repeated}.items():
        source, out = os.path.join(scratch_dir, name), os.path.join(scratch_dir, name + "-state")
        rows.coalesce(1).write.parquet(source)
        track_copies(spark, source, out)
        found = exact_copies(spark, source, out).collect()
        if name == "empty":
            assert found == []
        else:
            assert [(r["keep_id"], r["group_size"]) for r in found] == [(5, 3)] * 3
            assert sum(r["kept"] for r in found) == 1


def ranked(rows, items, k):
    """All scores, worked out one by one."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(word.findall((text or "").encode().lower().decode()))

    held = [(i, terms(t)) for i, t, *_ in rows]
    n_docs, n_all = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, tf in held:
            m = 100 - 75 + 75 * sum(tf.values()) * n_docs // n_all
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms(text)}
            score = sum(n * weights[t] * (1000000000 * tf[t] // (1000 * tf[t] + 8 * m)) for t, n in terms(text).items() if t in tf)
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    items = [(1, "The red tin"), (2, None), (3, "nowhere"), (4, "été été x2 FOIL blue"), (5, "ÉTÉ"), (6, "the")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = ranked(corpus(), items, 10)
    assert sorted(map(tuple, search.ranked_documents(docs, table).collect())) == expected
    for name, value in {"BUCKET": 8, "FIRST": 20, "ITEMS_AT_ONCE": 2}.items():
        monkeypatch.setattr(search, name, value)
    assert sorted(map(tuple, search.ranked_documents(docs, table).collect())) == expected
    assert search.ranked_documents(docs.limit(0), table).count() == 0
    assert search.ranked_documents(docs, table.limit(0)).count() == 0


def test_buckets_and_bounds_lose_no_document():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sizes = rng.integers(1, 9, 40)
        terms = np.concatenate([np.sort(rng.choice(12, s, replace=False)) for s in sizes])
        impacts = rng.integers(1, 1000, len(terms))
        stops = np.cumsum(sizes)
        lengths = np.sqrt([float((impacts[a:b] ** 2).sum()) for a, b in zip(stops - sizes, stops)])
        places = rng.choice(12, 7, replace=False)
        weights = np.sort(rng.integers(1, 500, 7))[::-1]
        own = dict(zip(places.tolist(), weights.tolist()))
        exact = [sum(own.get(t, 0) * i for t, i in zip(terms[a:b].tolist(), impacts[a:b].tolist())) for a, b in zip(stops - sizes, stops)]
        best = search.Best(5, 0)
        order = np.argsort(-lengths, kind="stable")
        for rows in np.split(order, 4):
            parts = [np.concatenate([v[stops[r] - sizes[r] : stops[r]] for r in rows]) for v in (terms, impacts)]
            search.Bucket(rows, lengths[rows], sizes[rows], *parts).search(places, weights, best)
        assert best.scores.tolist() == sorted((s for s in exact if s), reverse=True)[:5]


def test_merge_path_is_a_merge():
    rng = np.random.default_rng(1)
    for piece in (1, 7, 128):
        for _ in range(60):
            a, b = (np.unique(rng.integers(0, 200, rng.integers(0, 150))) for _ in range(2))
            steps = [(a[i], 0, i) if took else (b[j], 1, j) for i, j, took in zip(*merge_path(a, b, piece))]
            assert steps == sorted([(x, 0, i) for i, x in enumerate(a)] + [(x, 1, j) for j, x in enumerate(b)])


def aligned(rows):
    """Two tokenizers' tokens walked through side by side."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters, found, counts = byte_characters(), {}, Counter()
    for key, text, *_ in rows:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(characters[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        links, groups = [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            spans = []
            for parts in (bytes_a, bytes_b):
                ends = np.cumsum([len(p) for p in parts]).tolist()
                spans.append(list(zip([0, *ends], ends)))
            i = j = start_i = start_j = 0
            while i < len(a):
                links.append((a[i], b[j]))
                end_a, end_b = spans[0][i][1], spans[1][j][1]
                i, j = i + (end_a <= end_b), j + (end_b <= end_a)
                if end_a == end_b:
                    groups.append(",".join(map(str, a[start_i:i])) + "|" + ",".join(map(str, b[start_j:j])))
                    start_i, start_j = i, j
        counts.update(links)
        found[key] = (len(a) * bool(links), len(b) * bool(links), len(groups), links, ";".join(groups))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return {
        key: (*n, len(links), groups, sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for key, (*n, links, groups) in found.items()
    }


def test_alignment_equals_a_walk_through_the_tokens(docs):
    found = align_tokens(docs)
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert found.columns == ["doc_id", "digest", "score", "row", *names]
    rows = {r["doc_id"]: tuple(r[n] for n in names) for r in found.collect()}
    expected = aligned(corpus())
    assert rows == expected
    digests = {r["doc_id"]: r["groups"] for r in align_tokens(docs, digest=True).collect()}
    assert digests == {key: hashlib.sha256(row[4].encode()).hexdigest() if row[4] else "" for key, row in expected.items()}
    assert align_tokens(docs.limit(0)).count() == 0


def test_aligned_blocks_are_dealt_to_more_tasks_as_they_grow_in_number(docs, monkeypatch):
    monkeypatch.setattr(alignment, "TASK_BLOCKS", 1, raising=False)
    found = align_tokens(docs.repartition(6, "doc_id"))
    assert found.select(F.spark_partition_id().alias("task")).distinct().count() > 1
