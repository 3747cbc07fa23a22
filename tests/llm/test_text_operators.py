"""Text operators on small made-up rows, odd ones included, against brute force and exact round trips."""

import gzip
import hashlib
import os
import random
import zlib
from datetime import datetime, timezone

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from demandgrid.llm import bpe, extraction, fingerprints, mixing, neighbours, simhash, warc
from demandgrid.llm.language import LanguageModel
from demandgrid.llm.toxicity import ToxicityModel

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, row string"


def words(rng, n, stock=3000):
    return [f"w{rng.randrange(stock)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated rows, nulls in every column, empty and long texts, and columns named like inner ones."""
    rng = random.Random(1)
    shared = words(rng, 70)
    texts = [" ".join(words(rng, n)) for n in (5, 40, 200, 6000)]
    texts += [" ".join(words(rng, 30) + shared + words(rng, 20)), " ".join(words(rng, 90) + shared), None, "", "  \n ", "é中 ß"]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[1], None, None, None, None, None)], DOCS)


def test_token_ids_equal_the_reference_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = bpe.Vocabulary.load(path)
    exact = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["", " ", "it's we'll 'tis", "a" * 900, "ab" * 400, "=-" * 300 + "x", "中文字" * 200, "x\r\n\n  y  "]
    texts += ["".join(rng.choice("'stmdrevl a1 \n\t!é中　") for _ in range(rng.randrange(40))) for _ in range(2000)]
    packed = vocabulary.encode_texts([None, *texts])
    assert packed[0] == b""
    for text, ids in zip(texts, packed[1:]):
        assert np.frombuffer(ids, "<u4").tolist() == exact.encode_ordinary(text)
        assert vocabulary.decode(ids).decode() == text


def test_patterns_that_cancel_out_in_polynomials_are_told_apart():
    """Two Thue-Morse strings have the same polynomial hash modulo 2^64, whatever its base."""
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    exact = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = [pattern, pattern.translate({97: "b", 98: "a"}), f"{pattern[:1024]} {pattern[1024:2048]}"]
    for text, ids in zip(texts, vocabulary.encode_texts([" ".join(texts), *texts])[1:]):
        assert np.frombuffer(ids, "<u4").tolist() == exact.encode_ordinary(text)
    assert vocabulary.decode(vocabulary.encode_texts([" ".join(texts)])[0]).decode() == " ".join(texts)


def test_mix_meets_targets_and_limits(spark, odd_docs):
    plan = mixing.mix_sources(odd_docs, mixing.cycled_weights(odd_docs), block_words=4, shard_words=1000)
    rows = plan.select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == odd_docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 4 * 8
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - sum(r["size"] for r in rows)) < 1e-6
    mixed = mixing.mixed_documents(plan)
    assert mixed.columns == odd_docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r["taken"] for r in rows)


def test_fingerprints_ignore_order_and_follow_edits(spark):
    # The sentences are made up.
    rows = [("One two.\nThree four.\nFive.", "Five.\nOne two.\nThree four.", "Six seven.", None)]
    a, b, c, n = (fingerprints.fingerprint(F.col(x)) for x in "abcn")
    both = fingerprints.fingerprint(F.concat_ws("\n", "a", "c"))
    row = spark.createDataFrame(rows, "a string, b string, c string, n string").select(
        a == b, a == c, fingerprints.insert(a, c) == both, fingerprints.delete(both, c) == a, fingerprints.likeness(a, b), n[0]
    ).first()
    assert list(row) == [True, False, True, True, 1.0, 0]


def test_likeness_of_texts_that_differ_by_many_parts(spark):
    texts = ["\n".join(map(str, range(n))) for n in (40_000, 20_000)]
    a, b = (fingerprints.fingerprint(F.col(x)) for x in "ab")
    row = spark.createDataFrame([texts], "a string, b string").select(fingerprints.likeness(a, b), fingerprints.likeness(b, a)).first()
    assert row[0] == row[1] == pytest.approx(2 / 3, abs=0.1)


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(150)]
    prints += [p ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))) for p in prints]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    expected = {(x, y) for x in signed for y in signed if x < y and ((x ^ y) & (2**64 - 1)).bit_count() <= 3}
    assert {(min(r), max(r)) for r in found} == expected
    kept = simhash.one_per_component(odd_docs).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1, 2, 3, 4, 5, 6, 9]
    assert simhash.one_per_component(odd_docs.limit(0)).count() == 0


def test_neighbours_reach_recall_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 16))
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0]), (2200, points[0].tolist())]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), list_rows=50).collect()
    ids = np.array([*range(1500), 2200])
    unit = np.vstack([points, points[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len(set(ids[np.argsort(-cosine)[:5]].tolist()) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hits / 150 >= 0.9
    assert {r["query_id"] for r in got} == {*range(0, 1500, 50), 2200}
    assert [r["vec_id"] for r in got if r["query_id"] == 2200 and r["rank"] == 1] == [0]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_index_of_clustered_vectors_compares_few_pairs():
    """At the ratio that finds the neighbours, clustered vectors need a fifth of all comparisons at most."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(500, 32))
    unit = neighbours._unit(centres[rng.integers(0, 500, 10_000)] + 0.5 * rng.normal(size=(10_000, 32)))
    centroids, sizes = neighbours.balanced_centroids(unit, 100, rng)
    assert sizes.sum() == len(unit) and sizes.max() <= 100
    graph = neighbours.CentroidGraph(centroids, rng)
    row, lists = graph.lists_of(unit, 2, 1.1)
    assert set(row) == set(range(len(unit)))
    queries = np.arange(0, len(unit), 50)
    asked, read = graph.lists_for(unit[queries], 32, 1.1)
    hits = compared = 0
    for i, query in enumerate(queries):
        candidates = row[np.isin(lists, read[asked == i])]
        compared += len(candidates)
        cosine = unit @ unit[query]
        cosine[query] = -2
        hits += len(set(np.argsort(-cosine)[:5]) & set(candidates))
    assert hits / (5 * len(queries)) >= 0.9
    assert compared <= len(queries) * len(unit) / 5


def test_centroid_walk_finds_what_a_scan_finds():
    """With more centroids than starting points, the walk has to follow links."""
    rng = np.random.default_rng(5)
    centroids = neighbours._unit(rng.normal(size=(6000, 12)))
    graph = neighbours.CentroidGraph(centroids, rng)
    asked = neighbours._unit(rng.normal(size=(200, 12)))
    found, distance = graph.nearest(asked, 4)
    exact = np.argsort(-(asked @ centroids.T), axis=1)[:, :4]
    assert np.mean([len(set(a) & set(b)) / 4 for a, b in zip(found, exact)]) > 0.9
    assert (np.diff(distance, axis=1) >= 0).all() and all(len(set(row)) == 4 for row in found)


def test_wide_search_compares_every_centroid_once():
    """Vectors without clusters need most lists, and a walk to them all takes far longer than one comparison each."""
    rng = np.random.default_rng(6)
    centroids = neighbours._unit(rng.normal(size=(3000, 12)))
    graph = neighbours.CentroidGraph(centroids, rng)
    graph.links = None
    asked = neighbours._unit(rng.normal(size=(50, 12)))
    found, distance = graph.nearest(asked, 2000)
    assert (found == np.argsort(-(asked @ centroids.T), axis=1, kind="stable")[:, :2000]).all()
    assert (np.diff(distance, axis=1) >= 0).all()


def test_neighbours_of_vectors_that_differ_only_in_length(spark):
    """A third and more of all vectors with one direction tie; the smallest ids are the nearest."""
    rows = [(i, [float(i + 1), 0.0]) for i in range(600)] + [(600 + i, [1.0, float(i + 1)]) for i in range(300)]
    table = spark.createDataFrame([*rows, (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id = 50"), list_rows=5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(i + 1, i, 1.0) for i in range(5)]


def test_archives_are_dated_in_utc(spark, scratch_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), os.path.join(scratch_dir, "a"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    content = spark.read.format("binaryFile").load(os.path.join(scratch_dir, "a")).first()["content"]
    text = gzip.decompress(content).decode()
    written = datetime.fromisoformat(text.partition("WARC-Date: ")[2].partition("\r")[0])
    assert abs((datetime.now(timezone.utc) - written).total_seconds()) < 600


def test_archives_store_repeats_once(spark, scratch_dir):
    long = "<p>" + "\r\n\r\nWARC/1.1 é" * 100
    rows = [(1, "u1", long), (2, None, long), (3, "u3", "short"), (4, "u4", "short"), (5, "u5", None), (None, "u6", "x")]
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    read = {r["page_id"]: r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in read.items() if r["refers_to"]} == {1: ("revisit", 2)}
    assert read[1]["payload_bytes"] == read[2]["payload_bytes"] == len(long.encode()) and read[5]["payload_bytes"] == 0


def test_main_text_leaves_out_what_surrounds_it():
    # The page is made up.
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Title</h1><p>First  &amp; best,<br>it goes on.<p>Of.
    <ul><li>one<li>two</ul><form>Search</form><script>var x="</p>"</script></article>
    <section id="comments"><article>Nice!</article></section><aside>More</aside><footer>(c)</footer></body></html>"""
    assert extraction.extract(page) == "Title\nFirst & best, it goes on.\nOf.\none\ntwo"
    assert [extraction.extract(p) for p in (None, "", "<![if x]>", "plain  text", "<p>")] == ["", "", "", "plain text", ""]


def test_main_text_keeps_everything_in_the_article():
    """Made-up layouts whose names or elements look like what surrounds an article."""
    text = "The market, as it was said, fell again; nobody knew why, and few asked. " * 3
    p, line = f"<p>{text}</p>", text.strip()
    headed = extraction.extract(f"<nav><a>Home</a></nav><article><div class='entry-header'><h1>Title</h1></div>{p}{p}</article>")
    assert headed == f"Title\n{line}\n{line}"
    section = extraction.extract(f"<article>{p}<section class='share-prices'>{p}</section>{p}{p}</article><div class=share><a>Send</a></div>")
    assert section == "\n".join([line] * 4)
    links = extraction.extract(f"<ul><li><a>Menu</a></li></ul><article>{p}<ul><li><a>One</a></li><li><a>Two</a></li></ul></article>")
    assert links == f"{line}\nOne\nTwo"
    cut = "<p>One sentence, cut <button>Copy</button>by a button <svg><text>x</text></svg>and <script>1</script>a script.</p>"
    assert extraction.extract(f"<article>{cut}{p}</article>") == f"One sentence, cut by a button and a script.\n{line}"
    assert extraction.extract(f"<article>{p}{p}<ol class='commentlist'><li>{p}</li></ol></article>") == f"{line}\n{line}"


def test_main_text_keeps_headline_and_lead_of_a_long_article():
    # The pages are made up.
    body = "".join(f"<p>Sentence {i}, and it goes on, long enough to count.</p>" for i in range(40))
    inside = extraction.extract(f"<article><h1>Title</h1><p>The lead, in a few words, says it all.</p><div class=body>{body}</div></article>")
    assert inside.startswith("Title\nThe lead, in a few words, says it all.\nSentence 0,") and inside.count("\n") == 41
    assert extraction.extract(f"<article><h1>Title</h1><div class=body>{body}</div></article>").startswith("Title\nSentence 0,")


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "with-menu", "comments-open", "widget", "share-page"])
def test_main_text_survives_the_name_of_its_wrapper(name):
    # The page is made up.
    text = "A sentence, and it goes on, long enough to count."
    page = f"<body><div class='{name}'><article class='post {name}'><p>{text}</p><p>{text}</p></article><div class=sidebar>More</div></div></body>"
    assert extraction.extract(page) == f"{text}\n{text}"


def test_models_learn_from_few_rows_and_take_odd_texts(spark):
    # Languages and insults are made up.
    rng = random.Random(5)
    stock = {"xa": ["laka", "mopa", "tira"], "yo": ["ströd", "vlänk", "grüm"]}
    rows = [(i, " ".join(rng.choice(stock[lang]) for _ in range(12)), lang) for i, lang in enumerate(["xa", "yo"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel.fit(docs)
    assert [model.predict(t)[0] for t in ("mopa laka tira", "grüm vlänk", None, "12 !")] == ["xa", "yo", "und", "und"]
    assert LanguageModel.fit(docs.limit(0)).predict("mopa") == ("und", 0.0)
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit(" zorgul"))).otherwise(F.col("text")))
    toxic = ToxicityModel.fit(marked, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    scores = toxic.scores(["laka zorgul mopa", "laka mopa", None, ""])
    assert scores[0] > 0.5 > max(scores[1:])
    assert ToxicityModel.fit(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))).scores(["a"]).tolist() == [0.5]


def test_each_archived_record_is_a_gzip_member(spark, scratch_dir):
    """Records can be unpacked one by one; only one of more than 8 MB takes further members."""
    html = ["", None, "é\0\r\n\r\n" * 400, "é\0\r\n\r\n" * 400, "<p>x</p>", "".join(map(str, range(2_900_000)))]
    path = os.path.join(scratch_dir, "members")
    pages = spark.createDataFrame([(i, f"u{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, path)
    members = []
    for row in spark.read.format("binaryFile").load(path).collect():
        rest = row["content"]
        while rest:
            member = zlib.decompressobj(31)
            members.append(member.decompress(rest))
            assert member.eof
            rest = member.unused_data
    assert sum(m.startswith(b"WARC/1.1\r\n") for m in members) == len(html)
    assert len(members) == len(html) + len(html[-1]) // (1 << 23)
    found = {r["page_id"]: r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert [found[i]["refers_to"] for i in range(len(html))] == [None, None, 3, None, None, None]
