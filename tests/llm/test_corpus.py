"""Every corpus operator against plain Python, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatcast.llm import components, contamination, line_dedup, near_duplicates, packing, preferences, quality, queries, repeats, sharding, substrings, token_store, vector_search
from tests.llm import plain

DOCS = "doc_id long, text string, n_lines string, spans string, shard string, score string"


def made_up_texts():
    """Copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["The", "THE", "\u00e9t\u00e9", "x,"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(150), prose(60)
    texts = [None, "", " ", "\n\n", "one", "one", "One", " menu \t", "a  b   c\nd", prose(3000), base, base]
    for _ in range(20):
        own = base.split()
        for _ in range(rng.randrange(12)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own))
    texts += [prose(40) + " " + passage + "\nMENU\n" + prose(30) + "\n shared line" for _ in range(12)]
    texts += [passage[:200], passage + " " + passage, "\u00a0x\u2003 y"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns, whose names the operators also use for their own."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in texts], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer_path()


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repeated_lines(docs, texts):
    found = line_dedup.drop_repeated_lines(docs, min_docs=10)
    assert by_id(found.select("doc_id", "n_lines", "n_dropped", queries.text_digest())) == plain.repeated_lines(texts)
    first = line_dedup.drop_repeated_lines(docs, min_docs=10, keep_first=True)
    assert first.where(F.lower("text").contains("menu")).count() == 1


def test_repeated_passages(docs, texts):
    found = substrings.drop_repeated_passages(docs, window=20)
    assert by_id(found.select("doc_id", "n_words", "n_removed", queries.text_digest())) == plain.repeated_passages(texts)


def test_repeated_passages_gathered_in_small_portions(docs, texts, monkeypatch):
    monkeypatch.setattr(substrings, "GATHERED", 50)
    found = substrings.drop_repeated_passages(docs.coalesce(1), window=20)
    assert by_id(found.select("doc_id", "n_words", "n_removed", queries.text_digest())) == plain.repeated_passages(texts)


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates(docs, texts, words):
    found = near_duplicates.near_duplicate_groups(docs, words=words)
    assert {k: (n, c, k == c) for k, (n, c) in by_id(found).items()} == plain.near_duplicates(texts, words)
    assert near_duplicates.drop_near_duplicates(docs, words).count() == sum(x[2] for x in plain.near_duplicates(texts, words).values())


@pytest.mark.parametrize("guides", [0, 1, 3])
def test_near_duplicates_in_clusters_of_many_blocks(docs, texts, monkeypatch, guides):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "GUIDES", guides)
    found = near_duplicates.near_duplicate_groups(docs, words=4)
    assert {k: (n, c, k == c) for k, (n, c) in by_id(found).items()} == plain.near_duplicates(texts, 4)


def test_similar_sets_are_linked_through_others_and_through_known_groups():
    sets = [np.arange(start, start + 20, dtype=np.uint64) for start in (0, 4, 2, 40, 60, 42, 90)]
    links = near_duplicates.similar_links(np.arange(7), sets, 80)
    assert sorted(links) == [(1, 0), (2, 0), (5, 3)]  # 0 and 4 share 16 of 24, each shares 18 of 22 with 2
    links = near_duplicates.similar_links(np.array([0, 1, 2, 3, 0, 4, 4]), sets, 80)
    assert sorted(links) == [(1, 0), (2, 0), (4, 3)]


def test_signatures_under_the_threshold_share_a_bucket():
    rng = np.random.default_rng(4)
    one = rng.integers(0, 1 << 16, near_duplicates.SIGNATURE, np.uint16)
    for differences in range(near_duplicates.MOST_DIFFERENCES + 1):
        spread = [n % near_duplicates.CHUNKS * near_duplicates.CHUNK_SIZE + n // near_duplicates.CHUNKS for n in range(differences)]
        other = one.copy()
        other[spread] ^= 1
        a, b = near_duplicates.bucket_keys(np.stack([one, other]))
        assert (a == b).any()


def test_near_duplicates_stay_or_go_by_row(spark):
    base = [f"w{i}" for i in range(60)]
    near, other, third = " ".join(base[:-1]), " ".join(base[::-1]), " ".join(base[::2])
    rows = [(1, " ".join(base)), (2, near), (2, other), (2, None), (3, other), (4, third), (4, third), (None, third),
            (None, "without an id"), (None, "without an id"), (None, "Without an ID"), (5, ""), (5, "")]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "n int, doc_id long, text string").repartition(3)
    kept = [(r.doc_id, (r.text or "").lower()) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    expected = [(1, " ".join(base)), (2, other), (2, ""), (4, third), (None, "without an id"), (5, ""), (5, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(180, 230)] + [(7, 7)]  # a chain, a hub and a loop
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    smallest = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = components.connected_components(spark.createDataFrame(links + links[:50], "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted(smallest.items())


def test_contamination(spark, docs, texts):
    items = [(1, texts[-5][1]), (2, "One"), (3, None), (4, ""), (10, texts[9][1]), (11, "nowhere else"), (None, "w1")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain.contamination(texts, items)
    for block_bytes in (1 << 20, 4000):  # one block and several
        found = contamination.benchmark_matches(docs, bench, block_bytes=block_bytes)
        got = by_id(found.select("doc_id", "n_words", "n_hit", F.size("items"), F.sha2(F.array_join("items", ",").cast("binary"), 256), contamination.is_contaminated()))
        assert got == expected
    assert contamination.drop_contaminated(docs, bench).count() == sum(not x[4] for x in expected.values())


def test_longest_match_is_inside_one_item(spark):
    words = [f"w{i}" for i in range(100)]
    items = [(1, words[:30]), (2, words[30:70]), (3, ["so", "short"]), (4, words[70:])]
    texts = [(1, ["x", *words[:70], "y"]), (2, ["x", *words[35:60], *words[5:20]]), (3, ["is", "so", "short"]), (4, ["nothing"])]
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows], f"{name} long, text string")
    for block_bytes in (1 << 20, 100):  # one block and several
        found = contamination.benchmark_matches(frame(texts, "doc_id"), frame(items, "item_id"), block_bytes=block_bytes)
        assert by_id(found.select("doc_id", "n_hit", "longest_match", "longest_start", "longest_item", "item_start")) == {
            1: (70, 40, 31, "2", 0), 2: (40, 25, 1, "2", 5), 3: (2, 2, 1, "3", 0), 4: (0, 0, None, None, None)}


def test_token_store(docs, texts, tokenizer, tmp_path):
    from tokenizers import Tokenizer
    token_store.write_token_store(docs, f"file://{tmp_path}/store", tokenizer, end_id=2)
    asked = docs.select("doc_id").union(docs.sparkSession.range(1000, 1020).toDF("doc_id"))  # the latter are not in the store
    got, start = by_id(token_store.read_token_store(asked, f"file://{tmp_path}/store")), 0
    for i, ids in plain.token_ids(texts, Tokenizer.from_file(tokenizer), 2).items():
        assert (got[i][0], np.frombuffer(got[i][1], "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert len(got) == len(texts)


def test_key_index():
    keys = np.random.default_rng(0).integers(0, 1 << 62, 5000).astype(np.uint64)
    index = token_store.KeyIndex.build(keys)
    assert sorted(index.find(keys)) == list(range(5000))
    assert (index.find(keys + np.uint64(1 << 62)) == -1).all()


def test_packing(docs, texts, tokenizer):
    from tokenizers import Tokenizer
    expected, got = plain.token_ids(texts, Tokenizer.from_file(tokenizer), 1), {}
    rows = packing.pack_by_length(docs, tokenizer, end_id=1, longest=256).orderBy("doc_id", "start").collect()
    for r in rows:
        assert r.length <= 256 and r.length & (r.length - 1) == 0 and r.start == len(got.setdefault(r.doc_id, []))
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == expected and len({r.sequence_id for r in rows}) == len(rows)


def test_packed_sequences_come_in_buckets(spark, tokenizer):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('some words ', cast(id as int)) as text").repartition(4)
    rows = packing.pack_by_length(docs, tokenizer, end_id=1, longest=64).select("length", F.spark_partition_id().alias("part")).collect()
    runs = [r for n, r in enumerate(rows) if not n or r != rows[n - 1]]
    assert len(runs) == len({r.length for r in rows}) == 7


def test_sharding(docs, texts, tmp_path):
    rows = sharding.write_shuffled_shards(docs, f"file://{tmp_path}/a", shards=7, seed=5).collect()
    places = {(r.shard, r.slot): (r.doc_id, r.text) for r in rows}
    assert sorted(places.values(), key=lambda x: x[0]) == texts
    sizes = [len([1 for s, _ in places if s == shard]) for shard in range(7)]
    assert max(sizes) - min(sizes) <= 1 and all((s, n) in places for s in range(7) for n in range(sizes[s]))
    again = sharding.write_shuffled_shards(docs.repartition(5), f"file://{tmp_path}/b", shards=7, seed=5).collect()
    assert {(r.shard, r.slot): (r.doc_id, r.text) for r in again} == places


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)]) for i in range(400)]
    rows = [(i, rows[7][1]) if i % 3 == 0 else (i, v) for i, v in rows]  # a third are copies
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (450, [float("inf")] * 6), (500, [1.0])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.largest_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()} == plain.nearest(rows)
    few = vectors.where("vec_id < 3")
    assert vector_search.largest_products(few, few, k=5).count() == 6


def test_vector_search_with_queries_in_parts(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_COMPONENTS", 12)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, size=4)]) for i in range(0, 600, 10)]  # many equal scores
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.largest_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()} == plain.nearest(rows)
    assert vector_search.largest_products(vectors.limit(0), vectors).isEmpty()
    assert vector_search.largest_products(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_vector_search_keeps_large_components(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    rows = [(0, [1.0, 0.5]), (1, [600000.0, 0.0]), (2, [2.0, 0.0]), (3, [-5e6, 1.0]), (50, [5e6, -1.0])]
    vectors = vector_search.whole_vectors(frame(rows))
    got = vector_search.largest_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()} == plain.nearest(rows)
    with pytest.raises(Exception, match="could exceed 64 bits: 7"):
        vector_search.whole_vectors(frame([(7, [1e9])])).collect()


def test_vector_search_with_odd_ids(spark):
    rows = [(None, [9.0]), (0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [3.0]), (2, [-3.0])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1)
    found = vector_search.largest_products(vectors.where("vec_id = 0 or vec_id is null"), vectors, k=5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, -3)]


def test_columns_may_have_any_name(spark, texts, tmp_path):
    names = ["_row", "_hash", "_TIE", "bucket", "place", "doc", "a.b", "line", "_lines", "Spans", "id", "set_id"]
    plain_docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs = plain_docs.select("doc_id", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names), "text")
    kept = [n for n in names if n != "Spans"]
    for operator in (line_dedup.drop_repeated_lines, substrings.drop_repeated_passages, near_duplicates.drop_near_duplicates,
                     lambda d: sharding.write_shuffled_shards(d, f"file://{tmp_path}/{len(d.columns)}", 3)):
        found, expected = operator(docs), operator(plain_docs)
        assert by_id(found.select("doc_id", "text")) == by_id(expected.select("doc_id", "text"))
        assert all(r[n] == f"{n}{r.doc_id}" for r in found.select("doc_id", *(F.col(f"`{n}`") for n in kept)).collect() for n in kept)
        assert len({c.lower() for c in found.columns}) == len(found.columns)


def test_quality_model(spark):
    good = [(i, f"a calm line of text number {i}") for i in range(60)]
    bad = [(100 + i, f"BUY!! NOW!! {i}$$$") for i in range(60)]
    docs = spark.createDataFrame([*good, *bad, (300, None), (301, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality")).where("doc_id % 3 <> 0 and doc_id < 300")
    scores = by_id(quality.score_quality(docs, quality.train_quality_model(docs, labels)).select("doc_id", "score"))
    assert all((scores[i][0] >= 0.5) == (i < 100) for i, _ in good + bad)
    assert scores[300] == scores[301] and 0 <= scores[300][0] <= 1


def test_preferences(spark):
    turn = "array<struct<role:string,text:string>>"
    shared = [("user", "hi"), ("assistant", None)]
    pairs = [(1, shared + [("user", "x")], shared + [("assistant", "y<|im_end|>")], "p"), (2, shared, shared, "p"), (3, None, shared, "p"),
             (4, shared, shared[:1], "p"), (5, [], [], "p"), (6, [(None, "z")], [("user", "z")], "p")]
    rows = {r.id: r for r in preferences.format_preferences(spark.createDataFrame(pairs, f"id int, chosen {turn}, rejected {turn}, prompt string")).collect()}
    join = lambda segments, trained=False: "".join(s.text for s in segments if s.train or not trained)
    assert {i: r.n_prompt_turns for i, r in rows.items()} == {1: 2, 2: 2, 3: 0, 4: 1, 5: 0, 6: 0}
    assert rows[1].prompt == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert join(rows[1].chosen) == "<|im_start|>user\nx<|im_end|>\n" and join(rows[1].chosen, True) == ""
    assert join(rows[1].rejected, True) == "y< |im_end|><|im_end|>"
    assert rows[2].chosen == rows[2].rejected == rows[3].chosen == rows[4].rejected == []
    assert join(rows[4].chosen) == "<|im_start|>assistant\n<|im_end|>\n"


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None), (None, "a b"), (7, "same text"), (7, "same text")]])
def test_empty_tables_null_ids_and_repeated_rows(spark, rows, tokenizer, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    n = len(rows)
    assert line_dedup.drop_repeated_lines(docs).count() == n
    assert substrings.drop_repeated_passages(docs).count() == n
    assert near_duplicates.near_duplicate_groups(docs).count() == n
    assert contamination.benchmark_matches(docs, bench).count() == n
    assert sharding.write_shuffled_shards(docs, f"file://{tmp_path}/s", 3).count() == n
    assert packing.pack_by_length(docs, tokenizer, 1).select("sequence_id").distinct().count() >= n
    token_store.write_token_store(docs, f"file://{tmp_path}/t", tokenizer, 2)
    assert token_store.read_token_store(docs, f"file://{tmp_path}/t").count() == n
    empty = docs.select("doc_id", F.lit(1).alias("quality")).limit(0)
    assert quality.score_quality(docs, quality.train_quality_model(docs, empty)).count() == n


def test_filters_of_repeats_grow_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "LEAST_BITS", 10)
    docs = spark.createDataFrame([("x" * 6000,), (None,)], "text string")
    found = [repeats.bits_for(df, 32) for df in (docs.limit(0), docs, docs.union(docs), docs.crossJoin(spark.range(1000)))]
    assert found == [10, 11, 12, 21]
