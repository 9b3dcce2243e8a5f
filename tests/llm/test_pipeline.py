"""The corpus pipeline and the queries over whole tables, on rows made up for the test."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flatcast.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean prose, copies of it, junk, a common line and a copied benchmark item."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("aeiou" if i % 2 else "bdklmnrst") for i in range(rng.randrange(2, 9))) for _ in range(n))
    clean = [prose(80) + "\nmenu home about\n" + prose(60) for _ in range(60)]
    item = prose(40)
    texts = [*clean, *clean[:5], clean[7] + " more", *(f"BUY!!! NOW $$$ {i} FREE!!! $$$ CLICK " * 9 for i in range(40)), prose(30) + " " + item, None, "", "one"]
    base = str(tmp_path_factory.mktemp("tables"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    write("documents", [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, int("$$$" not in (t or "")), 0) for i, t in enumerate(texts)], "doc_id long, quality int, toxic int")
    write("benchmark", [("q1", item)], "item_id string, text string")
    return base, texts


def test_each_stage_does_its_part(spark, folder):
    base, texts = folder
    docs, left = queries.table(spark, base, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stage(spark, docs, base).cache()
        assert docs.columns == before
        left[name] = {r.doc_id: r for r in docs.collect()}
    junk = {i for i, t in enumerate(texts) if "$$$" in (t or "")}
    assert set(range(60)) <= left["quality"].keys() and not junk & left["quality"].keys()
    assert all("menu home" not in (r.text or "") and r.n_chars in (None, len(r.text or "")) for r in left["repeated lines"].values())
    assert set(range(60)) <= left["near duplicates"].keys() and not {60, 61, 62, 63, 64, 65} & left["near duplicates"].keys()
    assert left["near duplicates"].keys() - left["benchmark copies"].keys() == {106}
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left["benchmark copies"].keys()


def test_digests_of_whole_tables(spark, folder):
    from tokenizers import Tokenizer
    base, texts = folder
    encoder = Tokenizer.from_file(queries.tokenizer_path())
    ids = lambda text, end: np.array([*encoder.encode(text or "", add_special_tokens=False).ids, end], "<u4")
    start = 0
    stored = {r.doc_id: r for r in queries.stored_token_ids(spark, base).collect()}
    pieces = queries.packed_sequences(spark, base).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        own = ids(text, 2)
        assert tuple(stored[i])[1:] == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
        own = ids(text, 1)
        for p in (p for p in pieces if p.doc_id == i):
            assert p.ids_crc32 == zlib.crc32(own[p.start:p.start + p.length].tobytes()) and p.doc_tokens == len(own)
    shards = {r.doc_id: r for r in queries.shuffled_shards(spark, base).collect()}
    assert all((shards[i].size, shards[i].text_crc32) == (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts))
    kept = {r.doc_id: r.kept_sha256 for r in queries.documents_without_repeated_lines(spark, base).collect()}
    assert kept[0] == hashlib.sha256(texts[0].replace("\nmenu home about", "").encode()).hexdigest()
    quality = queries.document_quality(spark, base).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == int(r.score >= 0.5) for r in quality)
    assert queries.source_mixture(spark, base).where(F.col("taken") > 3 * F.col("size")).isEmpty()
