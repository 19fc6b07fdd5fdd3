import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fianchetto.llm import byte_pairs, token_scan, token_store

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "s", "t", "re", "ve", "ll", "l", "d", "m", " ", " ", "\n", "\t", "a", "é", "1", "²", "!", "€", "漢", "\xa0", " ",
         "\x1c", "\x85", "😀", "'re", "​", "　", "<|endoftext|>"]


def texts():
    rng = random.Random(3)
    odd = ["".join(rng.choices(SIGNS, k=rng.randrange(30))) for _ in range(4000)]
    return [*odd, None, "", "a" * 100000, " " * 50000 + "x", "ab'" * 20000, "word " * 50000]


def frame(spark):
    """Has columns whose names the operators use for their own."""
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts())],
                                 "doc_id long, text string, ids string, `odd name` string").repartition(6)


def library():
    tokenizer = Tokenizer.from_str(token_store.tokenizer_definition())
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts()]


def test_byte_pairs_match_the_library_and_decode(spark):
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decoded(byte_pairs.encoded(frame(spark), ranks), ranks).collect()
    given = texts()
    assert len(rows) == len(given) and "odd name" in rows[0]
    for row in rows:
        text = given[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_stored_tokens_match_the_library(spark, scratch):
    token_store.write_tokens(frame(spark), f"{scratch}/tokens", token_store.tokenizer_definition())
    stored = {r["doc_id"]: r["tokens"] for r in token_store.read_tokens(spark, f"{scratch}/tokens").collect()}
    expected = [[*ids, 2] for ids in library()]
    assert [stored[k] for k in range(len(expected))] == expected
    start = 0
    for k, row in enumerate(token_store.token_layout(spark, f"{scratch}/tokens").orderBy("doc_id").collect()):
        assert tuple(row) == (k, start, len(expected[k]), zlib.crc32(np.array(expected[k], "<u4").tobytes()))
        start += len(expected[k])


def test_token_files_are_read_once_for_places(spark, scratch):
    token_store.write_tokens(frame(spark), f"{scratch}/once", token_store.tokenizer_definition())
    plan = token_store.token_layout(spark, f"{scratch}/once")._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan  # lengths and checksums are stored, not taken again for the sums


def test_flat_files_give_the_same_counts(spark, scratch):
    folder = f"file://{scratch}/flat"
    files = token_scan.write_flat_tokens(frame(spark), folder, token_store.tokenizer_definition())
    expected, kind = [len(ids) + 1 for ids in library()], token_scan.id_type(token_store.tokenizer_definition(), token_scan.END)
    assert kind == "<u2" and token_scan.id_type(token_store.tokenizer_definition(), 1 << 16) == "<u4"
    for block in (64, 4 << 20):  # documents reach over many small blocks; repeated rows count once
        found = token_scan.scan_documents(files.union(files), folder, kind, block_bytes=block)
        ids = files.select("file", F.posexplode("doc_ids").alias("document", "doc_id"))
        rows = found.join(ids, ["file", "document"]).collect()
        assert sorted((r["doc_id"], r["n_tokens"]) for r in rows) == list(enumerate(expected))


def test_null_ids_repeated_rows_and_empty_tables(spark, scratch):
    rows = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c")], "doc_id long, text string")
    definition = token_store.tokenizer_definition()
    token_store.write_tokens(rows, f"{scratch}/few", definition)
    assert [tuple(r)[:3] for r in token_store.token_layout(spark, f"{scratch}/few").orderBy("start").collect()] == [
        (None, 0, 3), (1, 3, 2), (1, 5, 2)]
    token_store.write_tokens(rows.where("false"), f"{scratch}/none", definition)
    assert token_store.token_layout(spark, f"{scratch}/none").collect() == []
    files = token_scan.write_flat_tokens(rows.where("false"), f"file://{scratch}/no-files", definition)
    assert token_scan.scan_documents(files, f"file://{scratch}/no-files", "<u2").collect() == []


def test_places_follow_ids_over_files_of_any_name(spark, scratch):
    for number, doc_id in ((99999, 1), (100000, 2), (7, 3)):  # as a job with so many files names them
        rows = spark.createDataFrame([(doc_id, [5] * doc_id)], token_store.SCHEMA)
        rows.coalesce(1).write.orc(f"{scratch}/{number}")
        os.makedirs(f"{scratch}/many", exist_ok=True)
        os.link(glob.glob(f"{scratch}/{number}/*.orc")[0], f"{scratch}/many/part-{number:05d}.orc")
    assert sorted(tuple(r)[:3] for r in token_store.token_layout(spark, f"{scratch}/many").collect()) == [(1, 0, 1), (2, 1, 2), (3, 3, 3)]


def test_lookup_skips_other_documents(spark, scratch):
    token_store.write_tokens(frame(spark), f"{scratch}/lookup", token_store.tokenizer_definition())
    found = token_store.read_tokens(spark, f"{scratch}/lookup").where("doc_id = 17")
    assert "EqualTo(doc_id,17)" in found._jdf.queryExecution().toString()
    assert found.count() == 1


def test_parts_cover_texts():
    encode = token_store.text_encoder(token_store.tokenizer_definition())
    assert [len(ids) for ids in encode(pa.array(["a b", None, "a\n b"]))] == [8, 0, 12]
