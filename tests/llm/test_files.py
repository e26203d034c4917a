"""Token files and web archives: exact round trips."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from changelake.llm.jobs import tokenizer_json
from changelake.llm.token_files import BLOCK, pack_blocks, read_checksums, read_tokens, unpack_blocks, write_tokens
from changelake.llm.warc_bundle import read_records, write_bundles
from tests.llm.corpus import documents, odd_texts


@pytest.mark.parametrize("top", [1, 2, 49_408, 2**32])
def test_blocks_round_trip(top):
    rnd = np.random.default_rng(5)
    ids = rnd.integers(0, top, 7 * BLOCK, dtype=np.uint64).astype(np.uint32)
    ids[BLOCK : 2 * BLOCK] //= 1000  # small values with a few large ones among them
    ids[BLOCK + 5 :: 300] = top - 1
    data, index = pack_blocks(ids, 12)
    assert (unpack_blocks(data, index) == ids).all()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_hold_what_the_tokenizer_gives(spark, workdir, by_word):
    texts = [*odd_texts(), "<|endoftext|> spelled out", "It's we'll, (ok).", "\x01 mark"]
    texts.append(" ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}q" for k in range(3000)) + " in\x01side")
    tokenizer = Tokenizer.from_str(tokenizer_json())
    shards = write_tokens(documents(spark, texts).repartition(5), f"{workdir}/files", tokenizer_json(), end_id=1, by_word=by_word)
    start = 0
    sums = read_checksums(shards).orderBy("doc_id").collect()
    for text, row, sum_row in zip(texts, read_tokens(shards).orderBy("doc_id").collect(), sums, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(want), want)
        assert sum_row["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_token_files_of_an_empty_table(spark, workdir):
    assert read_checksums(write_tokens(documents(spark, ["a"]).limit(0), f"{workdir}/none", tokenizer_json(), end_id=1)).count() == 0


def test_archive_round_trip(spark, workdir):
    long = "<p>é" + "x" * 1200
    html = [long, "short", long, None, "", "short", long, "y\r\n\r\nz" * 300, "<p>" + "long " * 400_000]
    pages = spark.createDataFrame([(k, None if k == 1 else f"http://a.example/{k}", h, "x") for k, h in enumerate(html)], "page_id long, url string, html string, payload string")
    index = write_bundles(pages, f"{workdir}/bundles")
    rows = {r["page_id"]: r for r in read_records(index).collect()}
    for k, text in enumerate(html):
        data, row = (text or "").encode(), rows[k]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 6) if k in (0, 2) else ("response", None))
        assert row["payload"] == (None if k in (0, 2) else data)
        assert row["url"] == (None if k == 1 else f"http://a.example/{k}")
    assert read_records(write_bundles(pages.limit(0), f"{workdir}/none")).count() == 0


def test_bundles_unpack_with_plain_zstandard(spark, workdir):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>hello")], "page_id long, url string, html string")
    path = write_bundles(pages, f"{workdir}/bundles").first()["path"]
    with open(os.path.abspath(path), "rb") as file:
        text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response") and b"<p>hello" in text


def test_files_are_read_by_many_tasks(spark, workdir):
    """Lists of files are small, so adaptive execution must not merge their readers by size."""
    table = documents(spark, odd_texts())
    shards = write_tokens(table, f"{workdir}/spread", tokenizer_json(), end_id=1, by_word=True)
    index = write_bundles(table.selectExpr("doc_id as page_id", "'http://a.example/' as url", "text as html"), f"{workdir}/spread-pages")
    for df in (read_checksums(shards), read_records(index)):
        assert "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()
