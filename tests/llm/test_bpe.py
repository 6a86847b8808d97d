import hashlib
import os
import random

import numpy as np
import tiktoken

from odd_rows import documents

from tidemark.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


def published():
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


def test_ids_equal_merging_by_rank():
    encoder, same = bpe.BytePairEncoder(bpe.read_ranks(RANKS)), published()
    rng = random.Random(3)
    texts = ["", " " * 3000, "a" * 50_000, "ab" * 9000, "日本語テキスト" * 40, "0123456789" * 99, "<|endoftext|>", "it's we'll\n\n \t x"]
    texts += ["".join(rng.choice("abcdeh tinorsàüß\n!1") for _ in range(rng.randint(0, 200))) for _ in range(1500)]
    texts += ["".join(chr(rng.randrange(1, 0xD7FF)) for _ in range(40)) for _ in range(300)]
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == same.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_backtracking_when_the_longest_match_is_wrong():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"bc": 299, b"abcd": 400, b"cd": 298, b"bcd": 301}
    encoder = bpe.BytePairEncoder(ranks)
    for data in (b"abcd", b"abcde", b"ababc", b"abc", b"bcdabcd"):
        if data not in ranks:
            assert encoder.encode_bytes(data) == encoder.merge(data)


def test_round_trip_of_documents(spark, sf001):
    same = published()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in bpe.byte_pair_encoding_job(spark, sf001).collect():
        ids = np.array(same.encode_ordinary(texts[r.doc_id]), dtype="<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "x")])
    assert [r.n_tokens for r in bpe.encoding_digests(docs, RANKS).orderBy("doc_id").collect()] == [1, 0, 0, 1, 1]
    assert bpe.encode_documents(docs.limit(0), RANKS).count() == 0
