import hashlib
import os
import random
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelmill.llm.bpe import DEFAULT_FILE, decode_ids, encode_texts, load_vocabulary
from reelmill.llm.queries import read_corpus, token_round_trip
from tests.llm.corpora import make_edge_case_rows, table
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows

PIECES = [
    "'",
    "s",
    "'ll",
    " ",
    "  ",
    "\n",
    "a",
    "the",
    "é",
    "😀",
    "中",
    "12",
    "!",
    "<|endoftext|>",
    "<|",
    "\u00a0",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def awkward_text(seed: int) -> str:
    rng = random.Random(seed)
    pieces = rng.sample(PIECES, rng.randint(1, 6))
    return "".join(
        rng.choice(pieces) * rng.choice([1, 1, 1, 2, 90])
        for _ in range(rng.randint(1, 200))
    )


def test_concatenated_chunk_encodings_match_full_text_encoding(vocabulary, tokenizer):
    for seed in range(300):
        text, chunk_size = awkward_text(seed), 97 + seed
        encoded_chunks = [
            vocabulary.encode(text[i : i + chunk_size])
            for i in range(0, len(text), chunk_size)
        ]
        assert (
            reduce(vocabulary.concatenate, encoded_chunks).tolist()
            == tokenizer.encode(text).ids
        ), seed


def test_encodes_very_long_whitespace_run(vocabulary):
    assert len(vocabulary.encode(" " * 1_100_000)) == 1_100_000


def test_encode_decode_round_trip_at_any_tree_depth(spark, vocabulary, tokenizer):
    rows = [
        *make_edge_case_rows(),
        *enumerate(map(awkward_text, range(40))),
        (50, "b" + "a" * 9000),
        (51, "😀" * 3001),
    ]
    decoded = decode_ids(
        encode_texts(table(spark, rows), vocabulary, leaf_chars=2001), vocabulary
    )
    assert_same_rows(
        decoded,
        [
            (doc_id, tokenizer.encode(text or "").ids, text or "")
            for doc_id, text in rows
        ],
    )
    assert encode_texts(table(spark, []), vocabulary).count() == 0


def test_invalid_utf8_decoding_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(0)
    rows = [
        (num_tokens, rng.choices([*range(100, 256), 50256], k=num_tokens))
        for num_tokens in range(40)
    ]
    decoded = decode_ids(
        spark.createDataFrame([*rows, (40, None)], "number int, ids array<int>"),
        vocabulary,
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for _, ids in rows]
    assert [text for *_, text in to_sorted_rows(decoded)] == [*expected, ""]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="the tokenizer must have"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in (
        read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = tokenizer.encode(text).ids
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(token_round_trip(spark, sample_dir), expected)


def test_batch_encoding_matches_individual_encoding(vocabulary, tokenizer):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    texts = [
        *map(awkward_text, range(300)),
        "",
        " ",
        " a",
        "a ",
        *(f"a{ws} b {ws}{ws}  c {ws}" for ws in whitespace),
    ]
    for batch in (texts, [""], [" a"], ["a"]):
        assert vocabulary.encode_all(pa.array(batch)).to_pylist() == [
            tokenizer.encode(text).ids for text in batch
        ]


def test_repeated_words_are_encoded_once(vocabulary, tokenizer, monkeypatch):
    text = "".join(f" word{i}" for i in range(30_000))
    original_encode = vocabulary.encode
    calls = []
    monkeypatch.setattr(
        vocabulary,
        "encode",
        lambda words: calls.append(words) or original_encode(words),
    )
    assert (
        vocabulary.encode_all(pa.array([text] * 3)).to_pylist()
        == [tokenizer.encode(text).ids] * 3
    )
    assert "".join(calls) == text


def test_decode_and_digest_run_in_one_udf_pass(spark, sample_dir):
    plan = get_executed_plan(token_round_trip(spark, sample_dir))
    udf_nodes = [node for node in plan.splitlines() if "ArrowEvalPython" in node]
    assert udf_nodes and all(
        "decode(" in node and "digest(" in node for node in udf_nodes
    )
