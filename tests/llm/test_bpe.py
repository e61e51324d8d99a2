"""Test BPE encoding and decoding against the ``tokenizers`` library as a reference."""

from __future__ import annotations

import json
import random
import sys

import numpy as np
import pyarrow as pa
import pytest

from tastefit.llm import bpe
from tastefit.llm.inputs import load_codec
from tastefit.sources.tables import create_local_dataframe
from tests.llm.samples import load_reference_tokenizer, make_edge_case_rows
from tests.support import assert_same_rows

SPACED = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"

# Fragments that trigger special cases in pre-tokenization, normalization or special-token handling.
EDGE_CASE_FRAGMENTS = [
    *(
        "'s",
        "'re",
        "'ll",
        "'S",
        "'",
        "l",
        "r",
        "e",
        "the",
        "ing",
        "1",
        "23",
        "½",
        "!",
        "</w>",
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "　", "\x00", "ÿ"),
    *("É", "İ", "Σ", "ß", "́", "K", "ᄀ", "ᅡ", "日本", "😀"),
    *("<|endoftext|>", "<|startoftext|>", "<|"),
]


@pytest.fixture(scope="module", params=[SPACED, WORD_ENDS])
def tokenizers(request):
    return load_codec(request.param), load_reference_tokenizer(request.param)


def reference_token_ids(reference, texts):
    return [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


def assert_same_token_ids(tokenizers, texts):
    codec, reference = tokenizers
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference, texts
    )


def test_encode_matches_reference_on_random_edge_case_fragments(tokenizers):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    assert_same_token_ids(tokenizers, texts)


def test_encode_matches_reference_across_unicode_ranges(tokenizers):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC80),
        *range(0xE000, sys.maxunicode, 37),
    ]
    assert_same_token_ids(
        tokenizers,
        [f"a{chr(code_point)}1 {chr(code_point)}" for code_point in code_points],
    )


@pytest.mark.parametrize(
    "texts", [[""], [" "], ["\n", ""], ["", "", " a"], ["a ", "b"]], ids=str
)
def test_encode_matches_reference_on_nearly_empty_batches(tokenizers, texts):
    assert_same_token_ids(tokenizers, texts)


def test_encode_matches_reference_on_long_unsplittable_fragments(tokenizers):
    letters = "".join(random.Random(0).choices("aeinst", k=20_000))
    runs = ["a" * 5001, " " * 700, *("=" * n for n in range(125, 132))]
    assert_same_token_ids(tokenizers, [letters, *runs])


def test_forced_cuts_align_with_reference_token_boundaries():
    word = "".join(random.Random(0).choices("etaoqxzjQXZ", k=2000))
    cut_mask = load_codec(SPACED).forced_cuts(np.frombuffer(word.encode(), np.uint8))
    cut_offsets = set(np.flatnonzero(cut_mask) + 1)
    token_starts = {
        start for start, _ in load_reference_tokenizer(SPACED).encode(word).offsets
    }
    assert len(cut_offsets) > 500 and cut_offsets < token_starts


def test_dataframe_encode_decode_round_trip(docs_of):
    codec = load_codec(SPACED)
    rows = make_edge_case_rows()
    texts = [text or "" for _, text, _ in rows]
    encoded = docs_of(rows).withColumn("ids", bpe.encode("text", codec))
    expected = zip(
        (row[0] for row in rows),
        reference_token_ids(load_reference_tokenizer(SPACED), texts),
        texts,
    )
    assert_same_rows(
        encoded.select("doc_id", "ids", bpe.decode("ids", codec)), expected
    )


def test_decode_matches_reference_on_arbitrary_ids(spark):
    codec = load_codec(SPACED)
    reference = load_reference_tokenizer(SPACED)
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=8) for _ in range(2000)]
    expected = [*reference.decode_batch(id_lists, skip_special_tokens=False), "", "!"]
    df = create_local_dataframe(
        spark, enumerate([*id_lists, None, [None, -1, 0]]), "n bigint, ids array<int>"
    )
    assert_same_rows(df.select("n", bpe.decode("ids", codec)), enumerate(expected))


def test_load_codec_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(load_reference_tokenizer(SPACED).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        load_codec("other.json", str(tmp_path))
