"""Token encoders against the libraries on whole texts; files and ledgers by round trip."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from searchlens.llm.token_counts import commit_batch, count_tokens, deleted, inserted, revised, token_totals
from searchlens.llm.token_encoder import TextEncoder, tokenizer_file
from searchlens.llm.token_files import WaveletMatrix, read_token_files, write_token_files
from searchlens.session import run_dir

# Sentences of scripts without spaces, longer than any word.
UNSPACED = ["ภาษาไทยเป็นภาษาที่มีระดับเสียงของคำแน่นอนหรือวรรณยุกต์เช่นเดียวกับภาษาจีนและออกเสียงแยกคำต่อคำ", "我们在很多地方都能看到这样的句子它们没有空格也没有标点所以分词器必须自己决定在哪里切开" * 2]
TEXTS = ["", None, "plain words here", "  two  spaces   three ", "line\n next\n\n  end \n", "don't stop, it's 42!", "\ttab x\x1c y",
         "漢字 and ñandú 😀", "a" * 300, "x" + " " * 40 + "y", "<|endoftext|> is text", "word " * 500, " " * 17 + "z", "ab▁cd", "ﷺ   wide"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(100 - i, t, "s") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")


def test_encoder_equals_the_library():
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    encoder = TextEncoder(content)
    endings = ["and, and. and., don't, I'll. a'", "word\nnext\n more,\nabcé, é. naïve! 7, a1. , ."]
    special = ["one <|endoftext|>two", "a b<|endoftext|>", "<|endoftext|><|endoftext|> , <|endoftext"]
    assert encoder.encode("<|endoftext|> is text") == np.array([50256, 318, 2420], "<u4").tobytes()
    for text in [*TEXTS, *endings, *special]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_words_around_line_breaks_are_encoded_once():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    text = "\n".join(f"{a} {b}" for a in ("one", "two", "three") for b in ("four.", "five", "six"))
    assert encoder.encode(text) == encoder.whole(text)
    # Not once for each pair of words that a line break joins.
    assert set(encoder.words) <= {"four.", "four", "five", "six"} and set(encoder.starts) == {"one", "two", "three"}


def test_wavelet_matrix_look_ups():
    ids = np.random.default_rng(3).integers(0, 70_000, 3000)
    ids[::7] = 5
    matrix = WaveletMatrix.build(ids)
    assert matrix.decode().tolist() == ids.tolist()
    assert [matrix[i] for i in (0, 7, 8, 2999)] == ids[[0, 7, 8, 2999]].tolist()
    assert matrix.count(5) == (ids == 5).sum() and matrix.count(5, 100) == (ids[:100] == 5).sum()
    assert [matrix.find(5, k) for k in (0, 9)] == np.flatnonzero(ids == 5)[[0, 9]].tolist()
    assert matrix.count(1 << 20) == 0
    with pytest.raises(IndexError):
        matrix.find(5, 10_000)
    assert WaveletMatrix.build(ids[:0]).decode().tolist() == []


def test_token_files_round_trip(spark, docs):
    path, content = run_dir(spark, "test"), tokenizer_file("byte_bpe_50k.json")
    write_token_files(docs, path, content, end_id=2)
    rows = sorted(read_token_files(spark, path).collect())
    encoder, start = TextEncoder(content), 0
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        ids = encoder.encode(text) + (2).to_bytes(4, "little")
        assert (row.start, zlib.crc32(row.ids)) == (start, zlib.crc32(ids))
        start += len(ids) // 4


def test_token_ledger(spark):
    content = tokenizer_file("byte_bpe_50k.json")

    def counts(*rows):
        return count_tokens(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), "v1", content)

    ledger = run_dir(spark, "test")
    assert token_totals(spark, ledger).count() == 0
    first = counts((1, "one two three", "a", "en"), (2, "four", "a", None), (3, None, None, "en"))
    assert commit_batch(inserted(first), ledger, "1") and not commit_batch(inserted(first), ledger, "1")
    commit_batch(revised(counts((1, "one two three", "a", "en")), counts((1, "one two", "b", "en"))), ledger, "2")
    commit_batch(deleted(counts((2, "four", "a", None))), ledger, "3")
    assert {tuple(r) for r in token_totals(spark, ledger).collect()} == {("b", "en", "v1", 1, 2), (None, "en", "v1", 1, 0)}


