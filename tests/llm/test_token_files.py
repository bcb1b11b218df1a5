import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from accesslens.llm import token_files
from accesslens.llm.id_coder import _Reader, _Writer, decode_ids, encode_ids
from accesslens.llm.word_coder import WordCoder
from accesslens.session import fresh_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    "Plain words, plain words. PLAIN words!",
    "<|ENDOFTEXT|> x and <|endoftext|> y",
    "é é ﬁne İstanbul ǅ 你好 😀",
    "a b\x1cc　d e\r\n\tf",
    "   ",
    "",
    None,
    "<|startoftext|>stuck<|end",
]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=600), st.integers(1, 300))
def test_ids_survive_the_round_trip(ids, block_ids):
    ids = np.array(ids, np.uint32)
    assert (decode_ids(encode_ids(ids, 70_001, block_ids), 70_001) == ids).all()


def test_long_and_repetitive_ids_survive_and_shrink():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 49_408, 30_000), np.zeros(30_000), np.tile(rng.integers(0, 49_408, 90), 300), rng.zipf(1.3, 30_000) % 49_408):
        ids = ids.astype(np.uint32)
        blocks = encode_ids(ids, 49_408)
        assert (decode_ids(blocks, 49_408) == ids).all()
        assert sum(map(len, blocks)) < 2.1 * len(ids)
    assert sum(map(len, encode_ids(np.zeros(30_000, np.uint32), 49_408))) < 1000


def test_each_block_reads_alone_and_damage_is_found():
    ids = np.arange(5000, dtype=np.uint32) % 700
    blocks = encode_ids(ids, 700)
    assert (decode_ids(blocks[1:2], 700) == ids[2048:4096]).all()
    for at in (0, 5, 9, len(blocks[1]) // 2):
        damaged = bytearray(blocks[1])
        damaged[at] ^= 16
        with pytest.raises(ValueError):
            decode_ids([blocks[0], bytes(damaged)], 700)
    with pytest.raises(ValueError):
        encode_ids(ids, 600)


def test_words_get_the_ids_that_the_tokenizer_gives():
    with open(TOKENIZER, encoding="utf-8") as spec:
        ids, sizes = WordCoder(spec.read()).ids(pa.array(ODD_TEXTS))
    found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    plain = Tokenizer.from_file(TOKENIZER)
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


def test_a_carry_runs_through_many_digits():
    # The parts that hold exactly one half leave digits 7FFFFFFF, FFFFFFFF, ... until a later part lies above it.
    half, one = _Reader([np.array([1 << 31] + [0] * 30, "<u4").tobytes()]), np.uint64(1)
    writer, parts = _Writer(1, 100), []
    for k in range(150):
        parts.append(half.get(slice(1), 3) if k < 100 else np.array([2], np.uint64))
        half.take(slice(1), parts[-1], one)
        writer.put(slice(1), parts[-1], one, 3)
    reader = _Reader(writer.finish())
    for part in parts:
        assert reader.get(slice(1), 3) == part
        reader.take(slice(1), part, one)


def test_capitals_and_marks_take_no_room_among_remembered_words():
    with open(TOKENIZER, encoding="utf-8") as spec:
        coder = WordCoder(spec.read())
    coder.ids(pa.array(["Word, word. WORD!", "wOrd, Word."]))
    assert len(coder.known) == 4


def test_files_give_back_every_document_in_order(spark):
    texts = [*ODD_TEXTS, "word " * 30_000, *ODD_TEXTS]
    rows = [(len(texts) - k, t, "x", 1) for k, t in enumerate(texts)]
    path = fresh_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id int, text string, sizes string, part int"), TOKENIZER, 1, path)
    plain = Tokenizer.from_file(TOKENIZER)
    read = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: (r.part, r.doc_id))
    assert [r.doc_id for r in read] == sorted(r[0] for r in rows)
    for row, (_, text, *_) in zip(read, reversed(rows)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.n_tokens, zlib.crc32(row.ids)) == (len(ids), zlib.crc32(ids.tobytes()))


def test_an_empty_table_gives_files_without_documents(spark):
    path = fresh_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 1, path)
    assert token_files.read_tokens(spark, path).count() == 0
