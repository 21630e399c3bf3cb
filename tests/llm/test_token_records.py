import random
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    get_tokenizer_path,
)
from tests.support import fail_first_task_attempt
from trailhouse.llm.checksums import Crc32c
from trailhouse.llm.encoding import Encoder
from trailhouse.llm.token_records import read_index, read_records, write_records
from trailhouse.sources.storage import Location


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def reference_masked_crc(data: bytes) -> bytes:
    crc = plain_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def decode_token_ids(record) -> list[int]:
    return np.frombuffer(record.ids, "<u4").tolist()


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="module")
def words_file():
    return get_tokenizer_path("word_bpe_49k.json")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(max_size=300), max_size=5))
def test_checksums_match_reference_crc32c(messages):
    assert Crc32c()([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(plain_crc32c, messages),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("rare", ["", "\x01"])
def test_encoder_ids_match_tokenizer(name, rare):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    fragments = [
        *"aJΣİ1.'é́̌  \x1c\x85漢😀  \t\n\v\f\r",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Ab,",
        rare,
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)]
    encoder = Encoder(tokenizer.to_str())
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist() for ids in encoder(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_writes_framed_records_in_id_order_despite_task_failures(
    spark, folder, tmp_path, words_file, tiny_batches
):
    texts = {
        doc_id: generate_text(doc_id, doc_id % 30)
        for doc_id in random.Random(0).sample(range(1000), 400)
    }
    write_records(
        fail_first_task_attempt(create_corpus(spark, texts.items())),
        folder,
        words_file,
        end_id=1,
    )
    tokenizer = Tokenizer.from_file(words_file)
    token_ids = {
        doc_id: [*tokenizer.encode(texts[doc_id]).ids, 1] for doc_id in sorted(texts)
    }

    expected = b""
    for doc_id, sequence in token_ids.items():
        payload = struct.pack(f"<q?B{len(sequence)}H", doc_id, True, 2, *sequence)
        length = struct.pack("<Q", len(payload))
        expected += (
            length
            + reference_masked_crc(length)
            + payload
            + reference_masked_crc(payload)
        )
    files = sorted((tmp_path / "records").glob("*.tfrecord"))
    assert len(files) > 1 and b"".join(file.read_bytes() for file in files) == expected

    ordered = [
        (record.doc_id, record.start, decode_token_ids(record))
        for record in read_records(folder).collect()
    ]
    assert ordered == list(
        zip(
            token_ids,
            accumulate(map(len, token_ids.values()), initial=0),
            token_ids.values(),
        )
    )
    shuffled = read_records(
        folder, read_index(folder).filter("doc_id < 500"), shuffle_seed=1
    ).collect()
    assert [record.doc_id for record in shuffled] != sorted(
        record.doc_id for record in shuffled
    )
    assert {record.doc_id: decode_token_ids(record) for record in shuffled} == {
        doc_id: token_ids[doc_id] for doc_id in token_ids if doc_id < 500
    }


@pytest.mark.parametrize("place", [0, 9, 25, -1])
def test_detects_single_bit_corruption(spark, folder, tmp_path, words_file, place):
    write_records(
        create_corpus_from_texts(spark, ["a few words"]), folder, words_file, end_id=1
    )
    (file,) = (tmp_path / "records").glob("*.tfrecord")
    data = bytearray(file.read_bytes())
    data[place] ^= 1
    file.write_bytes(data)
    with pytest.raises(PythonException, match="is damaged"):
        read_records(folder).collect()


def test_edge_case_rows_round_trip(odd_docs, folder, words_file):
    write_records(odd_docs, folder, words_file, end_id=7)
    records = read_records(folder).collect()
    tokenizer = Tokenizer.from_file(words_file)
    assert [record.doc_id for record in records] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id),
    ]
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 7])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(
        ((record.doc_id, decode_token_ids(record)) for record in records), key=repr
    ) == sorted(expected, key=repr)


def test_empty_corpus_writes_no_records_and_overwrite_raises(
    no_docs, folder, words_file
):
    write_records(no_docs, folder, words_file, end_id=1)
    assert read_records(folder).collect() == []
    with pytest.raises(FileExistsError):
        write_records(no_docs, folder, words_file, end_id=1)
