import itertools
import zlib

import numpy as np
import pytest

from tickstack.llm import packing, token_store
from tickstack.llm.encoding import TextEncoder, tokenizer_path

WORDS = tokenizer_path("word_bpe_49k.json")
DOCS = [(1, "a few words"), (2, None), (3, ""), (4, "long text here " * 2500), (5, "a few words"),
        (None, "no id"), (7, "middling " * 900), (8, "middling " * 800)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", -1) for i, t in DOCS],
                                 "doc_id long, text string, sequence_id string, length int").coalesce(1)


def _expected_ids(file):
    encoder = TextEncoder(file)
    return {i: ids + (2).to_bytes(4, "little") for (i, _), ids in zip(DOCS, encoder.encode(t for _, t in DOCS))}


@pytest.mark.parametrize("seed", range(5))
def test_differencing_deals_every_item_once_and_nearly_evenly(seed):
    weights = np.random.default_rng(seed).integers(1, 1000, 300)
    loads, members = packing.difference_partition(weights, 20)
    assert sorted(itertools.chain(*members)) == list(range(300))
    assert sorted((sum(weights[m]) for m in members), reverse=True) == loads.tolist()
    assert loads[0] - loads[-1] <= 20


def test_window_count_rises_when_one_is_exceeded():
    windows = packing.balanced_windows(np.array([60, 60, 60]), 100)  # two windows' worth, but none fits two
    assert sorted(map(len, windows)) == [1, 1, 1]


def test_every_id_lies_in_one_piece(docs):
    rows = packing.pack_documents(docs, WORDS, piece=512).collect()
    ids = _expected_ids(WORDS)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == ids.keys()
    for doc_id, pieces in by_doc.items():
        at = 0
        for p in sorted(pieces, key=lambda r: r.start):
            assert (p.start, p.doc_tokens) == (at, len(ids[doc_id]) // 4)
            assert p.ids_crc32 == zlib.crc32(ids[doc_id][4 * at:4 * (at + p.length)])
            at += p.length
        assert 4 * at == len(ids[doc_id])
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096 and pieces[0].padding == packing.padded_length(at, 4096) - at


def test_empty_table_packs_to_nothing(docs):
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 31, 32])
def test_fixed_width_ids_round_trip_from_any_position(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1001, dtype=np.uint64).astype("<u4")
    packed = token_store.pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for first, count in ((0, 1001), (3, 17), (1000, 1), (5, 0)):
        assert (token_store.unpack_ids(packed, bits, first, count) == ids[first:first + count]).all()


def test_store_returns_every_document_in_id_order(spark, docs, tmp_path):
    for name, block in (("small", 100), ("large", 1 << 18)):
        path = str(tmp_path / name)
        token_store.write_token_store(docs.repartition(3), path, WORDS, block_ids=block)
        rows = sorted(token_store.token_index(spark, path).collect(), key=lambda r: r.start)
        ids = _expected_ids(WORDS)
        assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 7, 8]
        at = 0
        for r in rows:
            assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids[r.doc_id]) // 4, zlib.crc32(ids[r.doc_id]))
            at += r.n_tokens
    token_store.write_token_store(docs.limit(0), str(tmp_path / "none"), WORDS)
    assert token_store.token_index(spark, str(tmp_path / "none")).count() == 0
