"""Packed sequences hold every id of every document once. Texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from effort_ledger.llm.packing import OpenWindows, Piece, last_sizes, pack_documents, refill

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizer files")


def piece(doc_id, length):
    return Piece(doc_id, 0, length, bytes(4 * length))


def lengths(windows):
    return [[part.length for part in window] for window in windows]


def test_best_fit_and_top_up():
    held = OpenWindows(size=10, most=2)
    assert lengths(held.add(piece(1, 6))) == []
    assert lengths(held.add(piece(2, 7))) == []
    assert lengths(held.add(piece(3, 3))) == [[7, 3]]  # the window with the least room
    assert lengths(held.add(piece(4, 8))) == []
    assert lengths(held.add(piece(5, 9))) == [[8, 2]]  # none fits: the fullest is topped up
    assert lengths(held.add(piece(6, 23))) == [[10], [10], [7, 3]]
    assert [room for room, _ in held.windows] == [4]


def test_leftovers_need_no_padding():
    assert list(last_sizes(2048 + 13, 1024))[:-1] == [1024, 1024, 8, 4, 1]
    assert lengths(refill([piece(1, 5), piece(2, 8)], last_sizes(13, 10))) == [[5, 5], [2], [1]]


def check(docs, sequences, size):
    """Every id of every document lies in one piece; sequences are full or powers of two."""
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found, ids_of = {}, {}
    for row in sequences:
        ids, at = np.frombuffer(row["ids"], "<u4").tolist(), 0
        for part in row["pieces"]:
            assert part["offset"] == at and part["length"] > 0
            found.setdefault(part["doc_id"], []).append((part["start"], ids[at: at + part["length"]]))
            ids_of[part["doc_id"]] = part["doc_tokens"]
            at += part["length"]
        assert at == len(ids) and (at == size or at & (at - 1) == 0)
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    for doc_id, text in docs:
        wanted = library.encode(text or "", add_special_tokens=False).ids + [0]
        joined = []
        for start, part in sorted(found.pop(doc_id)):
            assert start == len(joined)
            joined += part
        assert joined == wanted and ids_of[doc_id] == len(wanted)
    assert not found


@needs_files
def test_packs_every_id_once(spark):
    draw = random.Random(4)
    docs = [(at, " ".join(draw.choices(["alpha", "beta", "\n", "Straße", "x1"], k=draw.randrange(900))))
            for at in range(300)]
    docs += [(300, None), (301, ""), (302, "very long " * 20_000), (None, "no id")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr(
        "*", "1 as ids", "2 as pieces")
    model = os.path.join(FOLDER, "byte_bpe_50k.json")
    packed = pack_documents(table.repartition(7), model, open_windows=3).collect()
    check(docs, packed, 1024)
    assert sum(len(row["ids"]) < 4096 for row in packed) <= 10
    check(docs[:5], pack_documents(table.where("doc_id < 5"), model, size=16).collect(), 16)


@needs_files
def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, "same")] * 3, "doc_id long, text string")
    model = os.path.join(FOLDER, "byte_bpe_50k.json")
    pieces = [part for row in pack_documents(table, model).collect() for part in row["pieces"]]
    assert sum(part["length"] for part in pieces) == 3 * pieces[0]["doc_tokens"]
    assert pack_documents(table.where("doc_id > 1"), model).collect() == []
