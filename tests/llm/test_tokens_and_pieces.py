"""Ids against the tokenizers' own libraries, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from effort_ledger.llm.pieces import decode_pieces, encode_pieces
from effort_ledger.llm.token_files import Codes, pack_codes, read_token_digests, write_token_files
from effort_ledger.llm.tokens import WordTokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizer files")
TEXTS = ["Hello, world!", None, "", " ", "\n\n a\tb  c \n", "don't stop", "naïve Straße 東京 🎉",
         "x" * 3000, "a\nb\n\nc \n d", "1234 5,678.90 #tag", " private", "  lead", "trail  ",
         "word " * 500, "▁mark gap", "é ‍", "<s> </s>"]


def test_every_id_is_addressable():
    draw = random.Random(1)
    for size in (1, 511, 512, 5000):
        ids = np.array([draw.getrandbits(draw.choice([4, 8, 16, 24, 32])) for _ in range(size)],
                       np.uint32)
        codes = Codes(pack_codes(ids))
        assert len(codes) == size
        assert (codes.all() == ids).all()
        assert [codes[at] for at in range(0, size, 7)] == ids[::7].tolist()


@needs_files
def test_files_hold_the_ids_of_whole_texts(spark, scratch):
    from tokenizers import Tokenizer

    rows = [(len(TEXTS) - at, text) for at, text in enumerate(TEXTS)] + [(None, "no id")]
    model = os.path.join(FOLDER, "byte_bpe_50k.json")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"),
                      f"{scratch}/ids", model, end_id=0)
    found = {row["doc_id"]: row for row in read_token_digests(spark, f"{scratch}/ids").collect()}
    assert len(found) == len(rows)
    library, start = Tokenizer.from_file(model), 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids)), text
        start += len(ids)


@needs_files
def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(text, "x") for text in TEXTS], "text string, doc string")
    for row in decode_pieces(encode_pieces(docs)).collect():
        assert row["piece_ids"] == library.encode(row["text"] or ""), row["text"]
        assert row["decoded"] == library.decode(row["piece_ids"])
    assert encode_pieces(docs.where("false")).collect() == []


@needs_files
def test_words_searched_together_equal_the_library(monkeypatch):
    """Random texts (made up here), encoded batch by batch with a memory that is often full."""
    import sentencepiece

    from effort_ledger.llm import pieces

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    parts = ["the", "Straße", "▁", "  ", " ", "\n", "xxxx", "====", "漢字", "🎉", "é", "\u0301", "12",
             "don't", "\t", "</s>", "<unk>", "<0x41>", "\x00"]
    chance, machine = random.Random(1), pieces.PieceTransducer.compile(path)
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(pieces, "_KNOWN_PAIRS", 100)
    for _ in range(40):
        texts = ["".join(chance.choices(parts, k=chance.randrange(14))) for _ in range(100)]
        found = [np.frombuffer(code, np.int32).tolist() for code in machine.encode(texts)]
        assert found == [library.encode(text) for text in texts]


@needs_files
def test_word_by_word_equals_the_library():
    """Random texts (made up here) of words, signs, letters of many scripts and odd white space."""
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    parts = ["the", "Straße", "élan", "ɏes", "we're", "naïve,", "end.)", "***", "12a", "слово", "漢字",
             "ª", "\ue000x", "<|endoftext|>", "\u00a0", "\u0301", " ", "  ", "\n", "\n\n", "\t", "\r\n"]
    chance = random.Random(5)
    texts = ["".join(chance.choice([part, part + " "]) for part in chance.choices(parts, k=12))
             for _ in range(4000)]
    library = Tokenizer.from_file(path)
    wanted = [np.array(found.ids, "<u4").tobytes()
              for found in library.encode_batch(texts, add_special_tokens=False)]
    assert WordTokenizer(path).encode(texts) == wanted
