"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are compiled from the model file. The normaliser maps characters to input symbols:
spaces become the mark U+2581, and one goes in front. The piece machine is a trie that reads the
symbols of a piece and writes its id. The byte fallback reads any character that is no piece and
writes the ids of its UTF-8 bytes. Composed with a text they form a lattice of arcs, and its
shortest path in the tropical semiring (weights add along a path, the smallest sum wins) is the
encoding.

The weights of a byte-pair model order its merges; their sum does not rank encodings. What
identifies the right encoding is that every two neighbouring pieces stay apart when their text
is merged on its own. So an arc weighs nothing after a piece it may follow and infinity after any
other. One path of finite weight then ends at each position, and the search keeps only that.

No piece has a mark behind another character, so texts fall apart into words. The distinct words of
many texts are composed and searched together, on arrays.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm.frames import with_results

MARK = "▁"
#: Characters of the texts encoded together.
TEXT_AT_ONCE = 1 << 19
#: Bytes of the remembered words, with their ids, of one Python worker.
REMEMBERED_BYTES = 1 << 25
_WORD_OVERHEAD = 200
_KNOWN_PAIRS = 1 << 20
_NEVER = 1 << 60
_RUNS = re.compile(" +[^ ]*")
#: What ends at a position: no path, a path whose last arc is no piece, or a piece id.
_UNREACHED, _NO_PIECE = -2, -1


def _merge(piece: str, ranks: dict[str, int]) -> tuple[list, list]:
    """Merge the characters of a piece pair by pair, best rank first. Returns what stands at its
    end and at its beginning over time: each part with the rank of the merge that swallows it."""
    parts, ends, heads = list(piece), [], []
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], _NEVER), i)
                       for i in range(len(parts) - 1))
        if rank == _NEVER:
            break
        if at + 2 == len(parts):
            ends.append((parts[-1], rank))
        if at == 0:
            heads.append((parts[0], rank))
        parts[at: at + 2] = [parts[at] + parts[at + 1]]
    return [*ends, (piece, _NEVER)], [*heads, (piece, _NEVER)]


def _utf8_sizes(characters: np.ndarray) -> np.ndarray:
    return 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)


class _WordIds(dict):
    """Ids of words met in several batches, and behind them those of the last batch."""

    def __init__(self) -> None:
        self.recent: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.recent[word]


@dataclass
class PieceTransducer:
    """Compiled form of a byte-pair SentencePiece model with byte fallback.

    ``symbols`` maps code points to input symbols, 0 for characters in no piece. The trie has the
    transition ``arcs`` (state times the number of symbols, plus symbol, sorted), which lead to
    ``targets``; ``finals`` has the piece that ends in a state. Memories of words and of pairs of
    pieces speed up later texts; they are bounded and change no result.
    """

    pieces: list[str]
    ranks: dict[str, int]
    byte_ids: np.ndarray
    outputs: list[bytes]
    symbols: np.ndarray
    arcs: np.ndarray
    targets: np.ndarray
    finals: np.ndarray
    borders: dict[int, tuple[list, list]] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    follows: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))
    known: _WordIds = field(default_factory=_WordIds)
    known_bytes: int = 0

    @classmethod
    def compile(cls, model_file: str) -> PieceTransducer:
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError("only byte-pair models that keep the characters of a text and put a "
                             "space in front")
        kinds = proto.ModelProto.SentencePiece
        normal = {p.piece: at for at, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        by_score = sorted(normal, key=lambda piece: -model.pieces[normal[piece]].score)
        byte_ids = [at for at, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        outputs = [p.piece.replace(MARK, " ").encode() if p.type == kinds.NORMAL else b""
                   for p in model.pieces]
        for value, at in enumerate(byte_ids):
            outputs[at] = bytes([value])

        letters = sorted({ord(letter) for piece in normal for letter in piece})
        symbols = np.zeros(0x110000, np.int32)
        symbols[letters] = np.arange(1, len(letters) + 1)
        symbols[ord(" ")] = symbols[ord(MARK)]
        states = {piece[:end]: 0 for piece in normal for end in range(len(piece) + 1)}
        states = {start: at for at, start in enumerate(sorted(states, key=len))}
        arcs = np.array([states[start[:-1]] * (len(letters) + 1) + symbols[ord(start[-1])]
                         for start in states if start], np.int64)
        order = np.argsort(arcs)
        return cls([p.piece for p in model.pieces], {piece: at for at, piece in enumerate(by_score)},
                   np.array(byte_ids, np.int32), outputs, symbols, arcs[order],
                   np.arange(1, len(states))[order],
                   np.array([normal.get(start, _NO_PIECE) for start in states]))

    def _keeps_border(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces keeps their border."""
        for piece in (left, right):
            if piece not in self.borders:
                self.borders[piece] = _merge(self.pieces[piece], self.ranks)
        ends, heads = self.borders[left][0], self.borders[right][1]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], heads[j]
            across = self.ranks.get(a + b, _NEVER)
            if across < a_until and across <= b_until and across != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Per pair of pieces, whether an arc for the right one weighs nothing after the left one."""
        pairs = left * len(self.pieces) + right
        at = np.searchsorted(self.pairs, pairs)
        new = np.append(self.pairs, -1)[at] != pairs
        if new.any():
            added = np.unique(pairs[new])
            found = [self._keeps_border(*divmod(pair, len(self.pieces))) for pair in added.tolist()]
            if len(self.pairs) > _KNOWN_PAIRS:
                self.pairs, self.follows = self.pairs[:0], self.follows[:0]
                return self.may_follow(left, right)
            places = np.searchsorted(self.pairs, added)
            self.pairs = np.insert(self.pairs, places, added)
            self.follows = np.insert(self.follows, places, found)
            at = np.searchsorted(self.pairs, pairs)
        return self.follows[at]

    def compose(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The arcs of the lattice: every start, end and piece that reads the symbols between."""
        starts, states = np.flatnonzero(symbols), 0
        found, size = [], 0
        while len(starts):
            wanted = states * (self.symbols.max() + 1) + symbols[starts + size]
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            reads = self.arcs[at] == wanted
            starts, states, size = starts[reads], self.targets[at[reads]], size + 1
            pieces = self.finals[states]
            whole = pieces >= 0
            found.append((starts[whole], starts[whole] + size, pieces[whole]))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (
            starts, starts, starts)

    def shortest_paths(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as 32-bit integers, along its one path of finite weight."""
        # The words lie behind one another, each with a mark in front and an end behind it.
        text = np.frombuffer("".join([f" {word}\n" for word in words]).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        ends = np.cumsum(sizes) - 1
        symbols = self.symbols[text]
        symbols[ends] = 0
        offsets = np.arange(len(text)) - np.repeat(ends + 1 - sizes, sizes)

        starts, stops, pieces = self.compose(symbols)
        single = np.zeros(len(text), bool)
        single[starts[stops == starts + 1]] = True
        single[ends] = True
        order = np.argsort(offsets[starts], kind="stable")
        starts, stops, pieces = starts[order], stops[order], pieces[order]
        fallback = np.flatnonzero(~single)
        fallback = fallback[np.argsort(offsets[fallback], kind="stable")]
        steps = np.arange(sizes.max())
        arcs_from = np.searchsorted(offsets[starts], steps)
        bytes_from = np.searchsorted(offsets[fallback], steps)

        reached = np.full(len(text), _UNREACHED)
        came_from = np.zeros(len(text), np.int64)
        reached[ends + 1 - sizes] = _NO_PIECE
        for step in range(len(steps) - 1):
            part = slice(arcs_from[step], arcs_from[step + 1])
            start, stop, piece = starts[part], stops[part], pieces[part]
            before = reached[start]
            free = (before != _UNREACHED) & (reached[stop] == _UNREACHED)
            start, stop, piece, before = start[free], stop[free], piece[free], before[free]
            light = before == _NO_PIECE
            light[~light] = self.may_follow(before[~light], piece[~light])
            reached[stop[light]], came_from[stop[light]] = piece[light], start[light]
            start = fallback[bytes_from[step]: bytes_from[step + 1]]
            start = start[reached[start] != _UNREACHED]
            reached[start + 1], came_from[start + 1] = _NO_PIECE, start
        return self._ids_along(text, reached, came_from, ends, sizes)

    def _ids_along(self, text: np.ndarray, reached: np.ndarray, came_from: np.ndarray,
                   ends: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Follow the paths back from the ends of the words and write out their ids."""
        on_path, first = np.zeros(len(text), bool), np.repeat(ends + 1 - sizes, sizes)
        at = ends
        while len(at):
            on_path[at] = True
            at = came_from[at]
            at = at[at > first[at]]
        at = np.flatnonzero(on_path)
        pieces, characters = reached[at], text[came_from[at]]
        is_bytes = pieces == _NO_PIECE
        counts = np.where(is_bytes, _utf8_sizes(characters), 1)
        ids = np.repeat(pieces, counts).astype(np.int32)
        raw = characters[is_bytes].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_bytes, counts)] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        stops = 4 * np.cumsum(counts)[np.searchsorted(at, ends)]
        data = ids.tobytes()
        return [data[start:stop] for start, stop in zip([0, *stops[:-1].tolist()], stops.tolist(),
                                                        strict=True)]

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words. Words met in two batches are kept, those of one are not."""
        again = words & self.known.recent.keys()
        for word in again:
            self.known[word] = self.known.recent[word]
            self.known_bytes += _WORD_OVERHEAD + 5 * len(word)
        new = list(words - again)
        self.known.recent = dict(zip(new, self.shortest_paths(new), strict=True)) if new else {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers; none for a null or empty text."""
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = _WordIds(), 0
        split = []
        for text in texts:
            text = (text or "").replace(MARK, " ")
            odd = "  " in text or text[:1] == " "
            # Every word has the mark before it left out.
            split.append([run[1:] for run in _RUNS.findall(" " + text)] if odd
                         else text.split(" ") if text else [])
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def decode_ids(outputs: list[bytes], ids: np.ndarray) -> str:
    """The text of a sequence of ids: the inverse transducer, which needs each id's output alone."""
    text = b"".join(map(outputs.__getitem__, ids.tolist()))
    return text[text[:1] == b" ":].decode(errors="replace")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _in_parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about ``TEXT_AT_ONCE`` characters; a longer text stays whole."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= TEXT_AT_ONCE:
            yield part
            part, size = [], 0
    yield part


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` (text, any others) with the column piece_ids, the ids of the whole text.

    A null or empty text has no ids; a text of any length is encoded whole. Repeated rows get the
    same ids, and an empty table gives an empty table. An existing column piece_ids is replaced. The
    model file is read where the job starts; tasks get its compiled form.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        PieceTransducer.compile(model_file or default_model()))

    def encode(texts: pa.Array) -> pa.Array:
        codes = [code for part in _in_parts(texts) for code in shared.value.encode(part)]
        ends = np.cumsum([0, *(len(code) // 4 for code in codes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends),
                                        pa.array(np.frombuffer(b"".join(codes), np.int32)))

    ids = F.arrow_udf(encode, "array<int>").asNondeterministic()
    return with_results(docs.select(F.struct("*").alias("doc"), ids("text").alias("piece_ids")),
                        "doc", ["piece_ids"])


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` (piece_ids, any others) with the column decoded, the text of the ids. Null
    ids give an empty text. An existing column decoded is replaced."""
    outputs = encoded.sparkSession.sparkContext.broadcast(
        PieceTransducer.compile(model_file or default_model()).outputs)

    def decode(ids: pa.Array) -> pa.Array:
        ends = ids.offsets.to_numpy() if len(ids) else np.zeros(1, int)
        flat = ids.values.to_numpy() if len(ids) else ends
        return pa.array([decode_ids(outputs.value, flat[start:end]) for start, end in
                         zip(ends[:-1], ends[1:], strict=True)], pa.string())

    text = F.arrow_udf(decode, "string").asNondeterministic()
    return with_results(encoded.select(F.struct("*").alias("doc"),
                                       text("piece_ids").alias("decoded")), "doc", ["decoded"])
