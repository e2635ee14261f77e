"""Byte-level BPE encoding and decoding of document texts.

The merge table is compiled into a transducer that reads bytes and writes
tokens.  Reading a piece left to right, every prefix has one BPE encoding, and
a token may follow another exactly when merging the bytes of the two gives the
same two tokens back.  So the transducer only has to remember the token
boundaries from which a longer token may still grow; as soon as the encodings
up to all of them start with the same tokens, those are written.  The last
written token and the bytes read since make a state.  States and transitions
are built when a text first needs them and are then looked up.

Decoding reads token ids in slices through an incremental UTF-8 decoder, so a
character split between slices is put together correctly.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import add_columns

#: How texts are cut into pieces that merges never cross, as published with the rank files.  White space is
#: named by its Unicode property, since \s covers four more control characters in Python.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Bounds on what a worker process remembers between texts; a full table starts again from nothing.
MAX_TRANSITIONS = 400_000
MAX_PIECES = 300_000
LONGEST_KEPT_PIECE = 100
LONG_TEXT = 1 << 20
DECODE_SLICE = 1 << 16
#: Documents whose ids a task holds before it hands them back.
DOCUMENTS_AT_ONCE = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a local file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE by definition: join the adjacent pair of lowest rank, leftmost first, until none can be joined."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            break
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


class MergeTransducer:
    """Bytes in, packed token ids out, with states built on demand."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int | None = None):
        self.ranks = ranks
        self.max_transitions = max_transitions or MAX_TRANSITIONS
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.single = [bytes((byte,)) for byte in range(256)]
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.growing = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges = lru_cache(maxsize=None)(self._edges)
        self.follows = lru_cache(maxsize=1 << 17)(self._follows)
        # A state is the last written token, the bytes read since, for each of them the token that ends there when
        # the text does, and the places among them where a token starts that may still grow.
        self.states: list[tuple[int, bytes, tuple[int, ...], tuple[int, ...]]] = []
        self.numbers: dict[tuple[int, bytes], int] = {}
        self.steps: dict[int, tuple[int, bytes]] = {}
        self._number((-1, b"", (), (0,)))

    def _number(self, state: tuple[int, bytes, tuple[int, ...], tuple[int, ...]]) -> int:
        number = self.numbers.setdefault(state[:2], len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _forget(self, current: int) -> int:
        """Start again from nothing but the first state and the current one; returns the latter's new number."""
        first, state = self.states[0], self.states[current]
        for table in (self.states, self.numbers, self.steps):
            table.clear()
        self._number(first)
        return self._number(state)

    def _edges(self, token: int) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]], bool]:
        """What stands at a token's left and right edge while it is merged: (rank of the merge, bytes), in order.

        The flag says whether the ranks only rise, so that they tell the order of merges of two neighbours.
        """
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        left, right, ranks = [(-1, parts[0])], [(-1, parts[-1])], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                return left, right, False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            ranks.append(rank)
            if i == 0:
                left.append((rank, parts[0]))
            if i == len(parts) - 1:
                right.append((rank, parts[-1]))
        return left, right, all(a <= b for a, b in zip(ranks, ranks[1:]))

    def _follows(self, first: int, second: int) -> bool:
        """Whether no merge ever joins bytes across the border of two neighbouring tokens."""
        _, near, rising = self.edges(first)
        far, _, also_rising = self.edges(second)
        if not (rising and also_rising):
            return merge_bytes(self.tokens[first] + self.tokens[second], self.ranks) == [first, second]
        i = j = 0
        never = 1 << 40
        while True:
            next_near = near[i + 1][0] if i + 1 < len(near) else never
            next_far = far[j + 1][0] if j + 1 < len(far) else never
            across = self.ranks.get(near[i][1] + far[j][1], never)
            # Of equal ranks the leftmost pair is joined first.
            if across < next_near and across <= next_far and across != never:
                return False
            if next_near == next_far == never:
                return True
            if next_near <= next_far:
                i += 1
            else:
                j += 1

    def _tokens_up_to(self, place: int, ends: tuple[int, ...]) -> bytes:
        found = []
        while place:
            token = ends[place - 1]
            found.append(self.packed[token])
            place -= self.lengths[token]
        return b"".join(reversed(found))

    def _step(self, number: int, byte: int) -> tuple[int, bytes]:
        if len(self.steps) >= self.max_transitions:
            number = self._forget(number)
        last, read, ends, starts = self.states[number]
        read += self.single[byte]
        end, growing, longer = None, [], self.growing
        for place in starts:
            grown = read[place:]
            if end is None and grown in self.ranks:
                token, before = self.ranks[grown], ends[place - 1] if place else last
                if before < 0 or self.follows(before, token):
                    end = token
            if grown in longer:
                growing.append(place)
        growing.append(len(read))
        ends += (end,)
        # The place up to which the encodings of all open places agree: go back from the furthest until they meet.
        agreed, written = growing[0], b""
        if agreed:
            for place in growing[1:]:
                while place != agreed:
                    if place > agreed:
                        place -= self.lengths[ends[place - 1]]
                    else:
                        agreed -= self.lengths[ends[agreed - 1]]
        if agreed:
            written, last = self._tokens_up_to(agreed, ends), ends[agreed - 1]
            read, ends, growing = read[agreed:], ends[agreed:], [place - agreed for place in growing]
        target = self.numbers.get((last, read))
        if target is None:
            target = self._number((last, read, ends, tuple(growing)))
        step = self.steps[number << 8 | byte] = target, written
        return step

    def encode(self, piece: bytes) -> bytes:
        steps, state, packed = self.steps, 0, []
        for byte in piece:
            state, written = steps.get(state << 8 | byte) or self._step(state, byte)
            if written:
                packed.append(written)
        _, read, ends, _ = self.states[state]
        packed.append(self._tokens_up_to(len(read), ends))
        return b"".join(packed)


class PieceIds(dict):
    """Packed ids by piece, encoded when first asked for."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.transducer.ranks.get(data)
        packed = self.transducer.encode(data) if whole is None else whole.to_bytes(4, "little")
        if len(self) >= MAX_PIECES:
            self.clear()
        if len(piece) <= LONGEST_KEPT_PIECE:
            self[piece] = packed
        return packed


def encode_text(text: str, known: PieceIds) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    if len(text) <= LONG_TEXT:
        return b"".join(map(known.__getitem__, PIECES.findall(text)))
    found = (m.group() for m in PIECES.finditer(text))
    return b"".join(iter(lambda: b"".join(map(known.__getitem__, islice(found, DECODE_SLICE))), b""))


def decode_ids(packed: bytes, tokens: np.ndarray) -> str:
    """The text of packed token ids; ids without a token raise an error, broken characters become U+FFFD."""
    ids, decoder = np.frombuffer(packed, dtype="<u4"), codecs.getincrementaldecoder("utf-8")("replace")
    parts = [decoder.decode(b"".join(tokens[ids[i : i + DECODE_SLICE]])) for i in range(0, len(ids), DECODE_SLICE)]
    return "".join(parts) + decoder.decode(b"", final=True)


#: The tables of this process, by vocabulary.  A worker process runs many tasks, which all go on with the same ones.
_kept: dict[str, tuple[PieceIds, np.ndarray]] = {}


def token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """The bytes of each token, by rank."""
    table = np.full(max(ranks.values()) + 1, None, dtype=object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out: str = "token_ids",
                     decoded: str | None = None, keep: list[str] | None = None, max_transitions: int | None = None) -> DataFrame:
    """Add `out`, the token ids of every whole text packed as little-endian unsigned 32-bit integers.

    With `decoded`, a column of that name has the text that the ids decode to.  A
    null or empty text gives empty bytes.  All other columns are kept, or those in
    `keep`; a column that has an added one's name is replaced.  `ranks` must hold
    all 256 single bytes, and travels to the executors once as a broadcast of the
    size of the vocabulary.

    A worker remembers `max_transitions` steps of the transducer, 400,000 by default,
    which take about 200 MB.  Fewer cost time where memory is short.
    """
    if any(bytes((b,)) not in ranks for b in range(256)):
        raise ValueError("the ranks must hold every single byte")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    vocabulary = hashlib.sha256(repr((max_transitions, sorted(ranks.items()))).encode()).hexdigest()

    def start():
        if vocabulary not in _kept:
            _kept.clear()
            _kept[vocabulary] = PieceIds(MergeTransducer(shared.value, max_transitions)), token_table(shared.value)
        known, tokens = _kept[vocabulary]

        def compute(inputs: list[pa.Array]) -> list[pa.Array]:
            ids = pa.array((encode_text(t.as_py() or "", known) for t in inputs[0]), pa.binary())
            return [ids] if decoded is None else [ids, pa.array((decode_ids(i.as_py(), tokens) for i in ids), pa.string())]

        return compute

    return add_columns(docs, [F.col(text_col).cast("string")], start, {out: "binary"} | ({decoded: "string"} if decoded else {}), keep, DOCUMENTS_AT_ONCE)


def decode_documents(coded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add `out`, the text of packed token ids; null ids give an empty text.  Other columns are kept."""
    shared = coded.sparkSession.sparkContext.broadcast(token_table(ranks))

    @F.pandas_udf("string")
    def decode(packed):
        return packed.map(lambda p: decode_ids(p or b"", shared.value))

    return coded.withColumn(out, decode(F.col(ids_col)))
