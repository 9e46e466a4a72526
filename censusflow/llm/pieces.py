"""SentencePiece BPE encoding and decoding.

A merge-type vocabulary encodes a text by joining the best-scored adjacent
pair again and again.  The same ids follow, without simulating the merges,
from one property: a sequence of pieces is the encoding exactly if each two
neighbours, merged anew from their characters, come out as those two pieces.
So the encoder walks the text with the longest piece at each position, checks
it against its left neighbour, tries shorter pieces, and steps back where none
fits, remembering failed positions in a bit field.  Its time grows with the
length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, groupby

import ahocorasick
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

SPACE = "▁"
_UNKNOWN = " ⁇ "
_KEPT_PAIRS = 250_000
_KEPT_BYTES = 30_000_000  # of encoded units, and as much of those before
_LONGEST_KEPT = 48
_ROWS_AT_ONCE = 200


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does with a BPE model
    that has byte pieces, an identity normaliser and a dummy prefix; other
    models raise ValueError."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        special = {i for i in range(size) if vocabulary.is_control(i) or vocabulary.is_unknown(i)}
        if any(vocabulary.is_unused(i) for i in range(size)) or vocabulary.normalize(" ﬁ  x ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("only models with an identity normaliser, a dummy prefix and no unused pieces are supported")
        plain = [i for i in range(size) if i not in special and not vocabulary.is_byte(i)]
        self.ids = {vocabulary.id_to_piece(i): i for i in plain}
        self.scores = {piece: vocabulary.get_score(i) for piece, i in self.ids.items()}
        self.bytes_first = vocabulary.piece_to_id("<0x00>")
        if not vocabulary.is_byte(self.bytes_first):
            raise ValueError("only models with byte pieces are supported")
        # What each id stands for in a decoded text, in UTF-8.
        self.surfaces = [vocabulary.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for i in special:
            self.surfaces[i] = _UNKNOWN.encode() if vocabulary.is_unknown(i) else b""
        for byte in range(256):
            self.surfaces[self.bytes_first + byte] = bytes([byte])
        self.plain = frozenset(plain)
        joined = [p for p in self.ids if len(p) > 1]
        # No piece reaches from a word into the next space, or over a character that is only a piece by itself.
        if any(SPACE in p.lstrip(SPACE) for p in joined):
            raise ValueError("only models whose pieces end before a space are supported")
        alone = "" if any("\n" in p for p in joined) else "\n"
        self.units = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|\n")
        self.shorter: dict[str, str | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_before: dict[str, tuple[int, ...]] = {}
        self.known_bytes = 0

    @cached_property
    def backwards(self) -> ahocorasick.Automaton:
        """All pieces, reversed: matches that end at a position of a reversed text
        are those that start there in the text itself."""
        automaton = ahocorasick.Automaton()
        for piece in self.ids:
            automaton.add_word(piece[::-1], piece)
        automaton.make_automaton()
        return automaton

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair, leftmost first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: str, right: str) -> bool:
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) >= _KEPT_PAIRS:
                self.fits.clear()
            found = self.fits[left, right] = self.merged(left + right) == [left, right]
        return found

    def _next_shorter(self, piece: str) -> str | None:
        if piece not in self.shorter:
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)
        return self.shorter[piece]

    def _walk(self, text: str, longest: dict[int, str], start: int, end: int) -> list[int]:
        """The ids of text[start:end], whose characters are all pieces.

        ``longest`` has the longest piece that starts at each position,
        counted from the text's end."""
        fits, last = self.fits, len(text) - 1
        pieces: list[str] = []
        left, failed, at = "", 0, start
        while at < end:
            piece = longest[last - at]
            while True:
                after = at + len(piece)
                if not failed >> after & 1:
                    if not left:
                        break
                    fit = fits.get((left, piece))
                    if fit or fit is None and self._fit(left, piece):
                        break
                piece = self._next_shorter(piece)
                while piece is None:  # nothing fits here: give up the piece before
                    failed |= 1 << at
                    at -= len(left)
                    piece = self._next_shorter(pieces.pop())
                    left = pieces[-1] if pieces else ""
            pieces.append(piece)
            left, at = piece, after
        return [self.ids[p] for p in pieces]

    def _encode_unit(self, unit: str) -> tuple[int, ...]:
        # Matches that end at one position come longest first; the last entry for a key stays.
        longest = dict(reversed(list(self.backwards.iter(unit[::-1]))))
        size = len(unit)
        if len(longest) == size:
            return tuple(self._walk(unit, longest, 0, size))
        out: list[int] = []
        at = 0
        while at < size:
            end = at
            while end < size and size - 1 - end in longest:
                end += 1
            if end > at:
                out += self._walk(unit, longest, at, end)
            if end < size:  # a character outside the vocabulary: its bytes
                out += [self.bytes_first + byte for byte in unit[end].encode()]
            at = end + 1
        return tuple(out)

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text, without begin or end ids; none for null or empty."""
        if not text:
            return []
        known = self.known
        units = self.units.findall(SPACE + text.replace(" ", SPACE))
        out = []
        for unit in units:
            ids = known.get(unit)
            if ids is None:
                ids = self.known_before.get(unit) or self._encode_unit(unit)
                if len(unit) <= _LONGEST_KEPT:
                    if self.known_bytes >= _KEPT_BYTES:  # what is still used moves on to the new ones
                        self.known_before = known
                        known = self.known = {}
                        self.known_bytes = 0
                    known[unit] = ids
                    self.known_bytes += 200 + 2 * len(unit) + 8 * len(ids)
            out.append(ids)
        return list(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that form no character become U+FFFD each."""
        parts = list(map(self.surfaces.__getitem__, ids))
        # Encoding puts a space in front; decoding takes it from the first piece that shows.
        shown = next((i for i, part in enumerate(parts) if part), None)
        if shown is not None and ids[shown] in self.plain and parts[shown][:1] == b" ":
            parts[shown] = parts[shown][1:]
        try:
            return b"".join(parts).decode()
        except UnicodeDecodeError:
            # Bytes on the two sides of a begin or end id don't form a character.
            runs = groupby(parts, key=bool)
            return "".join(_decode_each(b"".join(run)) for shows, run in runs if shows)


def _decode_each(raw: bytes) -> str:
    out = []
    while raw:
        try:
            out.append(raw.decode())
            break
        except UnicodeDecodeError as error:
            out.append(raw[:error.start].decode() + "�")
            raw = raw[error.start + 1:]
    return "".join(out)


def read_model(path: str) -> bytes:
    """A model file's bytes; they are sent to the executors with the task."""
    with open(path, "rb") as file:
        return file.read()


def _codec(shared: Broadcast) -> PieceCodec:
    """The codec of this Python worker, made once and kept for its next tasks."""
    kept = shared.value
    if "codec" not in kept:
        kept["codec"] = PieceCodec(kept["model"])
    return kept["codec"]


def _decoder(shared: Broadcast):
    @F.pandas_udf("string")
    def piece_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        for batch in batches:
            yield pd.Series(["" if x is None else codec.decode(x.tolist()) for x in batch], index=batch.index, dtype=object)

    return piece_text


def encode(documents: DataFrame, model: bytes, *, text: str = "text", ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """``documents`` with each text's ids as an array of int in column ``ids`` and,
    if ``decoded`` names a column, the text that these ids stand for in that one.

    Null and empty texts have no ids, which stand for an empty text.  All rows and
    other columns stay; columns that already have the new names are replaced.
    Both steps run in one Python worker, a few rows at a time."""
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})
    at = documents.columns.index(text)
    kept = [i for i, name in enumerate(documents.columns) if name not in (ids, decoded)]
    schema = StructType([documents.schema[i] for i in kept]).add(ids, ArrayType(IntegerType()))
    if decoded:
        schema.add(decoded, "string")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                found = [codec.encode(t.as_py()) for t in rows.column(at)]
                new = [pa.array(found, pa.list_(pa.int32()))]
                if decoded:
                    new.append(pa.array(map(codec.decode, found), pa.string()))
                yield pa.RecordBatch.from_arrays([rows.column(i) for i in kept] + new, schema.names)

    return documents.mapInArrow(encoded, schema)


def decode(documents: DataFrame, model: bytes, *, ids: str = "piece_ids", text: str = "decoded_text") -> DataFrame:
    """``documents`` with the text that each array of ids stands for in column ``text``.

    Null counts as no ids and gives an empty text.  All rows and other columns
    stay; a column that already has the name ``text`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})
    return documents.withColumn(text, _decoder(shared)(ids))
