"""SentencePiece encoding that keeps the place of every piece in the original text.

The model's normaliser is read from its file: a compiled character map replaces the
longest prefix it knows at each place, and every byte it writes remembers the byte
range it came from.  Pieces never reach over the start of a new word (checked against
the vocabulary), so words are encoded once and remembered, and the lengths of the
pieces project them to byte spans of the original text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import ready

SPACE = "▁"           # how pieces write a blank
CHARACTERS_REMEMBERED = 5_000_000  # of known words; then a worker starts anew


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes, int, int]]:
    """(field number, value, start, end) of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        start, key = at, number()
        if key & 7 == 0:
            value: int | bytes = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            value = data[at:at + size]
            at += size
        yield key >> 3, value, start, at


def character_map(compiled: bytes) -> dict[str, str]:
    """All replacements of a compiled character map.

    It is a double-array trie over UTF-8 bytes, whose leaves point into a block of
    zero-terminated replacements.
    """
    if not compiled:
        return {}
    size, = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
    texts = compiled[4 + size:]

    def base(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    found, open_nodes = {}, [(base(units[0]), b"")]
    while open_nodes:
        node, prefix = open_nodes.pop()
        for byte in range(1, 256):
            child = node ^ byte
            if child >= len(units) or units[child] & 0x800000FF != byte:
                continue
            key, below = prefix + bytes([byte]), child ^ base(units[child])
            if units[child] >> 8 & 1:
                start = units[below] & 0x7FFFFFFF
                found[key.decode()] = texts[start:texts.index(b"\0", start)].decode()
            open_nodes.append((below, key))
    return found


class PieceModel:
    """A SentencePiece model whose normalisation is done here, with source alignment."""

    def __init__(self, model: bytes) -> None:
        # Settings of the normaliser: 2 character map, 3 blank in front, 4 single blanks
        # only, 5 blanks written as pieces write them.
        kept, settings = [], {}
        for number, value, start, end in _fields(model):
            if number == 3:
                settings = {n: v for n, v, _, _ in _fields(value)}
            else:
                kept.append(model[start:end])
        if not settings.get(5, 1):
            raise ValueError("models that do not escape blanks are not supported")
        self.replacements = character_map(settings.get(2, b""))
        self.blank_in_front, self.single_blanks = settings.get(3, 1), settings.get(4, 1)
        self.known = re.compile("|".join(map(re.escape, sorted(self.replacements, key=len, reverse=True)))
                                ) if self.replacements else None
        # The library then only cuts: no map, a blank in front, blanks kept.
        plain = b"\x0a\x08identity\x18\x01\x20\x00"
        self.cutter = sentencepiece.SentencePieceProcessor(
            model_proto=b"".join(kept) + b"\x1a" + bytes([len(plain)]) + plain)
        ids = range(self.cutter.get_piece_size())
        pieces = [self.cutter.id_to_piece(i) for i in ids]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("models with pieces that hold several words are not supported")
        self.lengths = np.array([1 if self.cutter.is_byte(i) else len(p.encode())
                                 for i, p in zip(ids, pieces)])
        if not any(map(self.cutter.is_byte, ids)):
            raise ValueError("models without byte pieces are not supported")
        # Of a text that the map leaves alone, a blank is one byte and not three.
        self.source_lengths = self.lengths - 2 * np.array([p.count(SPACE) for p in pieces])
        self.known_words: dict[str, tuple[int, ...]] = {"": (self.cutter.piece_to_id(SPACE),)}
        self.held = 0

    def normalised(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text after the character map, with blanks as ' ', and for each of its bytes
        the start of its source in bytes (with the end of the text last).  None means that
        every byte is its own source."""
        if self.known is None and not self.single_blanks:
            return text, None
        out, source, at, place = [], [], 0, 0

        def keep(part: str) -> None:
            nonlocal place
            size = len(part.encode("utf-8", "replace"))
            out.append(part)
            source.extend(range(place, place + size))
            place += size

        for match in self.known.finditer(text) if self.known else ():
            keep(text[at:match.start()])
            new = self.replacements[match[0]]
            out.append(new)
            source.extend([place] * len(new.encode()))
            place += len(match[0].encode())
            at = match.end()
        keep(text[at:])
        result, origin = "".join(out), np.array([*source, place])
        if self.single_blanks:
            data = np.frombuffer(result.encode("utf-8", "replace"), np.uint8)
            blank = data == 32
            drop = blank & np.concatenate(([True], blank[:-1]))
            if len(data) and blank[-1]:
                drop[len(np.trim_zeros(~blank, "b")):] = True
            result = data[~drop].tobytes().decode()
            origin = np.concatenate((origin[:-1][~drop], origin[-1:]))
        return result, origin

    def _words(self, normal: str) -> list[str]:
        """The words of a normalised text, each without the one blank before it."""
        if not normal:
            return []
        line = normal.replace(SPACE, " ")
        if not self.blank_in_front:
            if line[0] != " ":
                raise ValueError("models without a blank in front are not supported")
            line = line[1:]
        if "  " not in line and line[0] != " ":
            return line.split(" ")
        return [word[1:] for word in WORD.findall(" " + line)]

    def _learn(self, words: set[str]) -> None:
        """Encode the words not remembered yet, all in one call of the library."""
        if self.held > CHARACTERS_REMEMBERED:
            self.known_words, self.held = {"": (self.cutter.piece_to_id(SPACE),)}, 0
        new = list(words - self.known_words.keys())
        self.held += sum(map(len, new))
        self.known_words.update(zip(new, self.cutter.encode(new, num_threads=1)))

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], np.ndarray]]:
        """For each text the ids, as the library gives them, and the bounds of the pieces.

        Piece i covers the bytes from bounds[i] to bounds[i + 1] of the original UTF-8
        text.  The blank that the model puts in front has no source.  A null or empty
        text has no pieces.
        """
        normal = [self.normalised(text or "") for text in texts]
        words = [self._words(line) for line, _ in normal]
        self._learn(set().union(*words))
        word_ids, found = self.known_words.__getitem__, []
        for text, (line, origin), own in zip(texts, normal, words):
            ids = list(chain.from_iterable(map(word_ids, own)))
            found.append((ids, self._bounds(text or "", line, origin, ids)))
        return found

    def _bounds(self, text: str, line: str, origin: np.ndarray | None, ids: list[int]) -> np.ndarray:
        if not ids:
            return np.zeros(1, np.int64)
        front = 1 if self.blank_in_front else 0
        if origin is None and SPACE not in text:
            ends = np.cumsum(self.source_lengths[ids]) - front
        else:
            # Pieces write a blank with three bytes, and the blank in front too.
            data = np.frombuffer(line.encode("utf-8", "replace"), np.uint8)
            origin = np.arange(len(data) + 1) if origin is None else origin
            places = np.concatenate((np.full(3 * front, origin[0]),
                                     np.repeat(origin[:-1], np.where(data == 32, 3, 1)), origin[-1:]))
            ends = places[np.cumsum(self.lengths[ids])]
        return np.concatenate(([0], ends))

    def decode(self, ids: list[int]) -> str:
        return self.cutter.decode(ids)


WORD = re.compile(" *[^ ]+| +")


def read_model(path: str) -> bytes:
    """The model file, read once where the job is started and sent along with it."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text",
                  result: str = "pieces") -> DataFrame:
    """``docs`` with a struct column: ids, bounds (piece i covers the bytes bounds[i] to
    bounds[i + 1] of the original text) and decoded, the text that the ids give back.  A
    null text is encoded as empty."""
    ready(docs.sparkSession)

    @F.pandas_udf("ids array<int>, bounds array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = PieceModel(model)
        for texts in batches:
            yield pd.DataFrame([(np.array(ids, np.int32), bounds.astype(np.int32), pieces.decode(ids))
                                for ids, bounds in pieces.encode(texts.tolist())],
                               columns=["ids", "bounds", "decoded"])

    return docs.withColumn(result, encode(F.col(text_col)))


def piece_digests(docs: DataFrame, model: bytes, text_col: str = "text",
                  result: str = "pieces") -> DataFrame:
    """``docs`` with a struct column that sums up the pieces of each text: n_tokens,
    ids_sha256 (of the decimal ids joined by commas), decoded_sha256 (of the UTF-8 text that
    the ids give back) and n_bytes, the end of the last piece in the original text.

    The ids themselves stay in the worker, which saves sending them to the JVM.
    """
    ready(docs.sparkSession)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = PieceModel(model)
        decimal = [str(i) for i in range(len(pieces.lengths))].__getitem__
        for texts in batches:
            rows = []
            for ids, bounds in pieces.encode(texts.tolist()):
                listed, text = ",".join(map(decimal, ids)), pieces.decode(ids)
                rows.append((len(ids), sha256(listed.encode()).hexdigest(),
                             sha256(text.encode()).hexdigest(), int(bounds[-1])))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"])

    return docs.withColumn(result, digest(F.col(text_col)))
