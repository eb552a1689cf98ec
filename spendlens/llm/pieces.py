"""Pieces of a SentencePiece model, with the bytes of the text that each one stands for.

A text is normalised by the model's own rules: at every place the longest entry of the
compiled character map is replaced, and the source position of every produced byte is kept.
The model then splits the normalised text, and each piece is traced back to its source bytes.

Models without a character map never join a piece across the start of a word, so their texts are encoded
word by word; each distinct word of a task is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from spendlens.llm.texts import blocks

SPACE = "▁"
_SPACE_BYTES = SPACE.encode()
#: A word with the spaces before it.
_WORD = re.compile(" +[^ ]*")
#: Words remembered in a task before it starts afresh.
REMEMBERED = 150_000
#: Bytes of text encoded at once.
BLOCK_BYTES = 1 << 18


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        size = {0: 0, 1: 8, 5: 4}.get(key & 7)
        if size == 0:
            yield key >> 3, number()
            continue
        size = number() if size is None else size
        yield key >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """Longest-prefix replacements, read from a compiled map (a double-array trie and its strings)."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.strings = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        found, node = None, 0
        unit = self.units[0]
        for stop in range(at, len(text)):
            node ^= (unit >> 10) << ((unit & 512) >> 6) ^ text[stop]
            unit = self.units[node]
            if unit & 0x800000FF != text[stop]:
                break
            if unit >> 8 & 1:
                leaf = self.units[node ^ (unit >> 10) << ((unit & 512) >> 6)] & 0x7FFFFFFF
                found = stop + 1 - at, self.strings[leaf : self.strings.index(b"\0", leaf)]
        return found


class PieceEncoder:
    """Encodes texts with a model, keeping the source bytes of each piece."""

    def __init__(self, model: bytes):
        spec = dict(_fields(b"".join(value for field, value in _fields(model) if field == 3)))
        self.map = CharacterMap(spec.get(2, b"")) if spec.get(2) else None
        self.prefix, self.squeeze = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Texts arrive normalised: the copy of the model that splits them leaves them as they are.
        plain = b"\x0a\x08identity\x12\x00\x18\x00\x20\x00\x28\x00"
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(plain)]) + plain)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if not any(self.model.is_byte(i) for i in range(len(pieces))):
            raise ValueError("the model must have byte fallback")
        self.size = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        joined = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.by_word = self.map is None and self.prefix and not self.squeeze and not joined
        self._forget()

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised text, and the source bytes read before it and after each of its bytes."""
        parts, read, at = [], [0], 0
        while at < len(text):
            width = 1 if text[at] < 0x80 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
            size, new = self.map and self.map.longest(text, at) or (width, text[at : at + width])
            at += size
            new = new.replace(b" ", _SPACE_BYTES)
            while self.squeeze and new.startswith(_SPACE_BYTES) and (not parts or parts[-1].endswith(_SPACE_BYTES)):
                new = new[len(_SPACE_BYTES) :]
            if new:
                parts.append(new)
                read += [at] * len(new)
            else:  # dropped bytes belong to what stands before them
                read[-1] = at if parts else 0
        result = b"".join(parts)
        if self.squeeze:
            result = result.removesuffix(_SPACE_BYTES)
        if result and self.prefix:
            return _SPACE_BYTES + result, np.array([0] * len(_SPACE_BYTES) + read[: len(result) + 1])
        return result, np.array(read[: len(result) + 1])

    def _words(self, text: str) -> list[str]:
        """The parts of a text that are encoded on their own, each without the space before it."""
        if not text or SPACE in text:
            return [text] * bool(text)
        if text[0] == " " or "  " in text:
            return [word[1:] for word in _WORD.findall(" " + text)]
        return text.split(" ")

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words and the number of source bytes under each piece."""
        found = self.splitter.encode([SPACE + word.replace(" ", SPACE) for word in words], num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), dtype=np.int32)
        source = np.frombuffer(" ".join(["", *words]).encode(), dtype=np.uint8)
        # The words lie end to end; a space became three bytes, every other byte stayed one.
        read = np.repeat(np.arange(1, len(source) + 1), np.where(source == ord(" "), len(_SPACE_BYTES), 1))
        widths = np.diff(read[np.cumsum(self.size[ids]) - 1], prepend=0).astype(np.int32)
        counts = np.fromiter(map(len, found), dtype=np.int64)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids, self.widths = np.concatenate([self.ids, ids]), np.concatenate([self.widths, widths])

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first = np.zeros(1, dtype=np.int64)
        self.ids = self.widths = np.zeros(0, dtype=np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the source byte of its text at which each piece ends, and each text's first piece."""
        if not self.by_word:
            return self._encode_whole(texts)
        if len(self.known) > REMEMBERED:
            self._forget()
        lines = [self._words(text) for text in texts]
        words = list(chain.from_iterable(lines))
        if new := set(words).difference(self.known):
            self._learn(list(new))
        word = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        # Copy each word's stretch of the remembered pieces.
        counts = self.first[word + 1] - self.first[word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(self.first[word] - ends[:-1], counts) + np.arange(ends[-1])
        first = ends[np.cumsum([0, *map(len, lines)])]
        read = np.concatenate([[0], np.cumsum(self.widths[at], dtype=np.int64)])
        # The space put before each text is not part of it.
        stops = read[1:] - np.repeat(read[first[:-1]], np.diff(first)) - 1
        return self.ids[at], stops.astype(np.int32), first

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, stops = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for text in texts:
            normal, read = self.normalize(text.encode())
            ids.append(np.array(self.splitter.encode(normal.decode()), dtype=np.int32))
            stops.append(read[np.cumsum(self.size[ids[-1]])].astype(np.int32))
        return np.concatenate(ids), np.concatenate(stops), np.cumsum([len(part) for part in ids])


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``stops`` and ``decoded`` of every row of ``docs(doc_id, text, ...)``.

    ``ids`` are those of the model in the local file ``model_path``, without begin or end marks. Piece ``i`` stands for
    the bytes of the text from ``stops[i - 1]`` (0 for the first) to ``stops[i]``.
    ``decoded`` is the model's text for the ids. Null and empty texts have no pieces. The
    driver reads the file and ships it with the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        encoder = PieceEncoder(model.value)
        for batch in batches:
            start = 0
            for texts in blocks(batch.column("text"), BLOCK_BYTES):
                ids, stops, first = encoder.encode([text.decode("utf-8", "replace") for text in texts])
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(part)) for part in (ids, stops)]
                decoded = encoder.model.decode([ids[a:b].tolist() for a, b in zip(first, first[1:])], num_threads=1)
                own = batch.column("doc_id").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([own, *lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "stops", "decoded"])
                start += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, ids array<int>, stops array<int>, decoded string"
    )
