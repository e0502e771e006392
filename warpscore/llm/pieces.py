"""SentencePiece encoding that knows which bytes of the original text each piece came from.

The normaliser reads the model's compiled character map and replaces the
longest known prefix at each place, recording for every output byte where in
the source it came from.  The sentencepiece library chooses the pieces; their
lengths, laid along the normalised text, then lead back to original byte spans.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from warpscore.sources.tables import read_table

_MARK = "▁".encode()
_CHUNKS_KEPT = 300_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol-buffer message: ``(number, value)``."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = number(at)
        if tag & 7 == 0:
            value, at = number(at)
        else:
            size, at = number(at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


class Normalizer:
    """The model's text normalisation, with source positions.

    ``charmap`` is the compiled map: the byte size of a double-array trie, the
    trie, then the replacements, each ended by a zero byte.
    """

    def __init__(self, charmap: bytes = b"", prefix: bool = True, squeeze: bool = True):
        self.prefix, self.squeeze = prefix, squeeze
        size = int.from_bytes(charmap[:4], "little")
        self.units = np.frombuffer(charmap[4 : 4 + size], "<u4").tolist()
        self.texts = charmap[4 + size :]

    @classmethod
    def of_model(cls, model: bytes) -> Normalizer:
        settings = dict(_fields(next((v for n, v in _fields(model) if n == 3), b"")))
        return cls(settings.get(2, b""), bool(settings.get(3, 1)), bool(settings.get(4, 1)))

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text`` from ``at``."""
        found, unit = None, self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                begin = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[begin : self.texts.index(b"\0", begin)]
        return found

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them and for the end the source offset."""
        if not self.units and not self.squeeze:
            data = np.frombuffer(text, np.uint8)
            source = np.repeat(np.arange(len(data)), np.where(data == 32, len(_MARK), 1))
            lead = len(_MARK) if self.prefix and text else 0
            out = (b" " * bool(lead) + text).replace(b" ", _MARK)
            return out, np.concatenate([np.zeros(lead, np.int64), source, [len(text)]])
        parts, at = [], 0
        while at < len(text):
            width = 1 if text[at] < 128 else 2 if text[at] < 224 else 3 if text[at] < 240 else 4
            size, new = (self.units and self.longest(text, at)) or (width, text[at : at + width])
            parts += [(new[i : i + 1], at) for i in range(len(new))]
            at += size
        end = len(text)
        if self.squeeze:
            kept = []
            for byte, origin in parts:
                if byte != b" " or (kept and kept[-1][0] != b" "):
                    kept.append((byte, origin))
            if kept and kept[-1][0] == b" ":
                end = kept.pop()[1]
            parts = kept
        if self.prefix and parts:
            parts.insert(0, (b" ", parts[0][1]))
        out = [(_MARK if byte == b" " else byte, origin) for byte, origin in parts]
        return b"".join(b for b, _ in out), np.array([o for b, o in out for _ in b] + [end], np.int64)


class PieceEncoder:
    """Encodes texts with one model; keep one for each process."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.normalizer = Normalizer.of_model(model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.widths = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.space = np.array([self.library.piece_to_id("▁")], "<u4").tobytes()
        # Words can be encoded one by one if no piece reaches over the space before a word.
        plain = self.normalizer.prefix and not self.normalizer.squeeze and not self.normalizer.units
        self.by_word = plain and not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        """Exactly the library's ids, without begin and end."""
        # A mark within the text joins the spaces around it.
        if not self.by_word or not text or "▁" in text:
            return np.array(self.library.encode(text), "<u4")
        # A space that follows a space belongs to the next word.
        words, held = [], ""
        for part in text.split(" "):
            if part:
                words.append(held + part)
                held = ""
            else:
                held += " "
        if held:
            return np.array(self.library.encode(text), "<u4")
        missing = list({w for w in words if w not in self.known})
        if missing:
            if len(self.known) > _CHUNKS_KEPT:
                self.known, missing = {}, list(set(words))
            for word, found in zip(missing, self.library.encode(missing, num_threads=1)):
                self.known[word] = np.array(found, "<u4").tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first byte and end byte of each piece in the UTF-8 text."""
        ids = self.ids(text)
        normal, source = self.normalizer(text.encode())
        if self.library.unk_id() in ids:
            pieces = self.library.encode(text, return_type="proto").pieces
            ends = np.cumsum([len(p.piece.encode()) for p in pieces])
        else:
            ends = np.cumsum(self.widths[ids])
        if len(ids) and ends[-1] != len(normal):
            raise ValueError("the pieces do not cover the normalised text")
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ids) else np.zeros(0, np.int64)
        return ids, source[starts], source[ends.astype(np.int64)]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends`` (byte spans of the pieces) to every row.

    Columns of those names are replaced.  Null texts count as empty, and empty
    texts have no pieces.
    """

    @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>")
    def pieces(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[x.astype(np.int32) for x in row] for row in (encoder(model).encode(t or "") for t in texts)], columns=["ids", "starts", "ends"])

    found = documents.withColumn("pieces", pieces(F.col("text")))
    return found.withColumns({c: F.col("pieces")[c] for c in ("ids", "starts", "ends")}).drop("pieces")


def _digests(model: bytes):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        begin, end = (np.array([i], "<u4") for i in (own.library.bos_id(), own.library.eos_id()))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids, _, ends = own.encode(text.as_py() or "")
                ids = np.concatenate([begin, ids, end])
                decoded = own.library.decode(ids.tolist())
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), int(ends[-1]) if len(ends) else 0))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string()), pa.array(columns[3], pa.int64())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"],
            )

    return of


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Digests of every text's ids (begin and end included) and of the text they decode to.

    ``covered_bytes`` is where the last piece ends in the original text.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    return documents.select("doc_id", "text").mapInArrow(_digests(model), schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document as digests, with the round trip through the decoder."""
    return piece_digests(read_table(spark, data_dir, "documents"), read_model())
