"""Where the tokens of two tokenizers lie on each other, and how usual each meeting is in the corpus.

Both tokenizers cover the same bytes: a space and the text.  For every batch of
texts, each token's start is looked up among the other side's starts within
the same document (``merge_asof``), which finds the token that covers it; the
finds of both directions together are all overlaps.  Where tokens of both sides
end at the same byte, a group ends.

How many documents hold a pair of ids is counted over the corpus.  A batch
sends each of its different pairs once, gets back what the corpus holds of
them, and sums this for its documents, so no task needs the table of all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from warpscore.llm.pieces import read_model
from warpscore.llm.storage import stored
from warpscore.llm.word_tokens import read_tokenizer
from warpscore.sources.tables import read_table

CHARACTERS_AT_ONCE = 2_000_000
#: How byte-level vocabularies split texts before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_RUN = 1000


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: visible ones stand for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Ids of a byte-level tokenizer; the strings of special tokens are plain text."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        content = json.loads(definition)
        special = {t["id"] for t in content.get("added_tokens", [])}
        to_byte = _byte_characters()
        vocabulary = {i: bytes(to_byte[c] for c in entry) for entry, i in content["model"]["vocab"].items() if i not in special}
        self.bytes = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        ranks = [content["model"]["vocab"][a + b] for a, b in merges]
        # Ids in the order of their merges serve as ranks for the faster encoder.
        plain = not content.get("normalizer") and content["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        self.fast = None
        if plain and ranks == sorted(set(ranks)) and len(ranks) + 256 == len(vocabulary):
            self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks={v: i for i, v in vocabulary.items()}, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        # The faster encoder takes quadratic time on very long words.
        if self.fast and (len(text) < _LONG_RUN or _longest_run(text) < _LONG_RUN):
            return self.fast.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids


def _longest_run(text: str) -> int:
    """The longest stretch of bytes that are all spaces or all not."""
    space = np.frombuffer(text.encode(), np.uint8) <= 32
    edges = np.flatnonzero(space[1:] != space[:-1])
    return int(np.diff(edges, prepend=-1, append=len(space) - 1).max())


class Aligner:
    """Both tokenizers with the bytes of their tokens; keep one for each process."""

    def __init__(self, definition: str, model: bytes):
        self.first = ByteTokens(definition)
        self.second = SentencePieceProcessor(model_proto=model)
        size = self.second.get_piece_size()
        names = [self.second.id_to_piece(i) for i in range(size)]
        self.piece_bytes = [bytes([int(n[3:-1], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.widths = [np.array([len(b) for b in table]) for table in (self.first.bytes, self.piece_bytes)]
        self.ids_of_second = size
        # A token's decimal id, followed by a comma, by a bar or by a semicolon.
        most = max(map(len, self.widths))
        self.most = most
        self.printed = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object)

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides; none where they don't both cover a space and the text, or the text is empty or null."""
        if text:
            first, second, whole = self.first(" " + text), self.second.encode(text), b" " + text.encode()
            if b"".join(map(self.first.bytes.__getitem__, first)) == whole == b"".join(map(self.piece_bytes.__getitem__, second)):
                return first, second
        return [], []

    def align(self, texts: list[str | None]) -> Alignment:
        both = [self.tokens(t) for t in texts]
        sides = []
        for side in (0, 1):
            counts = np.array([len(pair[side]) for pair in both], np.int64)
            ids = np.fromiter((i for pair in both for i in pair[side]), np.int64, int(counts.sum()))
            ends = np.cumsum(self.widths[side][ids])
            document = np.repeat(np.arange(len(texts)), counts)
            sides.append(pd.DataFrame({"document": document, "start": ends - self.widths[side][ids], "end": ends, "id": ids}))
        return Alignment(len(texts), *sides)


@dataclass
class Alignment:
    """The tokens of some documents, laid end to end, on both sides."""

    documents: int
    first: pd.DataFrame
    second: pd.DataFrame

    def links(self) -> pd.DataFrame:
        """``document``, and the ids ``a`` and ``b`` of every two tokens that share a byte."""
        a, b = (side[["document", "start", "id"]].rename(columns={"id": name}) for side, name in ((self.first, "a"), (self.second, "b")))
        over = pd.merge_asof(a, b.assign(at=b["start"]), on="start", by="document")
        under = pd.merge_asof(b, a.assign(at=a["start"]), on="start", by="document")
        # Tokens that start together find each other both ways.
        return pd.concat([over, under[under["start"] != under["at"]]])[["document", "a", "b"]]

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token on either side: a group ends where both sides end a token."""
        ends = self.first["end"].to_numpy(), self.second["end"].to_numpy()
        shared = np.intersect1d(*ends, assume_unique=True)
        return np.searchsorted(shared, ends[0]), np.searchsorted(shared, ends[1])

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of either side and groups, per document."""
        a, b = (np.bincount(side["document"], minlength=self.documents) for side in (self.first, self.second))
        group = self.groups()[0]
        last = np.append(group[1:] != group[:-1], True)[: len(group)]
        return a, b, np.bincount(self.first["document"].to_numpy()[last], minlength=self.documents)

    def printed_groups(self, printed: np.ndarray, most: int) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = self.groups()
        closes_a, closes_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        out = np.empty(len(group_a) + len(group_b), object)
        # A group's own tokens and those of both sides before it decide each token's place.
        out[np.arange(len(group_a)) + np.searchsorted(group_b, group_a)] = printed[self.first["id"].to_numpy() + most * closes_a]
        out[np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")] = printed[self.second["id"].to_numpy() + 2 * most * closes_b]
        a, b, _ = self.counts()
        ends = np.cumsum(a + b)
        return ["".join(out[e - n : e].tolist())[:-1] for e, n in zip(ends, a + b)]


@lru_cache(maxsize=2)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Ids and texts of consecutive documents, about ``CHARACTERS_AT_ONCE`` characters at a time."""
    keys: list[int | None] = []
    texts: list[str | None] = []
    size = 0
    for batch in batches:
        for key, text in zip(batch.column("doc_id"), batch.column("text")):
            keys.append(key.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "") + 50
            if size >= CHARACTERS_AT_ONCE:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


_BLOCK = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
    "n_pairs array<int>, pairs array<int>, repeats array<int>, codes array<long>, holders array<int>"
)


def _blocks(definition: str, model: bytes):
    """One row per run of documents: their figures, and their different id pairs."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        for number, (keys, texts) in enumerate(_text_runs(batches)):
            found = own.align(texts)
            n_a, n_b, n_groups = found.counts()
            links = found.links()
            document = links["document"].to_numpy()
            codes, place = np.unique(links["a"].to_numpy() * own.ids_of_second + links["b"].to_numpy(), return_inverse=True)
            held, repeats = np.unique(document * max(1, len(codes)) + place, return_counts=True)
            holder, pairs = np.divmod(held, max(1, len(codes)))
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.printed_groups(own.printed, own.most)]
            row = {
                "block": (TaskContext.get().partitionId() << 32) + number,
                "doc_id": keys,
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": n_groups,
                "n_links": np.bincount(document, minlength=len(texts)),
                "groups_sha256": digests,
                "n_pairs": np.bincount(holder, minlength=len(texts)).astype(np.int32),
                "pairs": pairs.astype(np.int32),
                "repeats": repeats.astype(np.int32),
                "codes": codes,
                "holders": np.bincount(pairs, minlength=len(codes)).astype(np.int32),
            }
            types = {"doc_id": pa.int64(), "groups_sha256": pa.string()}
            yield pa.RecordBatch.from_pydict(
                {
                    name: pa.array([value]) if name == "block" else pa.ListArray.from_arrays([0, len(value)], pa.array(value, types.get(name)))
                    for name, value in row.items()
                }
            )

    return of


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's sums over its links, from what the corpus holds of its block's pairs."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].values for name in batch.schema.names if name not in ("block", "known")}
            known = batch.column("known")[i].values
            size = 0 if known is None else len(known)
            held, best = np.zeros(size, np.int64), np.zeros(size, bool)
            if size:
                place = known.field("place").to_numpy()
                held[place] = known.field("documents").to_numpy()
                best[place] = known.field("best").to_numpy(zero_copy_only=False)
            pairs, repeats = row.pop("pairs").to_numpy(), row.pop("repeats").to_numpy().astype(np.int64)
            ends = np.cumsum(row.pop("n_pairs").to_numpy())
            for name, value in (("n_best", best[pairs] * repeats), ("count_sum", held[pairs] * repeats)):
                upto = np.concatenate([[0], np.cumsum(value)])[np.concatenate([[0], ends])]
                row[name] = pa.array(np.diff(upto))
            yield pa.RecordBatch.from_pydict(row)


def alignment_figures(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document, how its tokens of both sides meet, and how many documents hold the same meetings.

    ``definition`` is a byte-level tokenizer's JSON (side a), ``model`` a
    SentencePiece model (side b).  ``n_best`` counts links whose pair of ids is
    held by as many documents as any pair of the same a; ``count_sum`` sums the
    holding documents over all links.  Texts that are null or empty, or that
    either side does not cover byte by byte, have zeros and an empty digest.
    Every row counts as a document, rows with equal or null ids too; columns
    other than ``doc_id`` and ``text`` are not used.
    """
    blocks = stored(documents.select("doc_id", "text").mapInArrow(_blocks(definition, model), _BLOCK), "aligned-tokens")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("codes", "holders")).alias("place", "pair"))
    pairs = pairs.select("block", "place", F.col("pair.codes").alias("code"), F.col("pair.holders").alias("holders"))
    counts = pairs.groupBy("code").agg(F.sum("holders").alias("documents"))
    own = Window.partitionBy(F.expr(f"code div {aligner(definition, model).ids_of_second}"))
    known = counts.withColumn("best", F.col("documents") == F.max("documents").over(own))
    back = pairs.drop("holders").join(known, "code").groupBy("block").agg(F.collect_list(F.struct("place", "documents", "best")).alias("known"))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return blocks.drop("codes", "holders").join(back, "block", "left").mapInArrow(_summed, schema)


def token_groups(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """The groups themselves: ``doc_id``, ``number`` from 0, and the ids ``a`` and ``b`` of each side.

    Texts without tokens, as in :func:`alignment_figures`, have no groups.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        for keys, texts in _text_runs(batches):
            found = own.align(texts)
            sides = [s[["id"]].assign(group=g) for s, g in zip((found.first, found.second), found.groups())]
            lists = [s.groupby("group")["id"].agg(list) for s in sides]
            document = found.first["document"].groupby(sides[0]["group"]).first().to_numpy()
            number = pd.Series(document).groupby(document).cumcount()
            keyed = pa.array([keys[d] for d in document], pa.int64())
            ids = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([keyed, pa.array(number, pa.int64()), pa.array(lists[0], ids), pa.array(lists[1], ids)], names=["doc_id", "number", "a", "b"])

    return documents.select("doc_id", "text").mapInArrow(of, "doc_id long, number long, a array<long>, b array<long>")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens by the byte-level and the SentencePiece vocabulary of ``$TOKENIZER_DIR``, aligned."""
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return alignment_figures(read_table(spark, data_dir, "documents"), definition, read_model())
