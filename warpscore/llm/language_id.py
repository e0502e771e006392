"""Language identification with spans: which language each stretch of a text is in.

Every word is scored for every language by its hashed character bigrams and
trigrams.  The script of the word first narrows the languages that come into
question.  Viterbi decoding over the words, with a penalty for each switch of
language, then labels spans.  Texts are decoded side by side in NumPy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.sources.tables import read_table

BUCKETS = 1 << 16
_LETTERS = re.compile(r"[^\W\d_]+")
_LETTER = r"\p{L}"
_CHARS_AT_ONCE = 8_000_000
_WORDS_KEPT = 200_000

#: First code points of Unicode script ranges, in order; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "other Indic"), (0x0E00, "Thai"), (0x0E80, "other Asian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"),
]
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_OF = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


def _words(text: str) -> list[str]:
    """Runs of letters in lower case; fractions, superscripts and other numbers within them are left out."""
    found = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in _LETTERS.findall(text.lower())]
    return [w for w in found if w]


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed bigrams and trigrams of some words, each word between ``<`` and ``>``.

    Returns a row of two buckets for each character (``BUCKETS`` where the gram
    would leave the word), where each word begins, and the script of its first
    letter, by place in the sorted script names.
    """
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
    ahead = np.concatenate([codes, [0, 0]]).astype(np.uint32)
    two = ahead[:-2] * np.uint32(0x9E3779B1) + ahead[1:-1] * np.uint32(0x85EBCA77)
    three = (two ^ (two >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + ahead[2:] * np.uint32(0xC2B2AE3D)
    buckets = np.stack([np.where(left > n, gram >> np.uint32(16), BUCKETS) for n, gram in ((1, two), (2, three))], axis=1)
    scripts = _SCRIPT_OF[np.searchsorted(_SCRIPT_STARTS, codes[starts + 1], "right") - 1]
    return buckets, starts, scripts


@dataclass
class LanguageModel:
    """Log-probability by gram bucket and language, and the scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray
    switch: float = 12.0
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32), repr=False)

    def score(self, words: list[str]) -> np.ndarray:
        """Each word's score by language, 0 for the best; all 0 if no language uses the word's script."""
        buckets, starts, scripts = _grams(words)
        scores = np.add.reduceat(self.weights[buckets].sum(axis=1), starts, axis=0)
        uses = self.uses[:, scripts].T
        best = np.where(uses, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(uses, scores - best, np.where(uses.any(axis=1, keepdims=True), -2 * self.switch, 0.0))

    def rows(self, words: list[str]) -> np.ndarray:
        """Scores of the words, as rows; words seen before are looked up."""
        known = self._known
        missing = set(words).difference(known)
        if len(known) + len(missing) > len(self._scores):
            known.clear()
            missing = set(words)
            self._scores = np.empty((max(_WORDS_KEPT, len(missing)), len(self.languages)), np.float32)
        if missing:
            new = list(missing)
            self._scores[len(known) : len(known) + len(new)] = self.score(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
        return self._scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    grams, scripts = {}, {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            own, used = grams.setdefault(lang, np.zeros(BUCKETS, np.int64)), scripts.setdefault(lang, Counter())
            if words := _words(text):
                buckets, _, found = _grams(words)
                own += np.bincount(buckets.ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                used.update((BUCKETS + found).tolist())
    for lang, own in grams.items():
        at = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": at, "n": own[at]})
        yield pd.DataFrame({"lang": lang, "bucket": list(scripts[lang]), "n": list(scripts[lang].values())}, dtype=object)


def train_language_model(labelled: DataFrame, documents: int = 4000) -> LanguageModel | None:
    """Learn from about ``documents`` rows of ``text`` and ``lang``, picked by a hash of the text.

    Rows without text or language are left out.  Without any, there is no model.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    total = usable.count()
    share = min(1.0, documents / max(total, 1))
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    counts = picked.mapInPandas(_count_grams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(_SCRIPT_NAMES), len(languages)))
    table[counts["bucket"], counts["lang"].map(languages.index)] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:].T
    uses = scripts > 0.01 * scripts.sum(axis=1, keepdims=True)
    weights = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    weights[:BUCKETS] = np.log(grams / grams.sum(axis=0))
    return LanguageModel(languages, weights, uses)


def best_path(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word on the best path of its text.

    Rows of ``scores`` are words, text after text; ``starts`` and ``lengths``
    say where each text lies.  All texts take a step together, the longest first.
    """
    if not len(scores):
        return np.zeros(0, np.int16)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    came = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(starts), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, now = starts[:n] + t, value[:n]
        top = now.argmax(axis=1)
        moved = now[np.arange(n), top][:, None] - switch
        stay = now >= moved
        came[at] = np.where(stay, own, top[:, None])
        value[:n] = np.where(stay, now, moved) + scores[at]
    labels, now = np.empty(len(scores), np.int16), value.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return labels


def _label(model: LanguageModel | None):
    names = np.array(model.languages if model else [], dtype=object)

    def some(texts: list[str | None]) -> pd.DataFrame:
        rows, sizes, lengths = [np.zeros((0, len(names)), np.float32)], [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = _words(text) if text and model else []
            lengths[i] = len(words)
            if words:
                rows.append(model.rows(words))
                sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
        starts = np.cumsum(lengths) - lengths
        labels = best_path(np.concatenate(rows), starts, lengths, model.switch if model else 0.0)
        letters, out = np.concatenate(sizes), []
        for start, n in zip(starts, lengths):
            if not n:
                out.append(("und", 0.0, []))
                continue
            own = labels[start : start + n]
            share = np.bincount(own, letters[start : start + n], len(names))
            edges = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [n]])
            spans = [{"lang": names[own[a]], "first": int(a), "last": int(b) - 1} for a, b in zip(edges[:-1], edges[1:])]
            out.append((names[share.argmax()], float(share.max() / share.sum()), spans))
        return pd.DataFrame(out, columns=["lang_pred", "score", "spans"])

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // _CHARS_AT_ONCE
            for _, part in batch.groupby(size.to_numpy(), sort=False):
                found = some([t if isinstance(t, str) else None for t in part["text"]])
                yield pd.concat([part.drop(columns="text").reset_index(drop=True), found], axis=1)

    return of


def identify_languages(documents: DataFrame, model: LanguageModel | None, keys: str = "doc_id long") -> DataFrame:
    """Label whole texts: ``lang_pred``, ``score`` and ``spans`` beside the key columns.

    ``keys`` names the columns to carry along, with types.  ``lang_pred`` is
    the language of most letters, ``score`` their share, and ``spans`` lists
    ``(lang, first word, last word)``.  A text that is null or has no letter is
    ``und`` with score 0 and no spans; so is every text without a model.
    """
    names = [k.split()[0] for k in keys.split(",")]
    schema = f"{keys}, lang_pred string, score double, spans array<struct<lang:string,first:int,last:int>>"
    return documents.select(*names, "text").mapInPandas(_label(model), schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_language_model(documents.where(~held_out).select("text", "lang"))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose text is in some language, with all their columns; texts without letters go.

    Where no row has a ``lang`` to learn from, every text with a letter stays.
    """
    model = train_language_model(documents.select("text", "lang"))
    if model is None:
        return documents.where(F.col("text").rlike(_LETTER))
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("text_key"), "text")
    rejected = identify_languages(keyed, model, "text_key long").where("lang_pred = 'und'").select(F.col("text_key").alias("rejected_key")).distinct()
    return documents.join(rejected, F.xxhash64("doc_id", "text") == F.col("rejected_key"), "left_anti")
