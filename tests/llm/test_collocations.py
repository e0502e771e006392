"""Frequent phrases and their ranks against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from warpscore.llm import collocations
from warpscore.llm.phrase_trie import PhraseTrie


def plain(rows, least: int, longest: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\f\r]", text):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent, ranked = {p: a for p, a in found.items() if len(p) > 1 and a >= least}, []
        for phrase, a in frequent.items():
            around = any(
                b >= a and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p))) for p, b in frequent.items()
            )
            cuts = [(1000 * a * words[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if not around:
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHARACTERS_AT_ONCE", 3000)
    monkeypatch.setattr(collocations, "POSITIONS_AT_ONCE", 500)
    rng = random.Random(3)
    vocabulary = ["The", "the", "of", "in", "é", "É", "new", "york", "city", "hall", "a\x85b", "x\x00", *(f"w{i}" for i in range(40))]
    fixed = ["new york city hall", "New  York\tcity", "of the", "ha ha ha ha ha ha ha", "end. Of the", "é É é"]
    rows: list[tuple] = [(None, None), ("en", ""), ("en", " \t\n"), (None, "new york city hall " * 40), ("und", "new york")]
    for i in range(900):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randrange(1, 30))]
        rows.append((("en", "de", None)[i % 3 if i % 4 else 0], rng.choice((" ", " ", ", ", "\n")).join(parts)))
    rows += [("en", "same row with these words")] * 30
    table = spark.createDataFrame([(i, lang, text, "x") for i, (lang, text) in enumerate(rows)], "id long, lang string, text string, words string").repartition(3)
    for least, tries in ((12, 30), (25, 500_000)):
        phrases = collocations.frequent_phrases(table, least=least, trie_phrases=tries)
        found = sorted(tuple(r) for r in collocations.collocations(phrases, top=50).collect())
        assert found == plain(rows, least, 5, 50)
    assert collocations.collocations(collocations.frequent_phrases(table.limit(0))).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, n, l, r = 3_000_000_000_001, 90_000_000_000_000, 3_000_000_000_007, 3_000_000_000_011
    rows = spark.createDataFrame([("en", "a b", ["a", "b"], a, n, [l, a], [r, a], None)], "lang string, phrase string, words array<string>, a long, n long, starts array<long>, ends array<long>, within long")
    assert collocations.collocations(rows).first().score == 1000 * a * n // (l * r)


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(4)
    words = (rng.zipf(1.3, 60_000) % 5000).astype(np.int32)
    phrases = np.unique(np.stack([words[i : i + 3] for i in range(0, 40_000, 2)]), axis=0)
    phrases = phrases[(phrases > 0).all(axis=1)]
    trie = PhraseTrie.from_bytes(PhraseTrie.build(phrases, np.arange(1, len(phrases) + 1)).to_bytes())
    known = {tuple(p): i for i, p in enumerate(phrases.tolist(), 1)}
    assert trie.search(words).tolist() == [known.get(tuple(words[i : i + 3].tolist()), 0) for i in range(len(words))]
    assert len(trie.base) < 12 * len(phrases)


def test_looking_words_up_makes_no_row_for_each_word(spark, monkeypatch):
    plans, stored = {}, collocations.stored

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(collocations, "stored", noted)
    table = spark.createDataFrame([("en", "new york " * 9), (None, "new york")], "lang string, text string")
    assert collocations.frequent_phrases(table, least=5, longest=2).count() == 2
    assert not any(step in plans["frequent-words"] for step in ("Join", "Generate", "Aggregate"))
