"""Token ids of a lower-casing word tokenizer, with words looked up that were seen before.

The tokenizer splits texts at white space first, so the parts between spaces
and line breaks can be encoded one by one.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_KEPT = 500_000
#: Apostrophes part words in their own way, and special tokens hold ``<``, ``|`` and ``>``.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-&(-/:;=?@\[-`{}~]"
#: A word of Latin letters with punctuation after it: two units for the tokenizer.
_SIMPLE = f"^(?P<word>{_LETTERS})(?P<marks>{_MARKS}*)$"
_UNIT = re.compile(f"{_LETTERS}|{_MARKS}+")


class WordTokens:
    """Token ids of many texts at once; each different word is encoded once."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        #: For units alone: they need no normalising or splitting.
        self.units = Tokenizer(self.library.model)
        self.units.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.closes = np.zeros(self.library.get_vocab_size(), bool)
        self.closes[[i for piece, i in self.library.get_vocab().items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, parts: list[str]) -> None:
        units: list[str] = []
        whole: list[str] = []
        for part in parts:
            (units if _UNIT.fullmatch(part) else whole).append(part)
        runs = [units[i : i + 1000] for i in range(0, len(units), 1000)]
        found = self.units.encode_batch_fast(runs, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(e.ids, "<u4") for e in found)])
        # Each unit ends with the only id that closes a word.
        ends, data = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist(), ids.tobytes()
        self.known.update((u, data[start:end]) for u, start, end in zip(units, [0, *ends], ends))
        found = self.library.encode_batch_fast(whole, add_special_tokens=False)
        self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(whole, found))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        simple = pc.extract_regex(words.dictionary, _SIMPLE)
        first = pc.coalesce(pc.utf8_lower(pc.struct_field(simple, "word")), words.dictionary)
        units = pa.concat_arrays([first, pc.struct_field(simple, "marks").fill_null("")]).dictionary_encode()
        keys = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _KEPT:
            self.known = {"": b""}
        self._learn([k for k in keys if k not in self.known])
        found = [self.known[k] for k in keys]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)
        # Each position in the texts has two units, of which the second may be empty.
        places = units.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
        lengths = sizes[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        from_ = np.repeat((np.cumsum(sizes) - sizes)[places] - ends[:-1], lengths)
        return ids[from_ + np.arange(ends[-1])], np.diff(ends[2 * parts.offsets.to_numpy()])


@lru_cache(maxsize=2)
def _tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def tokens_of(definition: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids by the tokenizer of that JSON definition, and how many each has; known words are kept for the whole process."""
    return _tokens(definition)(texts)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON definition; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
