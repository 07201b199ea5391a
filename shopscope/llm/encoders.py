"""Encoding of whole texts with public tokenizer files, each distinct word once.

A tokenizer spends its time on normalising, splitting and merging. Where its
rules let no token cross a place in the text, the pieces on both sides can be
encoded alone; natural text repeats its words, so most pieces are known already.
"""

from __future__ import annotations

import json
import os
import re
from unicodedata import is_normalized

import numpy as np


from shopscope.llm.words import Vocabulary, ragged, segments, worker_store

# kinds of bytes: white space, ASCII letters, other ASCII, the apostrophe, bytes of other characters
_SPACE, _LETTER, _SIGN, _QUOTE, _OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, _SIGN, np.uint8)
    kind[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = _LETTER
    kind[[0x20, *range(0x09, 0x0E)]] = _SPACE
    kind[ord("'")] = _QUOTE
    kind[128:] = _OTHER
    return kind


def _word_cuts() -> np.ndarray:
    """Where a tokenizer that splits letters from signs and drops white space always splits.

    An apostrophe may belong to the letters after it (``'s``), and a byte of a
    character beyond ASCII may be a letter or a sign, so those places stay whole.
    """
    cut = np.zeros((5, 5), bool)
    cut[_SPACE, 1:] = cut[1:, _SPACE] = True
    cut[_LETTER, [_SIGN, _QUOTE]] = cut[_SIGN, _LETTER] = True
    return cut


def splits_words(path: str) -> bool:
    """Whether the tokenizer file splits letters, digits and signs and drops white space."""
    with open(path, encoding="utf-8") as f:
        steps = (json.load(f).get("pre_tokenizer") or {}).get("pretokenizers", [])
    return any(
        s["type"] == "Split" and s["invert"] and s["behavior"] == "Removed"
        and s["pattern"].get("Regex", "").endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        for s in steps
    )


class WordEncoder:
    """Ids of whole texts as the ``tokenizers`` library gives them, without added special tokens."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = splits_words(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special).encode()) if special else None
        self.kind, self.cut = _byte_kinds(), _word_cuts()
        # lower-case Latin letters as the byte-level step writes them
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [c for c in map(chr, range(ord("a"), 0x250)) if c.isalpha() and c == c.lower()]
        self.letters = {ord(c): as_bytes(c)[0][0] for c in letters if is_normalized("NFC", c)}
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+").fullmatch
        self.vocabulary = Vocabulary(self._encode_words)

    @staticmethod
    def of(path: str) -> WordEncoder:
        """The worker's encoder for this file, with the words it knows from earlier tasks."""
        store = worker_store()
        if ("encoder", path) not in store:
            store["encoder", path] = WordEncoder(path)
        return store["encoder", path]

    def _encode_words(self, found: list[str]) -> list[list[int]]:
        """Lower-case Latin words pass the normaliser and splitter as they are: the model alone encodes them."""
        model, plain, letters = self.tokenizer.model, self.plain, self.letters
        out = [[t.id for t in model.tokenize(w.translate(letters))] if plain(w) else None for w in found]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([found[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``data``, and the rows + 1 bounds between the texts' ids."""
        raw = data.tobytes()
        if not self.by_word or (self.special and self.special.search(raw)):
            texts = [raw[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum())), np.append(0, np.cumsum(counts))
        lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        starts, ends = segments(lower, bounds, self.kind, self.cut)
        kept = self.kind[lower[starts]] != _SPACE
        starts, ends = starts[kept], ends[kept]
        slots = self.vocabulary.look_up(lower, starts, ends)
        counts = self.vocabulary.counts[slots]
        ids = self.vocabulary.ids[ragged(self.vocabulary.starts[slots], counts)]
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, bounds)]


class PieceCounter:
    """Token counts of whole texts as the ``sentencepiece`` library gives them.

    In a model whose pieces hold a space mark only at their start, no piece
    reaches over the end of a word, and a text is counted word by word. Texts
    with outer or doubled spaces, or with the mark itself, go to the library whole.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces) and self.model.encode("a", out_type=str) == ["▁a"]
        self.kind = np.zeros(256, np.uint8)
        self.kind[0x20] = 1
        self.vocabulary = Vocabulary(lambda found: [[len(x)] for x in self.model.encode(found, num_threads=1)])

    @staticmethod
    def of(path: str) -> PieceCounter:
        store = worker_store()
        if ("counter", path) not in store:
            store["counter", path] = PieceCounter(path)
        return store["counter", path]

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of tokens of each text in ``data``."""
        out = np.zeros(len(bounds) - 1, np.int64)
        spaces = np.append(data, np.uint8(0x20)) == 0x20
        # a text is odd where a space is its first or last byte or follows another one
        odd = np.zeros(len(data) + 1, np.int64)
        odd[1:] = np.cumsum(spaces[:-1] & np.append(True, spaces[:-2]) if len(data) else [])
        full = np.flatnonzero(np.diff(bounds))
        whole = np.zeros(len(out), bool)
        whole[full] = (odd[bounds[full + 1]] != odd[bounds[full]]) | spaces[bounds[full]] | spaces[bounds[full + 1] - 1]
        if not self.by_word:
            whole[full] = True
        raw = data.tobytes()
        marks = [m.start() for m in re.finditer("▁".encode(), raw)]  # the mark itself may stand in a text
        whole[np.searchsorted(bounds, marks, "right") - 1] = True
        for i in np.flatnonzero(whole).tolist():
            out[i] = len(self.model.encode(raw[bounds[i]: bounds[i + 1]].decode()))
        starts, ends = segments(data, bounds, self.kind, np.array([[0, 1], [1, 0]], bool))
        text = np.searchsorted(bounds, starts, "right") - 1
        kept = (self.kind[data[starts]] == 0) & ~whole[text]
        slots = self.vocabulary.look_up(data, starts[kept], ends[kept])
        counts = self.vocabulary.ids[self.vocabulary.starts[slots]]
        return out + np.bincount(text[kept], counts, len(out)).astype(np.int64)


