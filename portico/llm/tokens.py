"""Whole texts to token ids with a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's pre-tokeniser splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 400_000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Ids of a text as little-endian unsigned 32-bit numbers, equal to those of the tokenizer file.

    Ids never depend on more than the word between two single spaces, so words already met
    are looked up.  Texts with runs of spaces go to the tokenizer whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        special = self._special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        byte_of = _printed_bytes()
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}
        self._fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._words = _Words(self._encode)

    def encode(self, text: str) -> bytes:
        if "  " in text or text.endswith(" "):
            return self._encode(text)
        first, space, rest = text.partition(" ")
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        return self._encode(first) + b"".join([self._words[word] for word in rest.split(" ")]) if space else self._encode(first)

    def encode_marked(self, text: str) -> bytes:
        """As ``encode``, but a special token's string gives its id, as the tokenizer does unless told otherwise."""
        if not any(mark in text for mark in self._special):
            return self.encode(text)
        self._tokenizer.encode_special_tokens = False
        try:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        finally:
            self._tokenizer.encode_special_tokens = True

    def _encode(self, text: str) -> bytes:
        # The two libraries may class rare letters and spaces differently, so only Latin text takes the faster one.
        if text and max(text) < "ɐ":
            ids = self._fast.encode_ordinary(text)
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


class _Words(dict):
    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._encode(" " + word)
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per Python worker, since loading a vocabulary takes a while."""
    return TokenEncoder(path)


def _printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from character 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
