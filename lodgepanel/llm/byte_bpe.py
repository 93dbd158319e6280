"""Encoding with a byte-level BPE vocabulary inside tasks."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class ByteBpe:
    """A vocabulary as its rank file and its json file state it; travels to tasks as text.

    The rank file holds a base64 token and its id on each line. ``find_added`` tells whether
    tokens that stand for a whole string, such as an end mark, are found in texts.
    """

    ranks: str
    settings: str
    added: dict[str, int]
    find_added: bool

    @classmethod
    def read(cls, rank_file: str, find_added: bool) -> ByteBpe:
        """From a rank file and the json file of the same name beside it."""
        with open(rank_file, encoding="ascii") as ranks, open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as settings:
            stated = settings.read()
            return cls(ranks.read(), stated, {token["content"]: token["id"] for token in json.loads(stated)["added_tokens"]}, find_added)

    @cached_property
    def tokens(self) -> dict[bytes, int]:
        """Bytes and id of each ordinary token."""
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in self.ranks.splitlines() if line)}

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.tokens, special_tokens=self.added if self.find_added else {})

    @cached_property
    def _thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.settings)
        tokenizer.encode_special_tokens = not self.find_added
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text of any length."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            # The fast encoder's pattern search gives up on a run of about a million blanks.
            return np.array(self._thorough.encode(text, add_special_tokens=False).ids, "u4")
