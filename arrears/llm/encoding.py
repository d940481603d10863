"""Tokenizers and bounded caches that a Python worker keeps between its tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

from tokenizers import Tokenizer

GENERATION = 400_000


class RecentCache:
    """A mapping that keeps at least the last ``GENERATION`` entries used and at most twice as many."""

    def __init__(self) -> None:
        self.young: dict = {}
        self.old: dict = {}

    def get(self, key):
        value = self.young.get(key)
        if value is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key, value) -> None:
        self.add({key: value})

    def find(self, keys: Iterable) -> dict:
        """The entries that some keys have."""
        young, old = self.young, self.old
        found = {key: value for key in keys if (value := young.get(key)) is not None or (value := old.get(key)) is not None}
        self.add(found)
        return found

    def add(self, entries: dict) -> None:
        if len(self.young) >= GENERATION:
            self.old, self.young = self.young, {}
        self.young.update(entries)


@lru_cache(maxsize=2)
def worker_tokenizer(definition: str) -> tuple[Tokenizer, RecentCache, re.Pattern | None]:
    """The tokenizer of a JSON definition, a cache for it, and a pattern for its special strings."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, RecentCache(), re.compile("|".join(special)) if special else None


def read_definition(tokenizer_file: str) -> str:
    """The file's text; workers get it from the driver, so that they need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()
