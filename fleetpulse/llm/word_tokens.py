"""Token ids of whole texts by a word-level BPE of the ``tokenizers`` library, each distinct word encoded once.

The vocabulary drops white space and merges only within words, so a text's
ids are those of its words, one after another.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words that one Python worker remembers.  A full memory keeps those it met first, which are the common ones.
MAX_WORDS = 600_000
COMMON_WORDS = 150_000
# A comma or full stop between a letter and white space is a word of its own to the tokenizer.
_STOP = re.compile(rb"(?<=[a-z])([,.])(?=\s)")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Texts to token ids, as bytes of little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text without special tokens; null counts as empty."""
        words = _STOP.sub(rb" \1", (text or "").encode().lower()).split()
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > MAX_WORDS:
                self.known = dict(islice(self.known.items(), COMMON_WORDS))
                new = list(set(words).difference(self.known))
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            for word, one in zip(new, found, strict=True):
                self.known[word] = b"".join(i.to_bytes(4, "little") for i in one.ids)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return WordEncoder(path)
