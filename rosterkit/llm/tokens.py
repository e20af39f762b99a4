"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import re

import numpy as np

# A full stop or comma between an ASCII letter and white space is a token of its own.
LONE_MARK = re.compile("(?<=[a-z])[.,](?=[ \n])")


class _Fallback(dict):
    """Words of one call, and all others from the words remembered."""

    def __init__(self, known: dict[str, bytes]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> bytes:
        return self.known[word]


class TextEncoder:
    """Encodes texts with one tokenizer, remembering the ids of words it has met.

    For tokenizers that ignore case and white space, and whose tokens hold either letters or marks and
    never reach across a space or line feed, the ids of a text are those of its words, one after the
    other.  ``spec`` is the content of the tokenizer's JSON file.  The first ``max_words`` words are
    remembered, others are encoded once per call.  A text that spells a special token is encoded whole, so
    that it gets that token's id.
    """

    def __init__(self, spec: str, max_words: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.special = [token["content"] for token in json.loads(spec)["added_tokens"]]
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as unsigned little-endian 32-bit integers; a null text has none."""
        # The tokenizer lowers letter by letter, without the special form of a sigma at a word's end.
        lowered = [(text or "").replace("\u03a3", "\u03c3").lower() for text in texts]
        split = [LONE_MARK.sub(r" \g<0>", text).replace("\n", " ").split(" ") for text in lowered]
        known = self.known
        new = list({word for words in split for word in words if word not in known})
        rare = known if len(known) + len(new) <= self.max_words else _Fallback(known)
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                rare[word] = np.array(found.ids, "<u4").tobytes()
        return [self._whole(text) if text and any(token in text for token in self.special)
                else b"".join(map(rare.__getitem__, words)) for text, words in zip(texts, split)]

    def _whole(self, text: str) -> bytes:
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def shared_encoder(spec: str, max_words: int = 300_000) -> TextEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return TextEncoder(spec, max_words)
