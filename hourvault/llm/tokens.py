"""Token ids of whole texts, with each distinct word encoded once per task.

The vocabulary drops white space and never joins characters across it, so the
ids of a text are the ids of its words in order.  Only that kind of tokenizer may be used here.
"""

from __future__ import annotations

import os
import zlib
from array import array

from tokenizers import Tokenizer

from hourvault.llm.words import RecentWords, kept_in_worker

VOCABULARY = "word_bpe_49k.json"
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Last UTF-8 bytes of the two signs among the accented Latin letters, which all begin with C3.
_TIMES_DIVIDED = b"\x97\xb7"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokens(RecentWords):
    """Maps a word (UTF-8 bytes) to its token ids as little-endian 32-bit bytes."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the text of a tokenizer file."""
        super().__init__(self.look_up)
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def look_up(self, word: bytes) -> bytes:
        # signs after a letter or digit are tokens of their own: the word before them is looked up alone
        stem = word.rstrip(_SIGNS)
        letter = stem[-1:].isalnum() or stem[-2:-1] == b"\xc3" and stem[-1] not in _TIMES_DIVIDED
        if letter and len(stem) < len(word):
            return self[stem] + self[word[len(stem):]]
        return array("I", self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Token ids of a text as little-endian 32-bit bytes."""
        self.forget()
        # letters are lower-cased by the vocabulary anyway; markers like <|endoftext|> are not
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


def word_tokens(vocabulary: str) -> WordTokens:
    """One encoder per worker process, kept for the next task with the same vocabulary."""
    return kept_in_worker(("tokens", zlib.crc32(vocabulary.encode())), lambda: WordTokens(vocabulary))


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, read where the job starts and sent to the tasks (about 2 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
