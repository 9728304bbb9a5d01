"""Token ids of whole texts by a public byte-pair vocabulary, word by word."""

from __future__ import annotations

import functools
import os
import string
import unicodedata
from collections.abc import Callable

import numpy as np

from cinelake.llm.text import WordCache

WORD_VOCABULARY = "word_bpe_49k.json"
# Marks that end a word's token wherever they follow it; an apostrophe may start a contraction.
_MARKS = string.punctuation.replace("'", "")


@functools.lru_cache(maxsize=1)
def word_encoder(vocabulary: str | None = None) -> Callable[[str], bytes]:
    """A function from text to its token ids, packed as little-endian 32-bit numbers.

    The vocabulary drops white space and never joins text across it, so each
    stretch between spaces or line breaks has ids of its own. It also ignores
    case and never joins a letter or digit with the marks after it, so a new
    stretch is usually a known word with known marks. Both are remembered by the
    worker process, in caches of bounded size. Marks after another mark, as in
    ``dogs'.``, are one run, which is never cut.

    ``vocabulary`` is a tokenizer file; it defaults to the word vocabulary in
    the folder that ``TOKENIZER_DIR`` names.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    model = tokenizer.model

    def encode(word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            ids = [token.id for token in model.tokenize(word)]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    words = WordCache(encode, 96 << 20)

    def assemble(stretch: str) -> bytes:
        word = stretch.rstrip(_MARKS)
        # "<|" may begin one of the vocabulary's special marks
        if "<|" in stretch or not word or not unicodedata.normalize("NFC", word[-1]).lower()[-1].isalnum():
            return words[stretch]
        key = word.lower() if word.isascii() else word
        return words[key] + words[stretch[len(word):]] if len(word) < len(stretch) else words[key]

    stretches = WordCache(assemble)
    return lambda text: b"".join(map(stretches.__getitem__, text.replace("\n", " ").split(" ")))
