"""Token ids of whole columns of text.

The vocabulary folds letters to lower case, drops white space and cuts text into
words, single digits and runs of other signs.  That cutting is done for a
column at once; the pieces are then merged by a library that takes whole texts.
Texts with rare characters, which the two might cut differently, are encoded by
the vocabulary's own library.
"""

from __future__ import annotations

import os
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: Stand for the end of a piece and of a text.
PIECE_END = "\x01"
TEXT_END = "\x02"
#: White space beyond ASCII's, and the vertical tab.
MORE_SPACE = r"\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: What stands between words: English endings, digits, runs of signs, and white space but blanks.
BETWEEN = rf"'s|'t|'re|'ve|'m|'ll|'d|\pN|[^\pL\pN\s{MORE_SPACE}]+|[\t\n\f\r{MORE_SPACE}]"
#: Special tokens, the signs used here, a letter whose lower case depends on its place, and
#: blocks with letters of recent Unicode versions.
RARE = r"<\||[\x{00}-\x{02}\x{03A3}\x{1C80}-\x{1C8F}\x{A7C0}-\x{A7DF}\x{10500}-\x{1EFFF}]"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file, by default in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer:
    """Encodes Arrow columns with a vocabulary of lower-case words."""

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        alphabet = byte_alphabet() | {PIECE_END: ord(PIECE_END)}
        ranks = {bytes(alphabet[c] for c in word.replace("</w>", PIECE_END)): i
                 for word, i in self.library.get_vocab().items() if word not in special}
        self.merges = Encoding("words", pat_str=rf"[^\s{PIECE_END}]+{PIECE_END}", mergeable_ranks=ranks,
                               special_tokens=special)
        self.text_end = ranks[f"{TEXT_END}{PIECE_END}".encode()]

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column in one array, and how many each text has.

        Every text is followed by ``end_id``; null counts as empty.
        """
        texts = pc.fill_null(texts, "")
        rare = pc.match_substring_regex(texts, RARE)
        common = pc.if_else(rare, "", texts).to_pylist()
        folded = pa.array([unicodedata.normalize("NFC", t).lower() for t in common], pa.string())
        cut = pc.replace_substring(pc.replace_substring_regex(folded, BETWEEN, rf"{PIECE_END}\0{PIECE_END}"),
                                   " ", PIECE_END + " ")
        joined = "".join(f"{t}{PIECE_END}{TEXT_END}{PIECE_END}" for t in cut.to_pylist())
        ids = self.merges.encode_to_numpy(joined, disallowed_special=()).copy()
        ends = np.flatnonzero(ids == self.text_end)
        ids[ends] = end_id
        counts = np.diff(ends, prepend=-1)
        if not pc.any(rare).as_py():
            return ids, counts
        parts = np.split(ids, ends[:-1] + 1)
        for i in np.flatnonzero(rare):
            own = self.library.encode(texts[int(i)].as_py(), add_special_tokens=False).ids
            parts[i] = np.array([*own, end_id], np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has, without an end id."""
        return self.encode(texts)[1] - 1


@cache
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; Python workers keep it from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
