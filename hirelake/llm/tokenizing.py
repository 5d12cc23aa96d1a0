"""Exact byte-level BPE encoding from a file of token ranks.

Files of ranks hold one token a line: its bytes in base64, and its id.  The next free id is
that of the end-of-text mark, which is recognised in texts.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import tiktoken

END_OF_TEXT = "<|endoftext|>"
#: How a text is split before bytes are merged.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: White space before a word, but for its last character, is a piece of its own.  Very long
#: runs exceed the splitter's stack, so texts holding any are cut there first.
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{10000,}+")


@lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks; each Python process reads a file once."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    """The text's ids as unsigned 32-bit integers."""
    ids, start = array("I"), 0
    for run in LONG_SPACE.finditer(text) if len(text) > 10000 else ():
        if run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()):
            ids.extend(encoding.encode(text[start:run.end() - 1], allowed_special="all"))
            start = run.end() - 1
    ids.extend(encoding.encode(text[start:], allowed_special="all"))
    return ids.tobytes()
