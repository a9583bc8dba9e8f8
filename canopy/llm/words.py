"""Cutting texts into pieces that a tokenizer treats independently of each other."""

from __future__ import annotations

import re

#: Characters with the Unicode property White_Space.
SPACE = "".join(map(chr, (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

#: Latin letters that stay one letter in lower case, and ASCII marks other than the apostrophe, which can begin a contraction.
LETTER, SIGN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f", re.escape("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")

#: The split patterns of tokenizers never match across the end of a word, nor from a letter to a
#: sign or back. A word is cut there, so that it is the same word before a comma and elsewhere.
_PARTS = (f"[{LETTER}]++(?![^{SPACE}{SIGN}])", f"[{SIGN}]++(?![^{SPACE}{LETTER}])", f"[^{SPACE}]+")

#: White space with the word after it: the tokens of a text are those of these pieces in turn.
SPACED_WORD = re.compile("|".join(f"[{SPACE}]*+{part}" for part in _PARTS) + f"|[{SPACE}]+")

#: A word alone, for vocabularies that drop white space.
BARE_WORD = re.compile("|".join(_PARTS))

#: The same without cuts, for texts that may hold the name of a special token.
WHOLE_WORD = re.compile(f"[^{SPACE}]+")
