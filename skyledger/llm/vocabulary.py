"""A byte-level BPE vocabulary loaded from `tokenizer.json`, with incremental byte-by-byte encoding.

Tokens are numbered in creation order: the 256 bytes, their end-of-word variants, and then one token per
merge. When two merges are possible, the one that produces the lower-numbered token takes priority.
"""

import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np

from skyledger.llm.pretokenizer import Pretokenizer

WORD_END = 256
NEVER = 1 << 30

# The right edge of a merge tree: each successive last token of a text, paired with the parent it merged into.
Edge = tuple[tuple[int, int], ...]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class Vocabulary:
    """The tokens and merges of a tokenizer file. Files that use unsupported features are rejected."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} is no plain BPE model")
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _byte_alphabet()
        self.pretokenizer = Pretokenizer(config)
        self.marks_word_ends = bool(suffix)
        self.has_decoder = config["decoder"] is not None
        self.spellings = alphabet + [character + suffix for character in alphabet]
        self.bytes = [bytes([byte]) for byte in range(256)] * 2
        self.edges: list[Edge] = [((token, NEVER),) for token in range(2 * WORD_END)]
        # `merges[right][left]` is the token produced by merging the pair.
        self.merges: list[dict[int, int]] = [{} for _ in self.spellings]
        token_lookup = {
            token_str: token
            for token, token_str in reversed(list(enumerate(self.spellings)))
        }
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_lookup
                or right not in token_lookup
                or left + right in token_lookup
            ):
                raise ValueError(
                    f"In {path}, each merge must make a new token of earlier ones"
                )
            token_lookup[left + right] = self._add(
                token_lookup[left], token_lookup[right]
            )
        self.lengths = [len(token_bytes) for token_bytes in self.bytes]
        self.ids = np.array(
            [model["vocab"][token_str] for token_str in self.spellings], np.int32
        )

    def _add(self, left: int, right: int) -> int:
        token = self.merges[right][left] = len(self.spellings)
        self.spellings.append(self.spellings[left] + self.spellings[right])
        self.bytes.append(self.bytes[left] + self.bytes[right])
        self.edges.append((*self.edges[right][:-1], (right, token), (token, NEVER)))
        self.merges.append({})
        return token

    def ends_word(self, token: int) -> bool:
        """Return whether a token has the end-of-word marker."""
        return self.edges[token][0][0] >= WORD_END

    def last_token(
        self, symbol: int, prefix_edges: Sequence[Edge] | Mapping[int, Edge]
    ) -> int:
        """Return the last token of a text that ends in `symbol`.

        `prefix_edges[-n]` is the edge of that text without its last `n` bytes. The prefix to the left of the
        current token is encoded independently until a merge crosses the boundary. The token therefore merges
        with the first left neighbour for which that merge takes priority over the neighbour's own next merge.
        """
        token = symbol
        while True:
            merges = self.merges[token]
            for left, parent in prefix_edges[-self.lengths[token]]:
                if left in merges and merges[left] < parent:
                    token = merges[left]
                    break
            else:
                return token
