"""Token ids of whole text columns with a public byte-level BPE vocabulary.

Such a vocabulary never joins a space that stands before a word with what comes before the
space. A text may therefore be cut there, and the ids of a text are those of its pieces in
order. Each slice of a column encodes its distinct pieces once, all in one call.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np

from poolmart.llm.words import TextSlice, hash_runs, spans

#: How byte-level vocabularies split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Bytes of text encoded at once.
ENCODE_BYTES = 2 << 20
#: First bytes of characters that may be white space, beside ASCII up to the space.
_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


class ColumnEncoder:
    """Encodes slices of a text column with the vocabulary in a file of ranks.

    The end-of-text mark has the id after the last rank.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end_of_text = len(ranks)
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: self.end_of_text}
        )
        self.token_bytes = np.zeros(len(ranks) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, part: TextSlice, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin.

        Without ``marks``, a text that spells the end-of-text mark is encoded like any other.
        """
        data, offsets = part.data, part.offsets
        raw = data.tobytes()
        if marks and END_OF_TEXT.encode() in raw:
            texts = [raw[a:b].decode() for a, b in zip(offsets, offsets[1:])]
            ids = [self.encoding.encode(t, allowed_special="all") for t in texts]
            return np.array([x for t in ids for x in t], np.uint32), np.cumsum([0, *map(len, ids)])
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 0x20) & (data[1:] > 0x20) & ~np.isin(data[1:], _SPACE_LEADS)
        heads = np.unique(offsets[:-1][offsets[1:] > offsets[:-1]])
        cut[heads] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        is_head = np.zeros(len(data), bool)
        is_head[heads] = True
        pool, first, which = self._distinct(raw, starts, ends, is_head[starts], hash_runs(data, False).hashes(starts, ends))
        lengths = np.diff(first)[which]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return pool[spans(first[which], lengths)], total[np.searchsorted(starts, offsets)]

    def _distinct(self, raw, starts, ends, is_head, hashes):
        """Ids of the distinct pieces, where each one's begin, and the piece of every start."""
        which = np.empty(len(starts), np.int64)
        head, rest = np.flatnonzero(is_head), np.flatnonzero(~is_head)
        ids = [self.encoding.encode_ordinary(raw[a:b].decode()) for a, b in zip(starts[head].tolist(), ends[head].tolist())]
        which[head] = np.arange(len(head))
        _, example, inverse = np.unique(hashes[rest], return_index=True, return_inverse=True)
        which[rest] = inverse + len(head)
        example = rest[example]
        joined = b"".join([raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())])
        tail = np.array(self.encoding.encode_ordinary(joined.decode()), np.uint32)
        places = np.searchsorted(np.cumsum(self.token_bytes[tail]), np.cumsum(ends[example] - starts[example])) + 1
        first = np.cumsum([0, *map(len, ids)])
        pool = np.concatenate([np.array([x for t in ids for x in t], np.uint32), tail])
        return pool, np.concatenate([first, places + first[-1]]).astype(np.int64), which


@lru_cache(maxsize=2)
def encoder(path: str) -> ColumnEncoder:
    """One encoder per worker process and file."""
    return ColumnEncoder(path)
