"""Byte-level BPE token ids of whole text columns.

A space before a visible character always begins a new pre-token, so texts can be cut there. Each task encodes every
distinct piece of a chunk once and copies its ids to all places where the piece occurs.
"""

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from bourse.llm.words import ragged_ranges, span_hashes, text_chunks

#: How the vocabulary's tokenizer splits texts before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CHUNK_BYTES = 2 << 20

_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
#: First bytes of characters beyond ASCII, without the four whose range holds white space.
_VISIBLE[0xC3:0xE0] = _VISIBLE[0xE4:0xF5] = True


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary; the folder is that of TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class TextEncoder:
    """Encodes Arrow text columns with a vocabulary read by ``read_vocabulary``."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.sizes = np.array([len(token) for token in sorted(ranks, key=ranks.get)] + [len(END_OF_TEXT)])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text counts as empty."""
        for chunk in text_chunks(texts, CHUNK_BYTES):
            raw, offsets = chunk.raw, chunk.offsets
            cut = np.zeros(len(raw) + 1, dtype=bool)
            if len(raw) > 1:
                cut[:len(raw) - 1] = (raw[:-1] == 0x20) & _VISIBLE[raw[1:]]
                before_end = offsets[1:][offsets[1:] > 0] - 1
                cut[before_end] = False
            inner = cut.copy()
            cut[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(cut)
            lengths = np.diff(np.append(starts, len(raw)))
            _, first, which = np.unique(span_hashes(raw, starts, starts + lengths), return_index=True,
                                        return_inverse=True)
            ids, id_starts, id_counts = self._distinct(raw, starts[first], lengths[first], inner[starts[first]])
            counts = id_counts[which]
            flat = ids[ragged_ranges(id_starts[which], counts)]
            ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
            for start, end in zip(ends[:-1], ends[1:]):
                yield flat[start:end]

    def _distinct(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, joined: np.ndarray):
        """Ids of distinct pieces: those that begin with a cut are encoded as one text, the others one by one."""
        id_starts, id_counts = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        text = raw[ragged_ranges(starts[joined], lengths[joined])].tobytes().decode()
        ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        edges = np.searchsorted(np.concatenate([[0], np.cumsum(self.sizes[ids])]),
                                np.concatenate([[0], np.cumsum(lengths[joined])]))
        id_starts[joined], id_counts[joined] = edges[:-1], np.diff(edges)
        parts, at = [ids], len(ids)
        for k in np.flatnonzero(~joined):
            own = raw[starts[k]:starts[k] + lengths[k]].tobytes().decode()
            parts.append(self.encoding.encode_to_numpy(own, allowed_special="all"))
            id_starts[k], id_counts[k] = at, len(parts[-1])
            at += len(parts[-1])
        return np.concatenate(parts), id_starts, id_counts
