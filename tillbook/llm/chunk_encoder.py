"""Content-defined chunking of text, and assembly of token ids from pre-encoded chunks.

Token ids are packed as bytes (four per id), which concatenate and compare faster than int lists.
"""

import re
import string
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

ID_TYPE = np.dtype(np.int32)

# Unicode whitespace, excluding the four ASCII separators that only Python treats as whitespace.
_SPACE = r"[^\S\x1c-\x1f]"
_NO_SPACE = r"[\S\x1c-\x1f]"
_WORD_PATTERN = re.compile(rf"{_SPACE}*{_NO_SPACE}+|\s+")
_WORD_END_PATTERN = re.compile(rf"{_NO_SPACE}(?={_SPACE})")

# A plain word is the common case: a space, Latin letters, and an optional period or comma.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"( [{_LETTERS}]+)([.,]?)")

# Sample text used to detect tokenizers whose tokens cross word boundaries.
_PROBE_TEXT = "It's one of  the 12 tests,\n\nin a\tcafé of the New York kind. "


def chunks(text: str, mean_chars: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and digest of each chunk.

    A boundary is placed where the gear hash of the last 16 characters falls below a threshold,
    even mid-word, so identical passages are split the same way regardless of position. Every
    chunk except the last contains a word ending and at least `mean_chars // 8` characters.
    """
    gear = np.frombuffer(text.encode("utf-32-le"), "<u4") * np.uint32(0x9E3779B1)
    rolling_hash = ((gear ^ gear >> 15) * np.uint32(0x85EBCA6B) >> 16).astype(np.uint16)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    boundaries = np.flatnonzero(rolling_hash[:-1] < max(1, 2**16 // mean_chars)) + 1

    start = 0
    while start < len(text):
        word_end = _WORD_END_PATTERN.search(text, start + mean_chars // 8)
        boundary_idx = (
            boundaries.searchsorted(word_end.end()) if word_end else len(boundaries)
        )
        end = (
            int(boundaries[boundary_idx])
            if boundary_idx < len(boundaries)
            else len(text)
        )
        yield start, end, xxh3_128_digest(text[start:end].encode())
        start = end


class ChunkEncoder:
    """Encoder that reuses pre-encoded chunks while exactly matching the tokenizer's output.

    Caches the token ids of up to `max_words` short words, since most words in a text are common.
    The tokenizer must encode each word (with its leading space) independently, as byte-level and
    word-level BPE do. Other tokenizers raise `ValueError`.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + " ".join(
            f"{s} x{s}x {s}, {s}." for s in (_LETTERS, *added_tokens)
        )
        for char_map in (_spelling(self.tokenizer), None):
            self._words = _WordTokenCache(self.tokenizer, char_map, max_words)
            if self.encode(probe) == self._words[probe]:
                return
        raise ValueError("this tokenizer's tokens depend on neighbouring words")

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of a text or chunk, encoded in isolation."""
        return b"".join(map(self._words.__getitem__, _WORD_PATTERN.findall(text)))

    def assemble(
        self, text: str, chunk_cache: Mapping[bytes, bytes], mean_chars: int
    ) -> tuple[bytes, int]:
        """Return the text's token ids and the number of characters reused from `chunk_cache`."""
        ids, offset, reused_chars = bytearray(), 0, 0
        for start, end, digest in chunks(text, mean_chars) if chunk_cache else ():
            if digest in chunk_cache:
                self._append(ids, self.encode(text[offset:start]), text, offset, start)
                self._append(ids, chunk_cache[digest], text, start, end)
                offset = end
                reused_chars = reused_chars + end - start
        self._append(ids, self.encode(text[offset:]), text, offset, len(text))
        return bytes(ids), reused_chars

    def _append(
        self, ids: bytearray, chunk_ids: bytes, text: str, boundary: int, end: int
    ) -> None:
        """Append the ids of `text[boundary:end]` to `ids` and fix the tokens at the boundary.

        The words around the boundary are re-encoded in a window that doubles until both halves
        exactly match the existing ids on their side and its outermost tokens are unchanged.
        """
        id_size, radius = ID_TYPE.itemsize, 1
        while 0 < boundary < end:
            start = _find_word_start(text, boundary - radius)
            word_end = _WORD_END_PATTERN.search(text, boundary + radius - 1, end)
            stop = word_end.end() if word_end else end
            left_ids = self.encode(text[start:boundary])
            right_ids = self.encode(text[boundary:stop])
            window_ids = self.encode(text[start:stop])
            left_matches = (
                ids.endswith(left_ids) and window_ids[:id_size] == left_ids[:id_size]
            )
            right_matches = (
                chunk_ids.startswith(right_ids)
                and window_ids[-id_size:] == right_ids[-id_size:]
            )
            if (left_matches or start == 0) and (right_matches or stop == end):
                ids[len(ids) - len(left_ids) :] = window_ids
                chunk_ids = chunk_ids[len(right_ids) :]
                break
            radius = 2 * max(radius, boundary - start, stop - boundary)
        ids += chunk_ids


class _WordTokenCache(dict):
    """Cache of packed token ids by word, populated on first access.

    With a `char_map`, plain words go directly to the tokenizer's model. This takes a third of the
    time needed when the normalizer and pre-tokenizer also run.
    """

    def __init__(
        self, tokenizer: Tokenizer, char_map: dict[int, str] | None, max_words: int
    ):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spelling = char_map
        self._max_words = max_words

    def __missing__(self, word: str) -> bytes:
        plain_match = self._spelling and _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            ids = _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain_match[2]:
            ids = self[plain_match[1]] + self[plain_match[2]]
        else:
            ids = _pack_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        if len(word) <= 64:
            if len(self) >= self._max_words:
                # Evict the newer half, since common words tend to be cached first.
                for _ in range(len(self) // 2):
                    self.popitem()
            self[word] = ids
        return ids


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each plain-word character to its normalized, pre-tokenized form."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if pre_tokenizer is None:
        return None

    def preprocess(text: str) -> str:
        normalized = normalizer.normalize_str(text) if normalizer is not None else text
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))

    letter_map = {
        letter: preprocess(" a" + letter).removeprefix(preprocess(" a"))
        for letter in _LETTERS
    }
    return str.maketrans(
        {" ": preprocess(" a").removesuffix(letter_map["a"]), **letter_map}
    )


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _find_word_start(text: str, position: int) -> int:
    while position > 0 and not _WORD_END_PATTERN.match(text, position - 1):
        position -= 1
    return max(0, position)
