"""Word shingles of texts as sorted 64-bit hashes, computed on whole Arrow batches with numpy.

Words are the runs of characters other than space, tab and line ends; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 18  # bytes hashed at once
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def plain_codes(apart: bytes) -> np.ndarray:
    """A random odd number for each byte; 0 for those that part words, and for A-Z those of a-z."""
    codes = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[[*apart]] = 0
    codes[65:91] = codes[97:123]
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


_CODES = plain_codes(b" \t\n\v\f\r")
LETTERS = np.where([64 < i < 91 or 96 < i < 123 or i > 127 for i in range(256)], _CODES, np.uint64(0))  # all else parts words
LETTERS_DIGITS = np.where([47 < i < 58 for i in range(256)], _CODES, LETTERS)
_UP = _powers(_BASE, SEGMENT)
_DOWN = _powers(pow(_BASE, -1, 2**64), SEGMENT)


def _mixed(h: np.ndarray) -> np.ndarray:
    for _ in range(2):
        h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def _hash_words(text: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of each word of adjacent texts that begin at ``starts``."""
    n = len(text)
    up, down = (_UP, _DOWN) if n <= SEGMENT else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
    codes = table[text]
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = starts[starts < n]
    first[starts] = inside[starts]
    at = np.flatnonzero(first)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * up[:n], out=total[1:])
    return _mixed((total[np.append(at[1:], n)] - total[at]) * down[at]) if len(at) else np.zeros(0, np.uint64), at


def _long_text(text: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Word hashes of one text longer than a segment, cut at white space."""
    parts, at = [], 0
    while at < len(text):
        end = at + SEGMENT
        if end < len(text):
            gaps = np.flatnonzero(table[text[at:end]] == 0)
            while not len(gaps) and end < len(text):  # a word longer than a segment
                gaps = np.flatnonzero(table[text[end : end + SEGMENT]] == 0)[:1] + (end - at)
                end += SEGMENT
            end = at + gaps[-1] + 1 if len(gaps) else len(text)
        parts.append(_hash_words(text[at:end], np.zeros(1, np.int64), table)[0])
        at = end
    return np.concatenate(parts)


def _sets(words: np.ndarray, counts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, given all words and the number in each text."""
    wide = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        wide = wide * _STEP + words[i : i + len(wide)]
    wide, at = _mixed(wide), 0
    for count in counts.tolist():
        if count >= size:
            got = np.sort(wide[at : at + count - size + 1])
            same = got[1:] == got[:-1]
            yield got[np.append(True, ~same)] if same.any() else got
        elif count:
            short = np.uint64(count)
            for word in words[at : at + count]:
                short = short * _STEP + word
            yield _mixed(np.array([short], np.uint64))
        else:
            yield words[:0]
        at += count


def coded_words(texts: pa.Array, table: np.ndarray = _CODES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of adjacent texts, the hashes of all their words and the number of words in each text.

    ``table`` codes the bytes; those with 0 part words. Null texts have no words.
    """
    with np.errstate(over="ignore"):
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SEGMENT, "right")) - 1)
            own = data[bounds[at] : bounds[end]]
            if len(own) > SEGMENT:
                words = _long_text(own, table)
                counts = np.array([len(words)])
            else:
                starts = bounds[at : end + 1] - bounds[at]
                words, where = _hash_words(own, starts[:-1], table)
                counts = np.diff(np.searchsorted(where, starts))
            yield words, counts
            at = end


def shingle_sets(texts: pa.Array, size: int, table: np.ndarray = _CODES) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``size`` words as a sorted array of hashes.

    A text with fewer words has one shingle, all of its words; null and blank texts have none.
    """
    for words, counts in coded_words(texts, table):
        with np.errstate(over="ignore"):
            yield from _sets(words, counts, size)


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words of each text; 0 for null."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = _CODES.astype(bool)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = bounds[:-1][bounds[:-1] < len(data)]
    first[starts] = inside[starts]
    return np.diff(np.searchsorted(np.flatnonzero(first), bounds))
