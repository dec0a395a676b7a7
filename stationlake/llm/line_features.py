"""Language-independent line features, scaled to roughly [0, 1]."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from stationlake.llm import arrays

# UTF-8 byte classes. The leading byte of a non-ASCII character counts as a lowercase letter.
_BYTE_CLASSES = {
    "other": b"",
    "continuation": bytes(range(0x80, 0xC0)),
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".",
    "pause": b",;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_IDS = {name: class_id for class_id, name in enumerate(_BYTE_CLASSES)}
_BYTE_TO_CLASS = bytes(
    next(
        (
            _CLASS_IDS[name]
            for name, members in _BYTE_CLASSES.items()
            if byte in members
        ),
        _CLASS_IDS["other"],
    )
    for byte in range(256)
)

# High-quality text varies in layout, so style features are scaled down. They then need larger
# weights, which regularization penalizes, so the model relies on style only where the noise
# features do not explain the labels.
_STYLE_SCALE = 0.1


def _dictionary_encode(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an integer code for each string. Equal strings get the same code."""
    return (
        arrays.to_string_array(data, sizes)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _hash_ngrams(
    words: np.ndarray, prefixes: np.ndarray, is_line_start: np.ndarray
) -> np.ndarray:
    """Return a 32-bit hash of each word and the `prefixes` value of its line's previous word."""
    return (
        words + 1_000_003 * np.where(is_line_start, -1, np.roll(prefixes, 1))
    ) & 0xFFFFFFFF


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature vector, visible character count and text index of every line."""
    data, offsets = arrays.flatten_lines(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    line_ends = np.flatnonzero(data == ord("\n")) + 1
    line_sizes = np.diff(line_ends, prepend=0)
    num_lines = len(line_ends)
    text_indices = np.searchsorted(offsets, line_ends) - 1

    bins = np.repeat(np.arange(num_lines) * len(_BYTE_CLASSES), line_sizes) + classes
    class_counts = np.bincount(bins, minlength=num_lines * len(_BYTE_CLASSES)).reshape(
        num_lines, len(_BYTE_CLASSES)
    )
    visible_chars = (
        line_sizes
        - class_counts[:, _CLASS_IDS["continuation"]]
        - class_counts[:, _CLASS_IDS["space"]]
    )

    in_word = classes != _CLASS_IDS["space"]
    starts, ends = arrays.runs(in_word)
    word_ids = _dictionary_encode(data.compress(in_word), ends - starts)
    word_counts = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    word_to_line = np.repeat(np.arange(num_lines), word_counts)
    is_line_start = arrays.run_start_mask(word_to_line)
    bigrams = _hash_ngrams(word_ids, word_ids, is_line_start)
    trigrams = _hash_ngrams(word_ids, bigrams, is_line_start)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line[mask], minlength=num_lines) / np.maximum(
            word_counts, 1
        )

    is_capitalized = classes[starts] == _CLASS_IDS["upper"]
    ends_with_period = classes[ends - 1] == _CLASS_IDS["stop"]
    line_ids = _dictionary_encode(data, line_sizes)
    is_duplicate = np.ones(num_lines, bool)
    is_duplicate[np.unique(text_indices << 32 | line_ids, return_index=True)[1]] = False
    class_fractions = dict(
        zip(
            _BYTE_CLASSES,
            (class_counts / np.maximum(visible_chars, 1)[:, None]).T,
            strict=True,
        )
    )
    noise_features = [
        *(
            class_fractions[name]
            for name in ("upper", "digit", "exclamation", "symbol", "other")
        ),
        word_fraction(~arrays.run_start_mask(word_to_line << 32 | word_ids)),
        word_fraction(~arrays.run_start_mask(np.sort(word_to_line << 32 | trigrams))),
        word_fraction(classes[starts] == _CLASS_IDS["symbol"]),
    ]
    style_features = [
        class_fractions["stop"],
        class_fractions["pause"],
        visible_chars == 0,
        is_duplicate & (visible_chars > 0),
        visible_chars / (visible_chars + 100),
        visible_chars / (visible_chars + 5 * np.maximum(word_counts, 1)),
        word_fraction(ends - starts <= 3),
        word_fraction(is_capitalized),
        word_fraction(is_line_start & is_capitalized) > 0,
        word_fraction(np.roll(is_line_start, -1) & ends_with_period) > 0,
    ]
    features = [
        *noise_features,
        *(_STYLE_SCALE * feature for feature in style_features),
    ]
    return np.stack(features, axis=1, dtype=np.float32), visible_chars, text_indices
