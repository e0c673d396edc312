"""Per-document statistics that the models read instead of the text."""

from __future__ import annotations

from operator import eq

import numpy as np

from parcelflow.llm.common import binary_parts

STATISTICS = ("log_bytes", "upper", "lower", "digits", "blanks", "line_ends", "exclamation", "bars", "symbols", "sentence_marks",
              "other_ascii", "non_ascii", "byte_entropy", "log_words", "word_length", "distinct_words", "repeated_next_word",
              "distinct_lines", "log_line_length")

_CLASSES = np.zeros((256, 11))
for _column, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t", b"\n\r", b"!", b"|", b"#$%&*@^~_=<>{}[]\\/+", b".,;:?'\"-()")):
    _CLASSES[list(_bytes), _column] = 1
_CLASSES[:128, 9] = _CLASSES[:128, :9].sum(1) == 0
_CLASSES[128:, 10] = 1


def document_statistics(column) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares lie in 0..1 and an empty or null text is all zeros."""
    data, bounds = binary_parts(column)
    out = np.zeros((len(bounds) - 1, len(STATISTICS)))
    for i in range(len(out)):
        text = data[bounds[i]:bounds[i + 1]]
        if not len(text):
            continue
        shares = np.bincount(text, minlength=256) / len(text)
        seen = shares[shares > 0]
        raw = text.tobytes()
        words, lines = raw.split(), raw.split(b"\n")
        n = max(1, len(words))
        out[i, 0] = np.log1p(len(text))
        out[i, 1:12] = shares @ _CLASSES
        out[i, 12:] = (-(seen * np.log2(seen)).sum(), np.log1p(len(words)), len(text) / n, len(set(words)) / n,
                       sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)))
    return out


def byte_shares(column) -> np.ndarray:
    """The square roots of each text's byte shares, 256 per text; an empty or null text is all zeros."""
    data, bounds = binary_parts(column)
    out = np.zeros((len(bounds) - 1, 256), dtype=np.float32)
    for i in range(len(out)):
        if bounds[i + 1] > bounds[i]:
            out[i] = np.sqrt(np.bincount(data[bounds[i]:bounds[i + 1]], minlength=256) / (bounds[i + 1] - bounds[i]))
    return out
