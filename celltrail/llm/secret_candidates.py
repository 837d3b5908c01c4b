"""Find candidate secrets in text and extract features for a classifier."""

import re
import string
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np

KINDS = PRIVATE_KEY, URL_PASSWORD, ASSIGNED, LONG_TOKEN = (
    "private_key",
    "url_password",
    "assigned",
    "long_token",
)
CONTEXT_BYTES = 60

# Keyword patterns for credential names, non-secret digest or id names, placeholder values, and
# paths that contain sample data.
CREDENTIAL_NAME_PATTERN = "passw|passphrase|pwd|secret|token|key|credential|auth|bearer"
NON_SECRET_NAME_PATTERN = (
    "commit|revision|checksum|digest|hash|sha1|sha256|sha512|md5|uuid|etag"
)
PLACEHOLDER_PATTERN = (
    r"example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|\*\*\*\*|^[<$%{]"
)
SAMPLE_PATH_PATTERN = "test|example|sample|fixture|mock|doc"

_PATTERNS = {
    PRIVATE_KEY: re.compile(
        rb"(-----BEGIN ([A-Z ]*PRIVATE KEY-----)(?:[^-]|-(?!----))*+-----END \2)"
    ),
    URL_PASSWORD: re.compile(rb"://[^\s:/@]++:([^\s/@]++)@"),
    LONG_TOKEN: re.compile(rb"([\w+/-]{20,}(?:\.[\w-]{20,})*={0,2})"),
}
_ASSIGNMENT_SIGN = re.compile(rb"[:=]")
_ASSIGNED_NAME = re.compile(
    rf"(?:{CREDENTIAL_NAME_PATTERN})\w*[\"']?[ \t]*\Z".encode(), re.IGNORECASE
)
_ASSIGNED_VALUE = re.compile(
    rb"[=>]?[ \t]*(?:\"([^\s\"]{6,})\"|'([^\s']{6,})'|([^\s\"',;]{6,}))"
)
_LETTERS = re.compile(r"[^\W\d_]+")

_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CLASS_COUNT = len(_CHARACTER_CLASSES) + 1
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                n
                for n, members in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_NEIGHBOURS = 3
_NEIGHBOUR_BUCKETS, _PATH_BUCKETS = 32, 8


def find_candidates(text: bytes) -> list[tuple[int, int, str, str, str, str]]:
    """Return each candidate's byte range, kind, value, and context before and after. Overlapping ranges are merged."""
    matches = [
        (*match.span(1), kind)
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    merged = []
    for start, end, kind in sorted([*matches, *_find_assigned_values(text)]):
        if merged and start < merged[-1][1]:
            start, prev_end, prev_kind = merged.pop()
            end, kind = max(end, prev_end), min(kind, prev_kind, key=KINDS.index)
        merged.append((start, end, kind))

    def extract_with_context(start: int, end: int) -> list[str]:
        parts = (
            text[start:end],
            text[max(start - CONTEXT_BYTES, 0) : start],
            text[end : end + CONTEXT_BYTES],
        )
        return [part.decode(errors="ignore") for part in parts]

    return [
        (start, end, kind, *extract_with_context(start, end))
        for start, end, kind in merged
    ]


def compile_dictionary(words: Iterable[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton over lowercase words that reports the length of each match."""
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in [*words, *CREDENTIAL_NAME_PATTERN.split("|")]:
        dictionary.add_word(word)
    dictionary.make_automaton()
    return dictionary


def describe(
    kind: str,
    value: str,
    before: str,
    after: str,
    path: str,
    dictionary: ahocorasick.Automaton,
) -> np.ndarray:
    """Build a feature vector from a candidate's length, character statistics, dictionary coverage, path and context."""
    preceding = " ".join(before.lower().split()[-_NEIGHBOURS:])
    following = " ".join(after.lower().split()[:_NEIGHBOURS])
    indicators = (
        re.search(PLACEHOLDER_PATTERN, value.lower()),
        re.search(CREDENTIAL_NAME_PATTERN, preceding),
        re.search(NON_SECRET_NAME_PATTERN, preceding),
        re.search(SAMPLE_PATH_PATTERN, path.lower()),
        before.endswith(("'", '"')),
        *(kind == other for other in KINDS),
    )
    return np.concatenate(
        [
            [
                len(value),
                _dictionary_coverage(value.lower(), dictionary),
                *map(bool, indicators),
            ],
            _character_statistics(value),
            _hashed_words(f"{preceding} {following}", _NEIGHBOUR_BUCKETS),
            _hashed_words(path.lower(), _PATH_BUCKETS),
        ]
    )


def _find_assigned_values(text: bytes) -> Iterator[tuple[int, int, str]]:
    """Find values assigned to credential names. Scanning for the rare ``:`` or ``=`` is far faster than for names."""
    position = 0
    while separator := _ASSIGNMENT_SIGN.search(text, position):
        position = separator.end()
        name_match = _ASSIGNED_NAME.search(
            text, max(separator.start() - CONTEXT_BYTES, 0), separator.start()
        )
        if name_match and (value := _ASSIGNED_VALUE.match(text, position)):
            position = value.end()
            yield *value.span(value.lastindex), ASSIGNED


def _character_statistics(value: str) -> np.ndarray:
    """Compute entropy and the frequencies of pairs like ``aa`` or ``12``, character classes and class transitions."""
    codes = np.frombuffer(value.encode() or b" ", np.uint8).astype(np.int64)
    classes = _CLASS_OF_BYTE[codes]
    entropy = -np.log2(np.bincount(codes)[codes] / len(codes)).mean()
    counts = [
        [
            np.count_nonzero(np.abs(np.diff(codes)) <= 1),
            np.count_nonzero(np.diff(classes)),
        ],
        np.bincount(classes, minlength=_CLASS_COUNT),
        np.bincount(
            classes[:-1] * _CLASS_COUNT + classes[1:], minlength=_CLASS_COUNT**2
        ),
    ]
    return np.append(entropy, np.concatenate(counts) / len(codes))


def _dictionary_coverage(value: str, dictionary: ahocorasick.Automaton) -> float:
    covered = np.zeros(max(len(value), 1), bool)
    for end_index, length in dictionary.iter(value):
        covered[end_index + 1 - length : end_index + 1] = True
    return covered.mean()


def _hashed_words(text: str, n_buckets: int) -> np.ndarray:
    features = np.zeros(n_buckets)
    features[
        [zlib.crc32(word.encode()) % n_buckets for word in _LETTERS.findall(text)]
    ] = 1
    return features
