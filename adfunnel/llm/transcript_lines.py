"""Per-line features of a raw chat transcript: speaker marker, length, initial case and final punctuation."""

import re
import zlib
from collections import Counter
from typing import NamedTuple

_SPEAKER_NAME_PATTERN = r"([^\W\d][\w.-]{0,23}(?: [A-Z\d][\w.-]{0,23})?)"
_TIMESTAMP_PATTERN = r"(?:\[?\d{1,2}:\d\d(?::\d\d)?\]? )?"
# Supported speaker marker formats: <|name|>, <name>, [name], ### name, **name:** and name:.
_MARKER_PATTERNS = [
    rf"<\|{_SPEAKER_NAME_PATTERN}\|>",
    rf"<{_SPEAKER_NAME_PATTERN}>",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?",
    rf"#{{1,6}} ?{_SPEAKER_NAME_PATTERN}(?::|$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"{_SPEAKER_NAME_PATTERN}:(?= |$)",
]
_MARKER = re.compile(rf"{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_PATTERNS)}) ?")
_LINE_BREAK = re.compile(r"\r?\n")
_NAME_BUCKETS = 4096
_END_PUNCTUATION = ".?!:,"

# Cardinality of each line feature: marker format (none, the transcript's most common, other), speaker name bucket,
# speaker turn, whether the name recurs, then the content's length, initial case and final punctuation.
FEATURE_SIZES = (3, _NAME_BUCKETS + 1, 7, 3, 7, 3, len(_END_PUNCTUATION) + 1)
# Indices of the speaker features, which are 0 if and only if the line has no marker.
SPEAKER_FEATURES = (1, 2, 3)


class Line(NamedTuple):
    text: str
    marker_end: int
    features: tuple[int, ...]


def parse_lines(transcript: str) -> list[Line]:
    """Split a transcript into lines with features. A marker match need not start a turn: 'Note: ...' also matches."""
    texts = _LINE_BREAK.split(transcript)
    markers = [_MARKER.match(text) for text in texts]
    format_counts = Counter(marker.lastindex for marker in markers if marker)
    top_format = max(format_counts, key=format_counts.get, default=None)
    names = [
        marker[marker.lastindex].casefold() if marker else None for marker in markers
    ]
    lines = []
    speakers = []
    name_counts = Counter(names)
    for text, marker, name in zip(texts, markers, names):
        speaker_features = 0, 0, 0, 0
        if marker:
            marker_format = 1 + (marker.lastindex != top_format)
            bucket = 1 + zlib.crc32(name.encode()) % _NAME_BUCKETS
            speaker_features = (
                marker_format,
                bucket,
                _speaker_turn(name, speakers),
                min(name_counts[name], 2),
            )
            speakers.append(name)
        marker_end = marker.end() if marker else 0
        content = text[marker_end:].strip() or text.strip()
        lines.append(
            Line(text, marker_end, (*speaker_features, *_text_shape_features(content)))
        )
    return lines


def _speaker_turn(name: str, previous_speakers: list[str]) -> int:
    """Return 1 or 2 if `name` appeared that many markers ago, else 3 to 6 for the 1st, 2nd, 3rd or a later marker."""
    recent = previous_speakers[:-3:-1]
    return (
        recent.index(name) + 1 if name in recent else 3 + min(len(previous_speakers), 3)
    )


def _text_shape_features(text: str) -> tuple[int, int, int]:
    if not text:
        return 0, 0, 0
    initial_case = 1 if text[0].isupper() else 2 if text[0].islower() else 0
    return (
        min((len(text).bit_length() + 1) // 2, 6),
        initial_case,
        _END_PUNCTUATION.find(text[-1]) + 1,
    )
