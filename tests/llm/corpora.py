"""Synthetic test documents and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS_SCHEMA = "row STRING, key_id INT, spans INT, count INT, tokens INT, kept INT, origin INT, _salt INT, epoch INT"
CONFLICTING_VALUES = ("mine", 1, 2, 3, 4, 5, 6, 7, 8)
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "tu",
    "ren",
    "sö",
    "bé",
    "vu",
    "xi",
    "dor",
    "pal",
    "qua",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(30):x}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9004, "and another text under that id"),
    (9005, "nul\x00byte no break 😀 İ ſ K é 日本語　x \x1c\x85"),
    (9006, "x" * 30_000),
    (9007, generate_text(9007, 60_000)),
]
