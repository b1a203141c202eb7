"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from lotcast.llm.texts import Texts

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi ren tu sha vo né gü pra ix ol".split()


def random_text(seed: int, num_words: int, syllables: int = 3) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, syllables)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank, non-ASCII and very long texts, and duplicate rows and IDs."""
    duplicate_row = (9005, random_text(9005, 40))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (9003, "Ünïcode 日本語 🙂 \x00 no break"),
        (9004, random_text(9004, 30_000)),
        duplicate_row,
        duplicate_row,
        (9005, random_text(9006, 40)),
        (None, random_text(9007, 40)),
        (None, None),
        (-(2**62), "x" * 3000),
    ]


def words_of(text: str | None) -> list[bytes]:
    """Split text into words on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def as_texts(strings: list[str | None]) -> Texts:
    return Texts.of(pa.array(strings, pa.string()))
