"""Texts that could hold up a task, and tables whose columns have awkward names. All of it is made up for the test."""

from __future__ import annotations

import time

from readmit.llm import main_text, pii
from readmit.llm.corpus import prepare


def test_a_page_cut_off_within_a_tag():
    start = time.monotonic()
    nodes = main_text.parse("<p>Text.</p><a " + "title=\"it's\" '" * 1000)
    assert [text for node in nodes for _, text in node.runs] == ["Text."]
    assert [t for n in main_text.parse("<p title='it>one</p><p>two</p>") for _, t in n.runs] == ["one", "two"]
    assert time.monotonic() - start < 2


def test_a_text_with_very_many_addresses():
    text = " ".join(f"u{k}@a.example" for k in range(100_000))
    spans = pii.pattern_spans(text)
    start = time.monotonic()
    base, found = pii.find_personal_data(text, spans)
    assert len(base) == len(found) == 100_000
    # Spans that only the tagger sees are added where they touch no other.
    spaced = " ".join(f"u{k} @ a.example" for k in range(20_000))
    places, at = [], 0
    for piece in (f"u{k} @ a.example" for k in range(20_000)):
        places.append((0, at, at + len(piece)))
        at += len(piece) + 1
    assert len(pii.find_personal_data(spaced, places + places[:5])[1]) == 20_000
    assert time.monotonic() - start < 10
