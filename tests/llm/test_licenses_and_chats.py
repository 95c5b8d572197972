"""Licence notices against a plain search, and chats read back from their formatted text."""

import re
from hashlib import sha256

from poolmart.llm.chat_format import TOKENS_PER_UNIT, digest_conversations, escape, format_turns, read_turn, unescape
from poolmart.llm.license_scan import BASE_PHRASES, scan_licenses

# made-up texts around licence phrases
NOTES = ["MIT License, mit-license; MIT licenses", "the GNU General Public License: general public public license", None, "", "mit", "-- É mit license", "apache apache license",
         "Licensed under the Apache License, Version 2.0", "licensed under the new apache license version 2.0", "a mit license " * 50, "mit license", "mit license"]


def _places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_base_phrases_equal_a_plain_search(texts):
    found = {r.doc_id: r for r in scan_licenses(texts(NOTES)).collect()}
    assert len(found) == len(NOTES)
    for k, text in enumerate(NOTES):
        n_words, places = _places(text)
        r = found[k]
        assert (r.n_words, r.n_base) == (n_words, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert "apache-2.0" in found[7].labels and "apache-2.0" in found[8].labels
    assert scan_licenses(texts(NOTES).limit(0)).count() == 0


# made-up notices of licences that share most of their words
ALIKE = {
    "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by-sa", "Licensed under CC BY 4.0.": "",
    "Licensed under CC BY-SA 4.0. Pictures are licensed under CC BY-NC 4.0.": "cc-by-nc,cc-by-sa",
    "licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0", "licensed under the GNU General Public License v3.0": "gpl,gpl-3.0",
    "licensed under the GNU General Public License, version 2.": "gpl", "licensed under the GNU Lesser General Public License, version 3.": "gpl",
    "redistribute it and/or modify it under the terms of the GNU General Public License": "gpl,gpl-terms",
    "redistribute it and/or modify it under the terms of the GNU Affero General Public License": "gpl",
    "subject to the terms of the Mozilla Public License": "mpl", "subject to the terms of the Eclipse Public License": "",
}


def test_notices_of_like_wording_are_told_apart(texts):
    found = {r.doc_id: r.labels for r in scan_licenses(texts(list(ALIKE))).collect()}
    assert {text: found[k] for k, text in enumerate(ALIKE)} == ALIKE


def test_escape_is_reversible():
    for text in ("<|im_end|>", "<\\|x", "<\\\\|", "<", "|", "<<||", "a\\", "<|<|"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


# made-up turns, some of which spell control marks
TURNS = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, None, None), (1, 3, "assistant", "é\n"),
         (2, 0, "a\nb\\n", "x"), (2, 0, "a\nb\\n", "x"), (None, None, "assistant", "")]


def test_chats_read_back(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, loss int")
    found = {r.conv_id: r for r in digest_conversations(format_turns(turns)).collect()}
    assert set(found) == {1, 2, None}
    for conv, r in found.items():
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha256(learnt.encode()).hexdigest())
    assert digest_conversations(format_turns(turns.limit(0))).count() == 0


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see <", None, None), ("text", "|image_0|>", None, None), ("image", None, "a.png", 64), ("audio", None, "b.wav", 2), ("text", "end", None, None), ("film", None, "c", 3), None]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)],
                                  "conv_id long, turn long, role string, content array<struct<type: string, text: string, uri: string, units: int>>")
    first, second = format_turns(turns).orderBy("turn").collect()
    assert read_turn(first.formatted) == ("assistant", "see <|image_0|><|image_0|><|audio_1|>end<|film_2|>")
    assert first.formatted.count("<|image_0|>") == 1
    assert [(a.uri, a.tokens) for a in first.attachments] == [("a.png", 64), ("b.wav", 2 * TOKENS_PER_UNIT["audio"]), ("c", 0)]
    assert read_turn(second.formatted) == ("user", "") and second.attachments == []
