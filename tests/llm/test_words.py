"""Words, shingles and token ids of odd texts, against plain Python."""

import os
import re

import numpy as np
import pyarrow as pa

from poolmart.llm.tokens import encoder
from poolmart.llm.words import PUNCTUATION, SPACES, find_words, shingles, text_slices

ODD = ["", None, "a", "A  b\tc\n", " lead", "don't  stop", "é è É", "日本 語　日本", "x" * 300, "a b c d e f", "a\x1c b", "  a \u0085 b", "  ", "a b c d e f"]


def _plain(pattern, text):
    low = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(pattern, low)


def test_words_and_shingles_match_regular_expressions():
    for separators, pattern in ((SPACES, rb"[^\x20\x09-\x0D]+"), (PUNCTUATION, rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
        for most in (1, 20, 1 << 20):
            seen, sets = {}, {}
            for part in text_slices(pa.array(ODD), most):
                words = find_words(part, separators)
                hashes, first = shingles(words, 3)
                for k in range(len(part.offsets) - 1):
                    plain = _plain(pattern, ODD[part.first_row + k])
                    own = words.hashes[words.first[k] : words.first[k + 1]].tolist()
                    assert len(own) == len(plain)
                    for word, value in zip(plain, own):
                        assert seen.setdefault(word, value) == value
                    runs = [tuple(plain[i : i + 3]) for i in range(max(len(plain) - 2, bool(plain)))]
                    found = hashes[first[k] : first[k + 1]].tolist()
                    assert len(found) == len(runs)
                    for run, value in zip(runs, found):
                        assert sets.setdefault(run, value) == value
            assert len(set(seen.values())) == len(seen) and len(set(sets.values())) == len(sets)


def test_token_ids_equal_those_of_the_reference_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json")
    for texts in (ODD, [*ODD, "a <|endoftext|> b"]):
        for part in text_slices(pa.array(texts)):
            ids, first = encoder(vocabulary).encode(part)
            assert first[-1] == len(ids) and ids.dtype == np.uint32
            for k, text in enumerate(texts[part.first_row : part.first_row + len(first) - 1]):
                assert ids[first[k] : first[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_plain_text_never_gives_the_end_mark(vocabulary):
    encode = encoder(vocabulary)
    for part in text_slices(pa.array(["a <|endoftext|> b", "<|endoftext|>"])):
        ids, first = encode.encode(part, marks=False)
        assert encode.end_of_text not in ids
        assert encode.encoding.decode(ids.tolist()) == "a <|endoftext|> b<|endoftext|>" and 0 < first[1] < len(ids)
