from array import array

import pytest
from tokenizers import Tokenizer

from tickstack.llm.encoding import TextEncoder, tokenizer_path

# Invented texts with white space, marks and special strings in awkward places.
TEXTS = [
    "", None, " ", "one", "one two", "one  two", " lead", "trail ", "a \n b", "tab\tand\nline", "a | b |c| (d",
    "don't they're I'll", "<|endoftext|> is text", "ΣΑΣ ΟΔΟΣ é ́x", "漢字 かな 🙂 x", "nul\0 byte x y",
    "1234 12.5 -- !! THE!! END!!", "x y  z", "word " * 3000, "\n\nfoo \n\n bar  \n",
    "end. end.) end... it's. (it) é. É! ΟΔΟΣ. ΟΔΟΣ.Α x1. e\u0301. 'tis, ?!", "a<|endoftext|>b <|startoftext|>.",
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_encoding_whole_texts(file):
    encoder = TextEncoder(tokenizer_path(file))
    plain = Tokenizer.from_file(tokenizer_path(file))
    expected = [array("I", plain.encode(t or "", add_special_tokens=False).ids).tobytes() for t in TEXTS]
    assert list(encoder.encode(TEXTS)) == expected
    assert list(encoder.encode(TEXTS[::-1])) == expected[::-1]  # now from kept units
