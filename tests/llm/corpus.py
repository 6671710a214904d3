"""Small synthetic test corpora. The edge-case texts are deliberately malformed."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE",
    "one two three",
    "1234 5678 !!!",
    "no\xa0break\u2003em\u3000wide \x85next\x1cfile\u2028line\u2029 end ",
    "\x00nul \x7f ÉCOLE école İstanbul ß",
    "日本語のテキスト、スペースなし。" * 40,
    "👩‍👩‍👧 🌬️🌬️ e\u0301 " * 30,
    "it's we'LL ''s 'd're  <|endoftext|>  after<|endoftext|><|endoftext|>.",
    "a" * 5000,
    " " * 3000 + "x" + "\n" * 3000,
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
]


def generate_prose(num_words: int, seed: int, alphabet: str = "aeioutnsrhl") -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    vocabulary_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocabulary_rng.choices(alphabet, k=2 + n % 7)) for n in range(600)
    ]
    rng = random.Random(seed)
    words = rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(600)], k=num_words
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0] for word in words
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)
