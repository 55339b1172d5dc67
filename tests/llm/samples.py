"""Synthetic edge-case inputs that every operator must handle."""

import random
from functools import lru_cache

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "row node size blob holder count counts key block token address findings section pool a.b".split()


def generate_text(num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioutnrsl", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Tab\tand\x0bfeed\x0cand\rreturn  two spaces\n\n\nthree lines \n",
    "Żółć İ ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{BOOKS}\N{NO-BREAK SPACE} 漢字\N{IDEOGRAPHIC SPACE}\nかな",
    "it's  <|endoftext|> a.b,,c... \x00\x01 \x01 <|startoftext|>x 12,5 #$%",
    generate_text(30_000),
]
# One row per edge-case text, followed by a duplicate row, a duplicate id and a null id.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "another"),
    (None, "no id"),
]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


@lru_cache
def _tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def reference_encode(vocabulary, text):
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def reference_decode(vocabulary, token_ids):
    return _tokenizer(vocabulary).decode(token_ids, skip_special_tokens=False)
