"""Test that chunked and full-text tokenization match, regardless of adjacent texts in a batch."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from fareword.llm import queries
from fareword.llm.kernels.chunks import TOKEN_LIST_TYPE, TokenCache, encode_by_chunks

SPECIAL_TOKEN = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *"ab sZ.,;:!?'\n\t1é-\xa0",
    "'s",
    "'ll",
    SPECIAL_TOKEN,
    "  ",
    "\n\n",
    "...",
    "the",
]


def test_chunked_encoding_matches_reference_tokenizer():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.TOKENIZER_FILE))

    def encode(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], TOKEN_LIST_TYPE)

    # Build synthetic texts from random fragments.
    rng = random.Random(0)
    samples = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts = pa.array(["ends with a blank line\n\n", "next", *samples, ""])
    assert encode_by_chunks(
        texts, TokenCache(), encode, [SPECIAL_TOKEN.encode()]
    ).to_lists() == encode(texts)
