"""Check that texts with special tokens are still encoded word by word and match full-text encoding."""

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from keepline.llm.queries import BYTE_VOCABULARY, get_tokenizer_path
from keepline.llm.tokens import TokenEncoder
from tests.llm.made_up import TextGenerator

CONTEXT_FRAGMENTS = [
    "",
    " ",
    "   ",
    "\n\n",
    "a",
    "a ",
    " a",
    "it's",
    "'",
    "s",
    "!",
    ". ",
    "é",
    "\u3000",
    "7",
]


class SpyEncoder(TokenEncoder):
    """Encoder that records the length of the longest fragment passed to the tokenizer."""

    longest = 0

    def _encode_words(self, words):
        self.longest = max(self.longest, *map(len, words))
        return super()._encode_words(words)


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_VOCABULARY))


@pytest.mark.parametrize(
    "options", [{}, {"lstrip": True}, {"rstrip": True}, {"single_word": True}]
)
def test_added_tokens_match_full_text_encoding_in_any_context(tokenizer, options):
    tokenizer.add_tokens([AddedToken("[new page]", **options)])
    tokens = ["[new page]", "<|endoftext|>", "[new page] <|endoftext|>"]
    texts = [
        f"x{left}{token}{right}y"
        for left in CONTEXT_FRAGMENTS
        for token in tokens
        for right in CONTEXT_FRAGMENTS
    ]
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in tokens + texts
    ]
    assert (
        TokenEncoder(tokenizer.to_str())(pa.array(tokens + texts)).to_pylist()
        == expected
    )


def test_long_text_with_special_tokens_is_encoded_word_by_word(tokenizer):
    generator = TextGenerator(14)
    encoder = SpyEncoder(tokenizer.to_str())
    text = " <|endoftext|>".join(generator.prose(2000) for _ in range(5))
    assert encoder(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert 0 < encoder.longest < 100
