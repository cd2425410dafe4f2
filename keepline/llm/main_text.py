"""Main text extraction from web pages by sequence labelling (based on Leonhardt, Anand and Khosla, 2020).

A page is represented as a sequence of leaf blocks. Each block is encoded from its tag path, its hashed words and
a few numeric features, and a bidirectional LSTM classifies the blocks as main text or boilerplate.

The labeller is trained on pages with ground-truth main text. If none is provided, labels are derived from
semantic markup. That markup is randomly masked during training so the model generalizes to pages without it.
Extraction is a column function and adds no shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from keepline.llm.batches import sanitize_text, make_batch_udf
from keepline.llm.html_blocks import CHROME, CONTENT, UNMARKED, Block, parse_blocks
from keepline.llm.numerics import sigmoid
from keepline.llm.recurrent import BiLstm, adam
from keepline.llm.tables import collect_training_sample

MAX_TRAINING_PAGES = 500

# Training samples a new window of this many blocks each time it uses a longer page. Extraction uses full pages.
RUN_BLOCKS = 48
PATH_TOKENS, WORD_BUCKETS, MEASURES = 256, 64, 4
PROJECTED, HIDDEN = 24, 16
STEPS, BATCH_PAGES, LEARNING_RATE = 200, 24, 0.02
MAX_BATCH_CELLS = 2**16

_ZONES = (CONTENT, CHROME, UNMARKED)
_PLAIN_TAGS = frozenset(
    "html body div p span a b i em strong ul ol li h1 h2 h3 h4 table tr td".split()
)
_OTHER_TAGS = "div section h2 h3 li td blockquote pre figcaption".split()


@dataclass(frozen=True)
class BlockLabeller:
    """A block classifier. `projection` has one row per path token, word bucket and numeric feature, in that order."""

    path_tokens: dict[str, int]
    projection: np.ndarray
    network: BiLstm

    def path_vectors(self, blocks: Sequence[Block]) -> np.ndarray:
        """Multi-hot encode each block's path, ignoring out-of-vocabulary tokens."""
        paths: dict[tuple, int] = {}
        path_ids = [
            paths.setdefault((block.tag, block.path, block.zone), len(paths))
            for block in blocks
        ]
        vectors = np.zeros((len(paths), len(self.path_tokens)), np.float32)
        for vector, path in zip(vectors, paths):
            vector[
                [
                    self.path_tokens[token]
                    for token in _path_tokens(*path)
                    if token in self.path_tokens
                ]
            ] = 1
        return vectors[path_ids]

    def labels(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Predict whether each block of each page is main text, batching pages of similar length."""
        labels = [np.empty(0, bool)] * len(pages)
        pending = sorted(
            (page_idx for page_idx, page in enumerate(pages) if page),
            key=lambda i: -len(pages[i]),
        )
        while pending:
            batch_size = 1 + MAX_BATCH_CELLS // len(pages[pending[0]])
            batch, pending = pending[:batch_size], pending[batch_size:]
            vectors = (
                np.hstack([self.path_vectors(pages[i]), _text_vectors(pages[i])])
                for i in batch
            )
            scores = self.network.scores(
                _pad_sequences([features @ self.projection for features in vectors])
            )
            for batch_idx, page_idx in enumerate(batch):
                labels[page_idx] = scores[: len(pages[page_idx]), 0, batch_idx] > 0
        return labels


def _path_tokens(tag: str, path: frozenset[str], zone: str) -> list[str]:
    return [f"@{zone}", f">{tag}", *sorted(path)]


def _text_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Encode each block as hashed word frequencies, length, link density, an end punctuation flag and a bias term."""
    vectors = np.empty((len(blocks), WORD_BUCKETS + MEASURES), np.float32)
    for vector, block in zip(vectors, blocks):
        words = block.text.lower().encode().split()
        buckets = (
            np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_BUCKETS
        )
        vector[:WORD_BUCKETS] = np.bincount(buckets, minlength=WORD_BUCKETS) / len(
            words
        )
        vector[WORD_BUCKETS:] = (
            math.tanh(len(words) / 32),
            block.link_share,
            block.text[-1] in ".!?",
            1,
        )
    return vectors


def _pad_sequences(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Stack (step, feature) sequences into a (step, feature, sequence) array, right-padded with zeros."""
    padded = np.zeros(
        (max(map(len, sequences)), sequences[0].shape[1], len(sequences)), np.float32
    )
    for batch_idx, sequence in enumerate(sequences):
        padded[: len(sequence), :, batch_idx] = sequence
    return padded


# A training example: (block with its text removed, text feature vector, main text label).
_Example = tuple[Block, np.ndarray, bool]
_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        {
            "tag": pa.string(),
            "path": pa.string(),
            "zone": pa.string(),
            "vector": pa.binary(),
            "is_main": pa.bool_(),
        }
    )
)


def _example_batch(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
    def iter_examples(html: str, main_text: str | None) -> Iterator[tuple]:
        blocks = parse_blocks(html)
        main_paragraphs = set((main_text or "").split("\n\n"))
        has_content_zone = any(block.zone == CONTENT for block in blocks)
        for block, vector in zip(blocks, _text_vectors(blocks)):
            markup_label = (
                block.zone == CONTENT
                if has_content_zone
                else block.zone == UNMARKED and block.link_share < 0.5
            )
            is_main = (
                markup_label if main_text is None else block.text in main_paragraphs
            )
            yield block.tag, " ".join(
                sorted(block.path)[-PATH_TOKENS:]
            ), block.zone, vector.tobytes(), is_main

    return pa.array(
        [
            list(iter_examples(*page))
            for page in zip(pages.to_pylist(), main_texts.to_pylist())
        ],
        _EXAMPLES_TYPE,
    )


def train(
    pages: DataFrame,
    main_text: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    seed: int = 0,
    run_blocks: int | None = RUN_BLOCKS,
) -> BlockLabeller | None:
    """Train a labeller on at most `max_pages` (page_id, html) rows, sampled by a hash of the id.

    `main_text` optionally names a ground-truth column. Pages without ground truth are labelled from their markup:
    the main text is the content zone or, if there is none, all unmarked blocks with low link density. Returns
    None if the pages contain no text.

    All blocks of the sampled pages are retained. Each step uses a random window of up to `run_blocks` consecutive
    blocks per page. With None it uses full pages, so the longest page determines the step's time and memory.
    """
    if run_blocks is not None and run_blocks < 1:
        raise ValueError("run_blocks must be at least 1, or None for whole pages")
    examples_col = arrow_udf(
        _example_batch,
        "array<struct<tag: string, path: string, zone: string, vector: binary, is_main: boolean>>",
    )(sanitize_text("html"), col(main_text) if main_text else lit(None).cast("string"))
    sample = collect_training_sample(
        pages.filter("html IS NOT NULL"),
        "page_id",
        max_pages,
        examples_col.alias("blocks"),
    )
    examples = [
        [_decode_example(**block) for block in page.as_py()]
        for page in sample["blocks"]
        if len(page)
    ]
    if not examples:
        return None
    return _fit(
        examples,
        run_blocks,
        trusts_marks=main_text is None,
        random=np.random.default_rng(seed),
    )


def _decode_example(
    tag: str, path: str, zone: str, vector: bytes, is_main: bool
) -> _Example:
    return (
        Block("", tag, frozenset(path.split()), zone, 0.0),
        np.frombuffer(vector, np.float32),
        is_main,
    )


def _add_hard_examples(
    page: list[_Example], source_page: list[_Example], random: np.random.Generator
) -> list[_Example]:
    """Insert blocks that can only be classified by their zone, like user comments or link lists within an article."""
    for _ in range(2):
        is_main = random.random() < 0.4
        tag = str(random.choice(_OTHER_TAGS))
        start = random.integers(len(source_page))
        hard_examples = []
        for block, vector, _ in source_page[start : start + random.integers(1, 6)]:
            retagged = (
                block._replace(tag=tag, path=block.path | {tag})
                if random.random() < 0.5
                else block
            )
            hard_examples.append(
                (
                    retagged._replace(zone=CONTENT if is_main else CHROME),
                    vector,
                    is_main,
                )
            )
        insert_idx = random.integers(len(page) + 1)
        page = page[:insert_idx] + hard_examples + page[insert_idx:]
    return page


def _mask_markup(page: list[_Example], zones: set[str]) -> list[_Example]:
    """Return the page with the semantic markup in the given zones replaced by plain `div`s."""

    def mask_block(block: Block) -> Block:
        tag = block.tag if block.tag in _PLAIN_TAGS else "div"
        return block._replace(
            tag=tag, path=block.path & _PLAIN_TAGS | {"div"}, zone=UNMARKED
        )

    return [
        (mask_block(block) if block.zone in zones else block, vector, is_main)
        for block, vector, is_main in page
    ]


def _sample_block_run(
    page: list[_Example], length: int | None, random: np.random.Generator
) -> list[_Example]:
    """Sample a window around a random block, balancing classes so long menus don't dominate short articles."""
    if length is None or len(page) <= length:
        return page
    labels = np.array([is_main for _, _, is_main in page])
    anchor_idx = random.choice(
        np.flatnonzero(labels == random.choice(np.unique(labels)))
    )
    start = np.clip(anchor_idx - random.integers(length), 0, len(page) - length)
    return page[start : start + length]


def _fit(
    pages: list[list[_Example]],
    run_blocks: int | None,
    trusts_marks: bool,
    random: np.random.Generator,
) -> BlockLabeller:
    token_counts = Counter(
        token
        for page in pages
        for block, _, _ in page
        for token in _path_tokens(*block[1:4])
    )
    vocab = dict.fromkeys(
        [
            *(f"@{zone}" for zone in _ZONES),
            *(token for token, _ in token_counts.most_common(PATH_TOKENS)),
        ]
    )
    projection = random.normal(
        0, 0.05, (len(vocab) + WORD_BUCKETS + MEASURES, PROJECTED)
    ).astype(np.float32)
    projection[-1, 0] = 1
    network = BiLstm.untrained(PROJECTED, HIDDEN, 1, random)
    labeller = BlockLabeller(
        {token: token_id for token_id, token in enumerate(vocab)}, projection, network
    )

    def sample_augmented_page() -> list[_Example]:
        page, source_page = (
            pages[page_idx] for page_idx in random.integers(len(pages), size=2)
        )
        page = _sample_block_run(page, run_blocks, random)
        if random.random() < 0.25:
            start = random.integers(len(page))
            page = page[start : start + random.integers(1, len(page) + 1)]
        masked_zones = {zone for zone in (CONTENT, CHROME) if random.random() < 0.35}
        if trusts_marks and not masked_zones:
            return _add_hard_examples(page, source_page, random)
        return _mask_markup(page, masked_zones)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        batch = [tuple(zip(*sample_augmented_page())) for _ in range(BATCH_PAGES)]
        inputs = _pad_sequences(
            [
                np.hstack([labeller.path_vectors(blocks), vectors])
                for blocks, vectors, _ in batch
            ]
        )
        targets = _pad_sequences([np.array(labels)[:, None] for _, _, labels in batch])
        valid_mask = inputs[:, -1:]
        *network_grads, input_grads = network.differentiate(
            projection.T @ inputs,
            lambda scores: (sigmoid(scores) - targets) * valid_mask,
        )
        return np.tensordot(inputs, input_grads, ([0, 2], [0, 2])), *network_grads

    adam(
        [projection, network.gates, network.readout],
        compute_gradients,
        STEPS,
        LEARNING_RATE,
    )
    return labeller


def extract_main_text(html: Column | str, labeller: BlockLabeller | None) -> Column:
    """Return a page's main text blocks in document order, joined by blank lines. Pages are never truncated.

    Malformed HTML is parsed on a best-effort basis. The result is an empty string if the page is null or has no
    main text, or if `labeller` is None.
    """
    if labeller is None:
        return lit("")

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        pages = [parse_blocks(html) for html in html_batch.to_pylist()]
        main_blocks = map(compress, pages, labeller.labels(pages))
        return pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    return make_batch_udf("string", lambda: extract_batch)(sanitize_text(html))
