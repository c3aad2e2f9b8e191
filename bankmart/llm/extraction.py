"""Extract a web page's main text by labelling its blocks with a conditional random field (CRF).

A block's label depends on context: a short line is article content between two paragraphs, but
boilerplate between two menus. A linear-chain CRF accounts for both a block and its neighbours.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from bankmart.llm.block_features import extract_block_features
from bankmart.llm.corpus import bounded_sample, text_or_empty
from bankmart.llm.crf import LinearChainCrf, fit_crf
from bankmart.llm.html_blocks import parse_page
from bankmart.llm.workers import ship_library

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 2000

_TRAINING_EXAMPLE_TYPE = pa.struct(
    {"chain": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)


def train_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> LinearChainCrf:
    """Train a CRF on at most ``max_pages`` pages, each with its ``html`` and expected main ``text``.

    A block is labelled as content if it matches a paragraph of ``text``. Rows with a null in either
    column are dropped, and pages are deduplicated. A model trained on no pages extracts nothing.
    """
    ship_library(labelled_df.sparkSession)

    @arrow_udf(from_arrow_type(_TRAINING_EXAMPLE_TYPE))
    def build_examples(pages: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_build_training_example, pages.to_pylist(), texts.to_pylist())),
            _TRAINING_EXAMPLE_TYPE,
        )

    sample_df = bounded_sample(
        labelled_df.select("html", "text").na.drop(), "html", max_pages
    )
    deduplicated_df = sample_df.groupBy("html").agg(F.min("text").alias("text"))
    examples_df = deduplicated_df.select(
        build_examples(text_or_empty("html"), text_or_empty()).alias("example")
    )
    examples = sorted(examples_df.select("example.*").collect())
    return fit_crf(
        [example.chain for example in examples],
        [example.labels for example in examples],
    )


def extract_main_text(pages_df: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its full ``html``.

    Blocks keep their order and are separated by a blank line. Null, empty and article-free pages
    produce an empty string. Rows are processed independently, regardless of their ids.
    """
    ship_library(pages_df.sparkSession)

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), model) for html in pages], pa.string()
        )

    return pages_df.select(
        "page_id", "url", extract_articles(text_or_empty("html")).alias("text")
    )


def extract_page_text(html: str, model: LinearChainCrf) -> str:
    page = parse_page(html)
    labels = model.decode(extract_block_features(page))
    return BLOCK_SEPARATOR.join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def _build_training_example(html: str, text: str) -> dict:
    page = parse_page(html)
    paragraphs = {
        " ".join(paragraph.split()) for paragraph in text.split(BLOCK_SEPARATOR)
    }
    labels = [block.text in paragraphs for block in page.blocks]
    return {"chain": extract_block_features(page), "labels": labels}
