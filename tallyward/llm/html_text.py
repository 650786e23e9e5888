"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

A decision tree classifies each block by the word count and link density of the block and its
neighbours, and by hints in the enclosing markup. The tree is trained on a small table of labelled
blocks and evaluated as a column expression; only HTML parsing runs in Python. Extraction needs no shuffle.
"""

from __future__ import annotations

from importlib.resources import files

import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyward.functions.columns import unique_column_name
from tallyward.llm.decision_tree import SplitNode, predict_with_tree, fit_tree
from tallyward.llm.html_blocks import MAIN, UNMARKED, text_blocks
from tallyward.llm.tasks import apply_to_texts

MAX_LABELLED_BLOCKS = 100_000

_BLOCK_METRICS = ("words", "link_density", "heading", "furniture", "level", "dense")
_BLOCKS_SCHEMA = (
    "array<struct<text: string, words: int, link_density: double, heading: boolean, furniture: boolean,"
    " level: int, dense: int>>"
)


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training data: hand-labelled synthetic examples of common page layouts."""
    with files(__package__).joinpath("labelled_blocks.csv").open("rb") as csv_file:
        return spark.createDataFrame(pyarrow.csv.read_csv(csv_file))


def fit_block_tree(labelled_df: DataFrame, max_depth: int = 8) -> SplitNode | bool:
    """Train a main-text classifier on a DataFrame with the schema of :func:`labelled_blocks`.

    Rows with nulls are ignored. With no training rows, the tree keeps every block. The data is
    collected to the driver, so more than ``MAX_LABELLED_BLOCKS`` rows raises ``ValueError``.
    """
    valid_df = labelled_df.select(
        "page", "position", "is_main", *_BLOCK_METRICS
    ).dropna()
    pages_df = valid_df.groupBy("page").agg(
        sort_array(collect_list(struct("*"))).alias("blocks")
    )
    blocks = col("blocks")
    exploded_df = pages_df.select(
        blocks, posexplode("blocks.is_main").alias("place", "is_main")
    )
    features = _block_features(blocks, col("place"), _max_content_level(blocks))
    examples = (
        exploded_df.withColumns(features)
        .select("is_main", *features)
        .limit(MAX_LABELLED_BLOCKS + 1)
        .toArrow()
    )
    if len(examples) > MAX_LABELLED_BLOCKS:
        raise ValueError(
            f"The tree is learnt from {MAX_LABELLED_BLOCKS} labelled blocks at most."
        )
    return fit_tree(
        {name: examples[name].to_numpy() for name in features},
        examples["is_main"].to_numpy(),
        max_depth,
    )


def extract_main_text(
    pages_df: DataFrame, tree: SplitNode | bool | None = None, output_col: str = "text"
) -> DataFrame:
    """Extract the main text from each page's full ``html`` into ``output_col``.

    Character references are decoded, whitespace is collapsed, and blocks classified as main text
    are joined with spaces. The default tree is trained on :func:`labelled_blocks`.

    Pages that are null, empty or have no main text yield an empty string. Rows are processed
    independently, and an existing ``output_col`` column is overwritten.
    """
    tree = (
        fit_block_tree(labelled_blocks(pages_df.sparkSession)) if tree is None else tree
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))
    blocks = apply_to_texts(
        lambda batch: pa.array(list(map(text_blocks, batch.to_pylist())), arrow_type),
        _BLOCKS_SCHEMA,
        "html",
    )
    blocks_col = unique_column_name(pages_df, f"{output_col}_blocks")
    max_level_col = unique_column_name(pages_df, f"{output_col}_level")

    def is_main(_: Column, index: Column) -> Column:
        return predict_with_tree(
            tree,
            _block_features(col(blocks_col), index, col(max_level_col)).__getitem__,
        )

    parsed_df = pages_df.withColumn(blocks_col, blocks).withColumn(
        max_level_col, _max_content_level(col(blocks_col))
    )
    return parsed_df.withColumn(
        output_col, array_join(F.filter(blocks_col, is_main).text, " ")
    ).drop(blocks_col, max_level_col)


def _max_content_level(blocks: Column) -> Column:
    """Return a page's highest content level, ignoring boilerplate and link-only blocks."""
    content_blocks = F.filter(
        blocks, lambda block: ~block.furniture & (block.link_density < 1)
    )
    return coalesce(array_max(content_blocks.level), lit(UNMARKED))


def _block_features(
    blocks: Column, index: Column, max_level: Column
) -> dict[str, Column]:
    """Build a block's feature columns. ``zone`` is 1 inside the main content, -1 outside, and 0 if unknown.

    The zone is determined by an ``article`` or ``main`` element, falling back to the densest element.
    """
    block = get(blocks, index)
    zone = (
        when(block.level < max_level, -1)
        .when((block.level < MAIN) & (block.dense != 0), block.dense)
        .otherwise((max_level != UNMARKED).cast("int"))
    )
    features = {
        "furniture": block.furniture.cast("int"),
        "zone": zone,
        "heading": block.heading.cast("int"),
    }
    for prefix, offset in {"own": 0, "previous": -1, "next": 1}.items():
        for metric in ("link_density", "words"):
            features[f"{prefix}_{metric}"] = coalesce(
                get(blocks, index + offset)[metric], lit(0)
            )
    return features
