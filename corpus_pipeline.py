"""Build training shards from raw documents: filter toxicity, remove near-duplicates, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)` and returns the input of the next stage. `sf_dir` is the directory of the
corpus tables, including the labels and the benchmark. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.decontamination import find_benchmark_passages
from gatehouse.llm.frames import get_unused_column_prefix
from gatehouse.llm.mixing import mix_sources, expand_mix, assign_cyclic_weights
from gatehouse.llm.near_dedup import NearDedup
from gatehouse.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, fit_toxicity, read
from gatehouse.llm.sharding import assign_shards, write_shards
from gatehouse.session import build_session
from gatehouse.sources.scratch import materialize, short_lived_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model fit on the labelled documents. Null and empty texts are scored too."""
    model = fit_toxicity(spark, sf_dir)
    return _apply_filter_stage(
        docs, lambda df: model.score(df).where(F.col("predicted") == 0)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates or rows sharing an id. Texts with no words never match by content."""
    return NearDedup().keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    benchmark = read(spark, sf_dir, "benchmark")
    return _apply_filter_stage(
        docs,
        lambda df: find_benchmark_passages(df, benchmark).where(~F.col("contaminated")),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows, up to three times each, to match the source weights within the original word budget.

    A null source is weighted like any other. Rows with no words are dropped.
    """
    return _apply_filter_stage(
        docs,
        lambda df: expand_mix(
            mix_sources(df, assign_cyclic_weights(df, SOURCE_WEIGHTS))
        ),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns for every row, including duplicates and rows with null ids."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet in the checkpoint directory and keeping the last."""
    docs = read(spark, sf_dir, "documents")
    with short_lived_scratch(spark) as materialize_temp:
        for name, stage in STAGES:
            materialize_fn = materialize if name == STAGES[-1][0] else materialize_temp
            docs = materialize_fn(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "source", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("target", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.source), args.target)


def _apply_filter_stage(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` to `docs`, temporarily aliasing pass-through columns so the stage cannot overwrite them."""
    prefix = get_unused_column_prefix(docs)
    aliases = [
        name if name in ("doc_id", "text", "source") else f"{prefix}{i}"
        for i, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


if __name__ == "__main__":
    main()
