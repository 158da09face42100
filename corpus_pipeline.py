"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the session, the previous stage's output and the data directory. All stages but
the last preserve the input schema, including extra columns with arbitrary names. No stage modifies
the document text, and empty input always produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metermill.llm import (
    decontamination,
    language_id,
    mixing,
    queries,
    sharding,
    simhash,
)
from metermill.llm.tables import materialize_result
from metermill.session import create_session
from metermill.sources.scratch import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles learned from the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    still scored by text, so duplicates get the same result. If every ``lang`` is null, all rows
    are dropped.
    """
    return language_id.filter_by_language_score(docs, language_id.learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Exact duplicates collapse to one row. Null ids sort last; null and blank texts form one cluster.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram anywhere in their text.

    Each row is checked independently, even if its id is null or duplicated. Null texts are kept.
    """
    benchmark_df = queries.table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark_df, window=queries.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, in training order.

    Texts without words are dropped. A null source is treated as its own source, and duplicate rows
    count as separate documents.
    """
    mix_plan = mixing.plan_mix(
        docs, queries.build_cyclic_schedules(docs), max_epochs=queries.MAX_EPOCHS
    )
    return mixing.build_training_order(mix_plan).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``. Slots follow file order, so each shard preserves the curriculum.

    No rows are dropped. Rows with the same id (including null) share a shard but not a slot.
    """
    return sharding.assign_shards(
        docs, queries.N_SHARDS, order=sharding.file_order_keys(docs)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next stage's is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return queries.table(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline and write one Parquet directory per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the shards")
    options = parser.parse_args(arguments)
    with scratch_scope():
        sharding.write_shards(run(spark or create_session(), options.data), options.out)


if __name__ == "__main__":
    main()
