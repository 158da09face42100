"""Named queries over a directory of corpus tables. Each applies one operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    avg,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from metermill.llm import (
    backoff,
    decontamination,
    language_id,
    line_dedup,
    mixing,
    neighbours,
    sharding,
    simhash,
    substring_dedup,
    texts,
    toxicity,
)
from metermill.llm.tables import stored
from metermill.operators.ordering import add_row_number
from metermill.sources.parquet_files import read_parquet
from metermill.sources.storage import HadoopLocation

BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MAX_EPOCHS = 3
N_SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return read_parquet(HadoopLocation(spark, str(data_dir)) / f"{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = decontamination.build_index(table(spark, data_dir, "documents"))
    benchmark = table(spark, data_dir, "benchmark")
    matches = decontamination.find_matches(index, benchmark, window=BENCHMARK_WINDOW)
    return decontamination.summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        table(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.select(
        "doc.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = language_id.detect_language(
        language_id.learn_profiles(docs.filter(~is_held_out))
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored.select(
        "doc_id", "held_out", col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


def build_cyclic_schedules(docs: DataFrame) -> DataFrame:
    """Build schedules whose average weights cycle through 1, 2, 3 in source name order.

    Each weight starts halfway between its average and the mean across sources, and ends the same
    distance from its average on the opposite side.
    """
    sources = docs.select(col("source").cast("string")).distinct()
    numbered = add_row_number(sources, [col("source").asc_nulls_last()], "number")
    weighted = stored(
        numbered.withColumn("weight", (col("number") - 1) % 3 + 1), "weights"
    )
    weight = col("weight")
    delta = (weight - lit(weighted.agg(avg(weight)).first()[0]).cast("double")) / 2
    return weighted.select(
        "source", array(weight - delta, weight + delta).alias("weights")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first appearance."""
    docs = table(spark, data_dir, "documents")
    schedules = build_cyclic_schedules(docs)
    plan = mixing.plan_mix(
        docs, schedules, max_epochs=MAX_EPOCHS, carry=["doc_id", "source"]
    )
    report = plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )
    return report.orderBy(col("first_position").asc_nulls_last(), "doc_id")


def jump_hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    text = texts.text_bytes()
    doc_stats = table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(col("doc_id"), N_SHARDS + 1)
    return sharding.assign_shards(doc_stats, N_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    docs = table(spark, data_dir, "documents")
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_chars=40, min_documents=5)
    return line_dedup.apply_bitmaps(docs, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % 100 == 0)
    results = neighbours.nearest(neighbours.build_forest(vectors), query_vectors, k=10)
    return results.withColumnRenamed("distance", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity with a classifier chain over the junk and toxic labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select(
        "doc_id", (~col("quality").cast("boolean")).alias("junk"), "toxic"
    )
    probabilities = toxicity.predict_probabilities(
        toxicity.train_chain(docs, labels, ["junk", "toxic"])
    )
    return docs.select("doc_id", probabilities.alias("chance")).select(
        "doc_id",
        (col("chance.toxic") > 0.5).alias("toxic"),
        col("chance.toxic").alias("toxic_probability"),
        col("chance.junk").alias("junk_probability"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return backoff.score_documents(table(spark, data_dir, "documents"), order=3)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as duplicate spans of 200+ bytes and hash the rest."""
    docs = table(spark, data_dir, "documents")
    spans = substring_dedup.repeated_spans(docs, min_bytes=200)
    return substring_dedup.remove_spans(docs, spans).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
