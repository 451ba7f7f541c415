"""Entry points ``(spark, data_dir) -> DataFrame`` of the training-data operators.

Each reads whole tables of ``data_dir``, applies one operator with production
settings, and reduces its output to digests and counts per row, which are
small enough to store and compare between runs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    contamination,
    language,
    markov,
    neighbours,
    quality,
    repeats,
    resampling,
    similarity,
    token_counts,
    token_files,
    vector_codes,
    word_tokens,
)
from skyledger.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents"), bpe.rank_file())
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that benchmark windows cover, and a digest of the items."""
    found = contamination.find_items(_table(spark, data_dir, "documents"),
                                     _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id's text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is kept from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to the shared folder and read them back, which cuts their lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to compressed files in id order, and check them as read back."""
    folder = new_work_dir(spark, "token-files")
    # Texts with the same id keep one order, whatever task sorts them.
    docs = (_table(spark, data_dir, "documents").select("doc_id", "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    tokens = word_tokens.tokenize(docs, word_tokens.definition(), end_id=1)
    index = _written(token_files.write_token_files(tokens, folder), f"{folder}/index")
    # One row per file.
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for row in sizes:
        starts.append((row.part, total))
        total += row.n
    parts = spark.createDataFrame(starts, "part int, before long")
    # A fixed number of tasks: Spark would put so few rows into one, which then read all files.
    each = parts.repartition(max(1, len(starts)), "part")
    back = token_files.read_token_files(each, folder).select(
        "part", "place", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
    return (index.select("doc_id", "part", "place").join(back, ["part", "place"])
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"),
                    "n_tokens", "ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files and count their tokens from these alone."""
    folder = new_work_dir(spark, "flat-tokens")
    end_id = 49_407
    tokens = word_tokens.tokenize(_table(spark, data_dir, "documents"),
                                  word_tokens.definition(), end_id)
    places = _written(token_counts.write_flat_files(tokens, folder), f"{folder}/places")
    counts = token_counts.count_tokens(places.select("part").distinct(), folder, end_id)
    return places.join(counts, ["part", "place"]).select("doc_id", "n_tokens")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their four-word shingles."""
    return similarity.similar_groups(_table(spark, data_dir, "documents"),
                                     shingle_words=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that repeat."""
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), length=400).select(
        "doc_id", "n_bytes", cut.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden Markov and plain word-count scores; a tenth of the documents is held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(10) == 0
    scorer = markov.train(docs.where(~held_out))
    return markov.score(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(scorer.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"),
                                         F.col("vec_id") % 100 == 0)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all vectors, their errors, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(vector_codes.codebooks_text(codebooks).encode()).hexdigest()
    return coded.select("vec_id", "code", "error", "label_error",
                        F.lit(digest).alias("codebooks_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document, and whether it keeps to its language's and source's limits."""
    return quality.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "reasons")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn in favour of those worded like the benchmark."""
    return resampling.resample(_table(spark, data_dir, "documents"),
                               _table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
