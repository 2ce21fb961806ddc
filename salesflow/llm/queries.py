"""Queries that run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) for a subset of the
documents, and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.concurrency import ensure_min_partitions
from salesflow.llm.embedding_dedup import embedding_groups
from salesflow.llm.frames import in_fold
from salesflow.llm.jaccard import jaccard_groups
from salesflow.llm.language_model import score_documents, train_language_model
from salesflow.llm.line_rules import apply_rules, fit_line_labeller
from salesflow.llm.mixing import cyclic_weights, plan_mix
from salesflow.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from salesflow.llm.quality import QualityModel, fit_quality, grade_quality
from salesflow.llm.sharding import assign_shards, rendezvous_shard
from salesflow.llm.token_files import read_token_files, write_token_files
from salesflow.llm.tokenizing import encode_documents, tokenizer_path
from salesflow.llm.toxicity import fit_toxicity, score_toxicity
from salesflow.sources.extract import table_path
from salesflow.storage import make_scratch_folder

SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_SCORE = 0.7
SHARDS = 24

# Document grades, derived from the quality and toxic labels.
JUNK, READABLE_BUT_TOXIC, CLEAN = GRADES = range(3)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links, duplicate group and keep flag at a cosine similarity threshold of 0.95."""
    return embedding_groups(read_corpus_table(spark, folder, "embeddings"), cosine=0.95)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus, and a unigram baseline."""
    documents = _read_documents(spark, folder)
    held_out = in_fold(2, 7)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(_read_documents(spark, folder))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    token_folder = make_scratch_folder(spark, "tokens")
    documents = read_corpus_table(spark, folder, "documents")
    write_token_files(
        documents, token_folder, tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return read_token_files(spark, token_folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    plan = mix_plan(_read_documents(spark, folder))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the corpus."""
    documents = _read_documents(spark, folder)
    held_out = in_fold(1, 3)
    model = fit_toxicity(
        documents, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model, "score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    return jaccard_groups(_read_documents(spark, folder), width=4, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot by id, and report the shard it would get if one were added.

    Record size is the byte length of the UTF-8 text plus that of the id.
    """
    text = F.coalesce("text", F.lit(""))
    records = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1))
    return assign_shards(records, "doc_id", [1] * SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and non-junk probability, training on two thirds of the labels."""
    documents = _read_documents(spark, folder)
    held_out = in_fold(1, 3)
    model = quality_model(
        documents, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return grade_quality(documents, model, READABLE_BUT_TOXIC).select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, its fraction of content lines, and whether it passes the quality rules."""
    documents = _read_documents(spark, folder)
    model = fit_line_labeller(documents, read_corpus_table(spark, folder, "labels"))
    return apply_rules(documents, model).drop("line_is_content", "content")


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model on the three `GRADES`. Readable documents count as clean unless labelled toxic."""
    readable_grade = F.when(F.col("toxic") == 1, READABLE_BUT_TOXIC).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    return fit_quality(
        documents, labels.select("doc_id", grade.alias("grade")), len(GRADES)
    )


def mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix the same size as the corpus, capping each source at three epochs."""
    return plan_mix(
        documents,
        cyclic_weights(documents, SOURCE_WEIGHTS),
        total_share=1.0,
        max_epochs=3.0,
    )


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Return the packed pieces of ``documents``, with their token ids replaced by a checksum."""
    return pack_pieces(
        _tokenize_and_split(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids"),
        SEQUENCE_TOKENS,
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Build the training sequences described by `sequence_layout`, with ``ids``, ``doc_ids`` and ``offsets``."""
    return assemble_sequences(
        pack_pieces(_tokenize_and_split(documents), SEQUENCE_TOKENS)
    )


def _tokenize_and_split(documents: DataFrame) -> DataFrame:
    return split_into_pieces(
        encode_documents(documents, tokenizer_path("byte_bpe_50k.json"), end_id=2),
        SEQUENCE_TOKENS,
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, folder, "documents"))
