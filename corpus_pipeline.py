"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All stages except
the last return rows of ``documents`` with the input schema unchanged. Empty input produces empty output.
"""

import uuid
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesflow.llm.jaccard import drop_near_duplicates
from salesflow.llm.mixing import apply_mix
from salesflow.llm.quality import keep_graded
from salesflow.llm.queries import (
    READABLE_BUT_TOXIC,
    TOXIC_SCORE,
    mix_plan,
    quality_model,
    read_corpus_table,
    sequence_layout,
    training_sequences,
)
from salesflow.llm.toxicity import drop_toxic, fit_toxicity
from salesflow.session import build_session
from salesflow.storage import exists, materialize, read_text, write_text


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or a junk probability above 0.5, based only on their text."""
    return keep_graded(
        docs,
        quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        READABLE_BUT_TOXIC,
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, based only on their text. Null text is treated as empty."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")),
        TOXIC_SCORE,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Rows with no words or no ID are always kept."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the target source weights. Null counts as its own source."""
    return apply_mix(docs, mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the chunks of every row, including upsampled copies, to sequences. Null text yields one end token."""
    return sequence_layout(docs)


STAGES = [
    ("quality", remove_junk),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, tables: str, output: str) -> str:
    """Like `run`, but checkpoint each stage under ``output`` and produce the final sequences with their token IDs.

    Returns the Parquet directory of the sequences. An interrupted build resumes after its last completed stage, so
    use a new ``output`` whenever the data in ``tables`` changes.
    """
    docs = read_corpus_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = spark.read.parquet(
            _materialize_stage(
                spark, f"{output}/{name}", partial(stage, spark, docs, tables)
            )
        )
    return _materialize_stage(
        spark, f"{output}/sequences", partial(training_sequences, docs)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run `build` from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences, and print their folder."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="where the stages keep their results; a stopped build resumes from it",
    )
    args = parser.parse_args(argv)
    print(build(build_session(), args.tables, args.output))


def _materialize_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return a stage's output path. Each attempt writes to its own directory; a marker records the successful one."""
    marker_path = f"{folder}/_FINISHED"
    if not exists(spark, marker_path):
        attempt_dir = f"attempt-{uuid.uuid4().hex}"
        compute().write.parquet(f"{folder}/{attempt_dir}")
        write_text(spark, marker_path, attempt_dir)
    return f"{folder}/{read_text(spark, marker_path)}"


if __name__ == "__main__":
    main()
