"""Prepare raw documents for training: language filtering, deduplication, decontamination, mixing and tokenization.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse
from collections.abc import Callable
from functools import partial, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.llm.decontamination import flag_contaminated
from viewrec.llm.mixing import cyclic_weights, mix_sources
from viewrec.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    token_file_summary,
    with_languages,
)
from viewrec.llm.simhash import drop_near_duplicates
from viewrec.session import build_session
from viewrec.sources.scratch import new_scratch_path
from viewrec.sources.store import Store

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def returns_documents(stage: Stage) -> Stage:
    """Make a stage return exactly its input columns. Extra columns are temporarily renamed to avoid collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in DOCUMENT_COLUMNS else f"extra_{index}"
            for index, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@returns_documents
def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language prediction has too small a margin."""
    return with_languages(docs).filter(~F.col("rejected"))


@returns_documents
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@returns_documents
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    flagged_df = flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated"))


@returns_documents
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights. Upsampled copies keep the original id."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row to token files, then read them back and return each row's location, length and checksum."""
    return token_file_summary(docs, folder or new_scratch_path(spark, "tokens"))


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, each reading the previous stage's stored output, and return the final result.

    `output` holds one table per stage and the token files, whose directory is recorded in the `tokens` state key.
    An interrupted run resumes after its last completed stage. Without `output`, results go to scratch storage
    that lasts until the application exits.
    """
    store = Store(spark, output or new_scratch_path(spark, "corpus"))
    if store.state.get("made_from", sf_dir) != sf_dir:
        raise ValueError(
            f"{store.root} holds a corpus made from {store.state['made_from']}"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store:
            state = {"made_from": sf_dir}
            if stage is encode_tokens:
                state["tokens"] = f"{store.root}/tokens-{uuid4().hex}"
                stage = partial(stage, folder=state["tokens"])
            store.publish({name: stage(spark, docs, sf_dir)}, **state)
        docs = store.read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the token file directory."""
    parser = argparse.ArgumentParser(
        description="Prepare a corpus of documents for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results and the token files"
    )
    args, spark = parser.parse_args(), build_session()
    run(spark, args.tables, args.output)
    print(Store(spark, args.output).state["tokens"])


if __name__ == "__main__":
    main()
