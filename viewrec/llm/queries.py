"""Queries that run each operator with default settings, given a Spark session and a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.llm.decontamination import flag_contaminated
from viewrec.llm.embedding_dedup import near_duplicate_vectors
from viewrec.llm.language import fit_dictionaries, identify_languages
from viewrec.llm.line_dedup import remove_repeated_units
from viewrec.llm.mixing import cyclic_weights, plan_mix, word_count
from viewrec.llm.sharding import write_shards
from viewrec.llm.simhash import near_duplicate_groups
from viewrec.llm.token_counts import count_tokens
from viewrec.llm.token_files import read_token_files, write_token_files
from viewrec.llm.tokenizing import TokenizerFile
from viewrec.llm.toxicity import score_toxicity
from viewrec.llm.toxicity_training import fit_toxicity
from viewrec.sources.scratch import materialize, new_scratch_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PASSAGE_WORDS = 25
SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table at `<sf_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def with_languages(documents: DataFrame) -> DataFrame:
    """Add language predictions using dictionaries fitted on the training split."""
    return identify_languages(
        documents, fit_dictionaries(documents.filter(~is_held_out()))
    )


def token_file_summary(documents: DataFrame, folder: str) -> DataFrame:
    """Write token files, then read them back and return each document's offset, length and checksum."""
    write_token_files(
        documents, folder, TokenizerFile.load(TRAINING_TOKENIZER), end_id=0
    )
    written = read_token_files(documents.sparkSession, folder)
    return written.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted on the training split's labels."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_hits",
        "n_quoted",
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the corpus's range-coded token files."""
    return token_file_summary(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched item, word span and similarity."""
    flagged = flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "similarity", "item_id", "start_word", "end_word"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language, its margin, and whether it was rejected as low confidence."""
    predictions = with_languages(read_table(spark, sf_dir, "documents"))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document from a cold cache, flagging documents that exceed the context length."""
    tokenizer = TokenizerFile.load(COUNTING_TOKENIZER)
    cache_path = new_scratch_path(spark, "token-counts")
    counts = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer, cache_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links, group and keep flag at a cosine similarity threshold of 0.9."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and sentences, reporting each document's removed spans and whether they form a passage."""
    cleaned = remove_repeated_units(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn(
        "repeats_passage", F.col("longest_removed_words") >= PASSAGE_WORDS
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write shuffled shards, then read them back and return each document's shard, slot, size and checksum."""
    written = write_shards(
        read_table(spark, sf_dir, "documents"),
        new_scratch_path(spark, "shards"),
        SHARDS,
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    documents = read_table(spark, sf_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(
        sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), size=F.col("size")
    )
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
