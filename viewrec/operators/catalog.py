"""Programme catalogue transformations: row filtering, popularity, editorial corrections and genres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrec.functions.text import parse_genres
from viewrec.operators.logs import filter_valid_rows


def filter_valid_catalog(catalog: DataFrame) -> DataFrame:
    """Drop catalogue rows that are excluded or have a null id. Duplicate ids are kept."""
    return filter_valid_rows(catalog).filter(F.col("program_id").isNotNull())


def with_audience_size(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `click_cnt`: the number of subscribers who watched or clicked each programme, or null if none did."""
    audience = pairs.groupBy("program_id").agg(F.count("*").alias("click_cnt"))
    return catalog.join(audience, "program_id", "left")


def with_click_totals(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Add `click_cnt`: each programme's number of timestamped clicks, or null if it has no events at all."""
    is_dated_click = ~F.col("is_watch") & F.col("log_dt").isNotNull()
    totals = events.groupBy("program_id").agg(
        F.count_if(is_dated_click).alias("click_cnt")
    )
    return catalog.join(totals, "program_id", "left")


def patch_genres(catalog: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply each programme's latest non-null genre correction and add a `patched` flag."""
    latest_patches = (
        patches.filter(F.col("program_genre").isNotNull())
        .groupBy("program_id")
        .agg(F.max_by("program_genre", "patch_id").alias("correction"))
    )
    column_updates = {
        "program_genre": F.coalesce("correction", "program_genre"),
        "patched": F.col("correction").isNotNull(),
    }
    return (
        catalog.join(latest_patches, "program_id", "left")
        .withColumns(column_updates)
        .drop("correction")
    )


def get_program_titles(catalog: DataFrame) -> DataFrame:
    """Return one title per programme, choosing the first in byte order."""
    return catalog.groupBy("program_id").agg(
        F.min("program_name").alias("program_name")
    )


def explode_program_genres(catalog: DataFrame) -> DataFrame:
    """Explode the catalogue to one row per distinct programme and `genre`, with the programme's `genre_count`."""
    program_genres = catalog.select(
        "program_id", F.explode(parse_genres("program_genre")).alias("genre")
    ).distinct()
    return program_genres.withColumn(
        "genre_count", F.count("*").over(Window.partitionBy("program_id"))
    )


def build_genre_profiles(watched: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute `weight` and `share` per subscriber and genre, splitting each rating evenly over its programme's genres."""
    weights = (
        watched.join(genres, "program_id")
        .groupBy("subsr_id", "genre")
        .agg(
            F.count("*").alias("programs"),
            F.sum(F.col("rating") / F.col("genre_count")).alias("weight"),
        )
    )
    return weights.withColumn(
        "share",
        F.try_divide("weight", F.sum("weight").over(Window.partitionBy("subsr_id"))),
    )
