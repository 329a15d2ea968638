"""Five-stage pipeline that turns a raw corpus into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Each stage's output is materialized to shared storage and read back by the next stage, so
losing an executor requires recomputing at most part of one stage.

Every stage passes extra columns through unchanged regardless of their names, processes long texts without
truncation, and returns empty output for empty input. The four cleaning stages retain null and empty texts and are
unaffected by nulls in ``lang``, ``source`` or ``n_chars``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tickbars.llm.corpus import read_table
from tickbars.llm.decontamination import drop_contaminated
from tickbars.llm.jaccard import drop_near_duplicates
from tickbars.llm.mixing import apply_mix, plan_mix, weight_round_robin
from tickbars.llm.queries import MIX_REPEATS, MIX_VOLUME, MIX_WEIGHTS
from tickbars.llm.substrings import remove_repeated_substrings
from tickbars.llm.toxicity import tag_toxicity, fit_tagger_on_document_labels
from tickbars.scratch import materialize
from tickbars.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score >= 0.5, using a tagger trained on the labelled documents in ``sf_dir``."""
    tagger = fit_tagger_on_document_labels(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    tagged_df = tag_toxicity(docs.select(struct("*").alias("row"), "text"), tagger)
    return tagged_df.filter(col("toxicity") < 0.5).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    IDs are unique after this stage: rows are deduplicated by ``doc_id``, and rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower ``doc_id``.

    Recomputes ``n_chars`` for modified documents and drops any document that loses all of its words.
    """
    deduped_df = remove_repeated_substrings(
        docs.select(struct("*").alias("row"), "doc_id", "text"), min_words=50
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = deduped_df.filter("n_removed = 0 or n_removed < n_words")
    return retained_df.select(
        when(col("n_removed") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Adds or overwrites the ``copy`` number column."""
    return apply_mix(
        docs, plan_mix(docs, weight_round_robin(MIX_WEIGHTS), MIX_VOLUME, MIX_REPEATS)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Clean, de-duplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "folder",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
