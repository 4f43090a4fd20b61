"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last
preserve the input schema. Each result is materialized to shared storage and read back, so losing an
executor only affects the running stage. A result is deleted once the next one has been written.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillbook.llm import jobs
from tillbook.llm.frames import AliasedFrame
from tillbook.llm.quality_classifier import score_quality
from tillbook.llm.quality_rules import apply_quality_rules
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.substrings import remove_duplicate_substrings
from tillbook.sources.scratch import scratch_scope, temporary_table


def keep_predicted_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. With no labels, keep all rows.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    aliased = AliasedFrame(docs, text="text")
    return aliased.restore(
        score_quality(
            aliased.rows, jobs.train_quality_classifier(spark, sf_dir)
        ).filter("predicted = 1")
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and sources dominated by them. A null source is never blocked."""
    aliased = AliasedFrame(docs, text="text", source="source")
    return aliased.restore(
        apply_quality_rules(aliased.rows, host="source").filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and update ``n_chars`` on modified rows.

    No rows are dropped, even if their text becomes empty. Rows with a null text or ID are unchanged.
    """
    aliased = AliasedFrame(docs, doc_id="doc_id", text="text", n_chars="n_chars")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return aliased.restore(
        remove_duplicate_substrings(aliased.rows, min_words=50).withColumn(
            "n_chars", n_chars
        )
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each piece's placement. Null text is treated as empty."""
    return jobs.pack_and_list_pieces(docs, output=output)


STAGES = [
    ("quality_classifier", keep_predicted_good),
    ("quality_rules", keep_within_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the sequences to ``output`` and return the packed pieces."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = jobs.read_documents(spark, sf_dir)
    with ExitStack() as current_stack:
        for _, stage in cleaning_stages:
            previous_stack = current_stack.pop_all()
            with previous_stack, scratch_scope():
                docs = current_stack.enter_context(
                    temporary_table(stage(spark, docs, sf_dir))
                )
        return packing_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("tillbook-corpus").getOrCreate()
    print(
        f"packed {run(spark, args.data_dir, args.output).count()} pieces into {args.output}"
    )


if __name__ == "__main__":
    main()
