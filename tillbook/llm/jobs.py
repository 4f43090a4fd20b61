"""Jobs that run each corpus operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    create_map,
    explode,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tillbook.llm import segmentation
from tillbook.llm.boosting import Forest
from tillbook.llm.frames import repartition_if_single_file
from tillbook.llm.language_id import fit_language_model, identify_languages
from tillbook.llm.packing import list_pieces, pack_documents
from tillbook.llm.pivot_search import quantise_vector, top_inner_products
from tillbook.llm.quality_classifier import fit_quality_model, score_quality
from tillbook.llm.quality_rules import STATISTIC_COLUMNS, apply_quality_rules
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.substrings import remove_duplicate_substrings
from tillbook.llm.url_filter import classify_urls
from tillbook.llm.words import split_words
from tillbook.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "bigint"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning single-file input for parallelism."""
    return repartition_if_single_file(DOCUMENTS.read(spark, data_dir), "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one decodes to the original text."""
    vocabulary = segmentation.load_vocabulary(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = segmentation.encode(read_documents(spark, data_dir), vocabulary, n_best=4)
    return encoded.select(
        "doc_id",
        size("ids").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the document-level and source-level quality rules."""
    verdicts = apply_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text", "source"),
        keep_text=False,
    )
    return verdicts.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "source",
        "host_failure_rate",
        "host_blocked",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and ``URL_RULES`` verdict. URLs that match no rule are allowed."""
    rule_map = create_map(*(lit(item) for rule in URL_RULES.items() for item in rule))
    rules = spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("rule", "verdict")
    )
    return classify_urls(PAGES.read(spark, data_dir), rules).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement."""
    return pack_and_list_pieces(DOCUMENTS.read(spark, data_dir), tokenizer_dir)


def pack_and_list_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Write the packed sequences to ``output`` (scratch space by default) and return one row per piece."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    sequences = pack_documents(
        documents, tokenizer_path, sequence_length=2048, end_id=0, output=output
    )
    return list_pieces(sequences).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for each embedding whose id is divisible by 50."""
    vectors = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", quantise_vector(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier, holding out the labels of one third of the documents."""
    labels = (
        LABELS.read(spark, data_dir)
        .filter(_assign_fold(3) != 1)
        .withColumnRenamed("quality", "label")
    )
    return fit_quality_model(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    scored = score_quality(
        read_documents(spark, data_dir).select("doc_id", "text"),
        train_quality_classifier(spark, data_dir),
    )
    return scored.select(
        "doc_id", (_assign_fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word spans duplicated from earlier documents, and hash the remaining words."""
    deduped = remove_duplicate_substrings(
        read_documents(spark, data_dir), min_words=50
    ).withColumn("kept", split_words("text"))
    n_words = size("kept") + col("n_removed")
    digest = sha2(array_join("kept", " "), 256)
    return deduped.select(
        "doc_id", n_words.alias("n_words"), "n_removed", digest.alias("kept_sha256")
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
