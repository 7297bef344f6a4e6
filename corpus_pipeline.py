"""Pipeline that cleans raw documents and tokenizes them for training.

The stages are toxicity filtering, line deduplication, near-duplicate removal, benchmark decontamination and
tokenization. Each stage takes a Spark session, the previous stage's output and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from lotline.llm.decontamination import find_leaks
from lotline.llm.documents import DOCUMENT_KEYS, join_findings, unique_column_name
from lotline.llm.line_dedup import remove_repeated_lines
from lotline.llm.near_dedup import find_near_duplicate_components
from lotline.llm.piece_encoding import encode_and_verify
from lotline.llm.storage import read_table, store
from lotline.llm.toxicity import THRESHOLD, ToxicityModel, toxicity_score_column


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(toxicity_score_column(spark, model) < THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents that become blank as a result.

    ``n_chars`` is recomputed when the text changes. Documents that were already null or blank are left unchanged.
    """
    removed_count_col = unique_column_name(docs, "n_lines_removed")
    deduplicated = remove_repeated_lines(docs, count_column=removed_count_col)
    is_changed = col(removed_count_col) > 0
    n_chars = when(is_changed, char_length("text")).otherwise(col("n_chars"))
    return (
        deduplicated.withColumn("n_chars", n_chars)
        .filter(~is_changed | col("text").rlike(r"\S"))
        .drop(removed_count_col)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id in each cluster. Documents with no words or no id are kept."""
    return _exclude_documents(
        docs, find_near_duplicate_components(docs).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item of the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return _exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether it round-trips. Null text yields null ids."""
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    docs, match_col = join_findings(docs, excluded_docs.select(*DOCUMENT_KEYS))
    return docs.filter(col(match_col).isNull()).drop(match_col)
