"""Pipeline that turns raw documents into packed training sequences using the `quayside.llm` operators.

Each stage takes the session, the output of the previous stage, and the input table directory. Every stage except the
last preserves the document schema. Cheap filters run first to reduce the amount of text to deduplicate.

All stages process full texts of any length, treat null text as empty, and return empty output for empty input. Null
ids and duplicate rows get no special handling unless a stage says otherwise. Extra columns pass through
unchanged until packing, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.plans import materialize
from quayside.llm.quality_classifier import filter_by_score
from quayside.llm.quality_rules import filter_by_rules
from quayside.llm.queries import fit_quality_model, pack_and_list, read_table
from quayside.llm.repeats import remove_repeats

# The size of fifty three-letter words, so repeated passages longer than fifty words are detected.
PASSAGE_BYTES = 200


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return filter_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-scoring documents. The model is trained on the raw corpus, which still has the negative examples."""
    return filter_by_score(docs, fit_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping a single row with the lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages and recompute `n_chars`. Documents that lose all their text are dropped."""
    return remove_repeats(docs, PASSAGE_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 1024-token sequences: one row per chunk, with its position and ids. Empty text yields only EOS."""
    return pack_and_list(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
