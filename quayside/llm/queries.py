"""`(spark, folder)` jobs that run each operator on a full table in `folder` and report on its actual output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    neighbours,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    token_files,
    warc,
)
from quayside.llm.near_duplicates import near_duplicate_groups
from quayside.llm.tokens import ByteLevelEncoder, encode_documents, ids_crc32
from quayside.runtime import create_scratch_folder, snapshot


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's start offset, token count and checksum."""
    encoder = ByteLevelEncoder(spark)
    output_dir = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_dir, encoder
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        F.expr(f"length(ids) div {encoder.dtype.itemsize}").alias("n_tokens"),
        ids_crc32("ids", encoder.dtype).alias("ids_crc32"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC and return each one's payload metadata and the page it duplicates, if any."""
    output_dir = create_scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), output_dir)
    records = warc.read_archive(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% similarity threshold on word bigrams."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=2, percent=80
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = pieces.encode_pieces(
        read_table(spark, folder, "documents"), pieces.load_piece_model(spark)
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_pieces", "lossless", "ids"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base measures and whether it passes the quality rules."""
    return quality_rules.evaluate_rules(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 400 bytes, and hash the remaining bytes."""
    return repeats.repeated_spans(
        read_table(spark, folder, "documents"), window=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 16 shards of nearly equal byte size. Texts are read once and never shuffled."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    documents = read_table(spark, folder, "documents")
    sizes_df = snapshot(
        documents.select("doc_id", sharding.line_bytes().alias("size"), checksum)
    )
    return sharding.assign_shards(sizes_df, 16, F.col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_quality_model(
    spark: SparkSession, folder: str
) -> quality_classifier.RuleEnsemble:
    training_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return quality_classifier.fit_rule_ensemble(
        read_table(spark, folder, "documents"), training_labels
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality model trained without the holdout labels."""
    scored_df = quality_classifier.classify(
        read_table(spark, folder, "documents"), fit_quality_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each document chunk's location in its sequence."""
    return pack_and_list(read_table(spark, folder, "documents")).drop("ids")


def pack_and_list(documents: DataFrame) -> DataFrame:
    """Pack `documents` and return one row per boundary record, with the chunk's binary `ids` and their checksum."""
    encoder = ByteLevelEncoder(documents.sparkSession)
    sequences = packing.pack_sequences(
        encode_documents(documents, encoder), encoder.dtype, length=1024
    )
    checksum = ids_crc32("ids", encoder.dtype).alias("ids_crc32")
    return packing.unpack_sequences(sequences, encoder.dtype).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
