"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map and index.

Each file holds one range of document ids. Its documents are packed contiguously, and only its last sequence is
padded. Each row is one sequence:

    input_ids        fixed-size list of token ids
    attention_mask   fixed-size list of bits, unset for padding
    document_starts  fixed-size list of bits, set at the first token of a document
    doc_ids          the documents that start in this sequence

The `manifest` Parquet table in the same folder lists the files and the byte offset of each batch. Retries are safe:
every task attempt writes to a unique file name, and a file is committed only once it is listed in the manifest.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.batches import split_batches, unflatten
from quayside.llm.plans import range_partition_id, task_count
from quayside.llm.tokens import ByteLevelEncoder, sanitize_texts
from quayside.sources import files

_MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "batch_sequences": pa.int32(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: ByteLevelEncoder,
    sequence_length: int = 1024,
    batch_sequences: int = 1024,
    file_count: int | None = None,
) -> None:
    """Tokenize each `text` without truncation and write the token ids to a new folder, ordered by `doc_id`.

    A null or empty text is stored as just the end-of-document id, and a long text spans as many sequences as needed.
    Null `doc_id`s sort first; rows with duplicate ids are all stored, shorter texts first. Writes at most `file_count`
    files, which defaults to the `plans.task_count` estimate for the size of `documents`.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    texts = sanitize_texts(documents)
    n_partitions = file_count or task_count(documents)
    partitioned = texts.repartitionById(
        n_partitions,
        range_partition_id(texts, "doc_id", "octet_length(text)", n_partitions),
    )
    sorted_texts = partitioned.sortWithinPartitions(
        "doc_id", F.octet_length("text"), "text"
    )
    write_partition = partial(
        _write_file,
        files.qualify_path(spark, folder),
        encoder,
        sequence_length,
        batch_sequences,
    )
    manifest = sorted_texts.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).withColumn("file_number", F.spark_partition_id())

    file_window = Window.orderBy("file_number")
    manifest.withColumns(
        {
            "first_token": F.sum("n_tokens").over(file_window) - F.col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(file_window)
            - F.col("n_sequences"),
        }
    ).write.parquet(f"{folder}/manifest")


def _write_file(
    folder: str,
    encoder: ByteLevelEncoder,
    length: int,
    batch_sequences: int,
    texts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = _iter_sequence_batches(texts, encoder, length, length * batch_sequences)
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"tokens-{uuid.uuid4().hex}.arrows"
    entry = {
        "file_name": file_name,
        "n_tokens": 0,
        "n_sequences": 0,
        "batch_offsets": [],
    }
    filesystem, path = files.resolve_arrow_path(f"{folder}/{file_name}")
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["batch_offsets"].append(
                sink.tell() - pa.ipc.get_record_batch_size(batch)
            )
            entry["n_tokens"] += batch["attention_mask"].values.true_count
            entry["n_sequences"] += len(batch)
    yield pa.RecordBatch.from_pylist(
        [entry | {"batch_sequences": batch_sequences}], _MANIFEST_SCHEMA
    )


def _iter_sequence_batches(
    texts: Iterable[pa.RecordBatch],
    encoder: ByteLevelEncoder,
    length: int,
    tokens_per_batch: int,
) -> Iterator[pa.RecordBatch]:
    ids = np.empty(0, encoder.dtype)
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in split_batches(texts, "text"):
        new_ids, offsets = encoder.encode(batch["text"])
        starts = np.concatenate([starts, offsets[:-1] + len(ids)])
        ids = np.concatenate([ids, new_ids])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= tokens_per_batch:
            n_starts = np.searchsorted(starts, tokens_per_batch)
            yield _build_sequence_batch(
                ids[:tokens_per_batch], starts[:n_starts], doc_ids[:n_starts], length
            )
            ids = ids[tokens_per_batch:]
            starts = starts[n_starts:] - tokens_per_batch
            doc_ids = doc_ids[n_starts:]
    if len(ids):
        yield _build_sequence_batch(ids, starts, doc_ids, length)


def _build_sequence_batch(
    ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    is_start = np.zeros(len(ids), bool)
    is_start[starts] = True
    values = {
        "input_ids": ids,
        "attention_mask": np.ones(len(ids), bool),
        "document_starts": is_start,
    }
    padding = -len(ids) % length
    columns = {
        name: pa.FixedSizeListArray.from_arrays(
            np.pad(values[name], (0, padding)), length
        )
        for name in values
    }
    doc_id_offsets = np.searchsorted(
        starts, np.arange(0, len(ids) + padding + 1, length)
    )
    return pa.record_batch(
        columns | {"doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids)}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (global token offset) and binary `ids`."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    n_partitions = (manifest.agg(F.max("file_number")).first()[0] or 0) + 1
    read_partition = partial(_read_files, files.qualify_path(spark, folder))
    file_entries = manifest.repartitionById(n_partitions, "file_number").select(
        "file_name", "first_token"
    )
    return file_entries.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _read_files(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        filesystem, path = files.resolve_arrow_path(f"{folder}/{entry['file_name']}")
        with filesystem.open_input_stream(path) as source:
            yield from _reassemble_documents(
                pa.ipc.open_stream(source), entry["first_token"]
            )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from packed sequences, buffering the trailing document until the next one starts."""
    pending, starts, doc_ids = [], np.empty(0, np.int64), pa.array([], pa.int64())

    def build_document_batch(ids: np.ndarray, boundaries: np.ndarray) -> pa.RecordBatch:
        doc_tokens = unflatten(ids, boundaries - boundaries[0])
        return pa.record_batch(
            {
                "doc_id": doc_ids[: len(doc_tokens)],
                "start": boundaries[:-1],
                "ids": doc_tokens,
            }
        )

    for batch in batches:
        pending.append(
            batch["input_ids"].values.to_numpy()[
                : batch["attention_mask"].values.true_count
            ]
        )
        batch_starts = np.flatnonzero(
            batch["document_starts"].values.to_numpy(zero_copy_only=False)
        )
        starts = np.concatenate([starts, batch_starts + token_offset])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        token_offset += len(pending[-1])
        if len(starts) > 1:
            ids = np.concatenate(pending)
            yield build_document_batch(ids, starts)
            pending, starts, doc_ids = (
                [ids[starts[-1] - starts[0] :]],
                starts[-1:],
                doc_ids[-1:],
            )
    yield build_document_batch(np.concatenate(pending), np.append(starts, token_offset))


class TokenDataset:
    """Training dataset over a local folder of token files. `dataset[n]` returns sequence n as memory-mapped views."""

    def __init__(self, folder: str):
        self._folder = folder
        self._manifest = (
            pq.read_table(f"{folder}/manifest").sort_by("file_number").to_pylist()
        )

    def __len__(self) -> int:
        return sum(
            entry["first_sequence"] + entry["n_sequences"]
            for entry in self._manifest[-1:]
        )

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        if not 0 <= number < len(self):
            raise IndexError(number)
        entry = self._manifest[
            bisect_right(
                self._manifest, number, key=lambda entry: entry["first_sequence"]
            )
            - 1
        ]
        batch_index, row = divmod(
            number - entry["first_sequence"], entry["batch_sequences"]
        )
        with pa.memory_map(f"{self._folder}/{entry['file_name']}") as source:
            schema = pa.ipc.read_schema(source)
            source.seek(entry["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return {name: batch[name][row].values for name in schema.names}
