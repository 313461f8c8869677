"""Sequence packing: concatenate all documents and split the tokens into fixed-length sequences."""

import numpy as np
from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.llm.plans import let, materialize, prefix_sums


def pack_sequences(
    encoded: DataFrame, dtype: np.dtype, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Pack the binary token `ids` from `tokens.encode_documents` into sequences, ordered by `doc_id`.

    Returns one row per sequence: a 0-based `sequence_id`, binary `ids`, `n_tokens` excluding padding, and `boundaries`,
    with one record per document segment: its `offset` in the sequence, `doc_id`, `start` in the document, `length`
    and the document's `doc_tokens`. Only the last sequence can be short. It is padded to `length`, unless its token
    count is a power of two.

    Long documents span multiple sequences, and documents with null or empty `ids` are skipped. A null `doc_id` sorts
    first. Rows with the same `doc_id` are all packed, shortest first.
    """
    if length < 1:
        raise ValueError("a sequence must hold a token at least")
    itemsize = np.dtype(dtype).itemsize
    documents = encoded.selectExpr(
        "doc_id", f"length(ids) div {itemsize} AS doc_tokens", "ids"
    ).filter("doc_tokens > 0")
    with_positions = prefix_sums(materialize(documents), "doc_id", "doc_tokens", "ids")
    segments = with_sql_columns(
        with_positions.selectExpr(
            "key_range",
            "range_start",
            "range_end",
            f"inline({_document_segments_expr(length, itemsize)})",
        ),
        is_inside=f"sequence_id * {length} >= range_start AND (sequence_id + 1) * {length} <= range_end",
    )
    # Nearly all sequences fall within one key range and are assembled locally. At most two per range need a shuffle.
    agg_exprs = {"pieces": "sort_array(collect_list(struct(boundary, ids)))"}
    within_range = aggregate(
        segments.filter("is_inside"), ["key_range", "sequence_id"], **agg_exprs
    ).drop("key_range")
    cross_range = aggregate(
        segments.filter("NOT is_inside"), ["sequence_id"], **agg_exprs
    )

    pad_hex = np.array(pad_id, dtype).tobytes().hex()
    padding = f"unhex(repeat('{pad_hex}', if(bit_count(n_tokens) = 1, 0, {length} - int(n_tokens))))"
    return with_sql_columns(
        within_range.unionByName(cross_range),
        n_tokens="aggregate(pieces, 0L, (total, piece) -> total + piece.boundary.length)",
    ).selectExpr(
        "sequence_id",
        f"concat(aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)), {padding}) AS ids",
        "n_tokens",
        "pieces.boundary AS boundaries",
    )


def _document_segments_expr(length: int, itemsize: int) -> str:
    """Build SQL that splits a document starting at global `position` into one segment per sequence it overlaps."""
    sequence_ids = (
        f"sequence(position div {length}, (position + doc_tokens - 1) div {length})"
    )
    spans = f"""transform({sequence_ids}, number -> named_struct(
        'number', number,
        'start', greatest(number * {length} - position, 0),
        'end', least((number + 1) * {length} - position, doc_tokens)))"""
    segment = f"""named_struct(
        'sequence_id', span.number,
        'boundary', named_struct(
            'offset', (position + span.start) % {length}, 'doc_id', doc_id, 'start', span.start,
            'length', span.end - span.start, 'doc_tokens', doc_tokens),
        'ids', substring(whole, int(span.start * {itemsize} + 1), int((span.end - span.start) * {itemsize})))"""
    return let("whole", "ids", f"transform({spans}, span -> {segment})")


def unpack_sequences(sequences: DataFrame, dtype: np.dtype) -> DataFrame:
    """Explode packed `sequences` into one row per segment, with `sequence_id`, the boundary fields and binary `ids`."""
    itemsize = np.dtype(dtype).itemsize
    segments = sequences.selectExpr("sequence_id", "inline(boundaries)", "ids")
    return with_sql_columns(
        segments,
        ids=f"substring(ids, int(offset * {itemsize} + 1), int(length * {itemsize}))",
    )
