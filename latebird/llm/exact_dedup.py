"""Exact deduplication using a shuffle of Golomb-coded fingerprints.

Most documents are unique and can be ruled out with a few bits each. Each partition sorts short fingerprints of its
texts, range-partitions them and sends them, Golomb-coded, to reducers. For each message, the reducer returns a bitmap
of the fingerprints it received more than once. Only the flagged documents are then grouped by their full text.

See Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013).
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latebird.llm import golomb
from latebird.llm.batches import lengths_to_offsets, coalesce_batches
from latebird.llm.corpus import filter_kept_rows, row_key, null_as_empty
from latebird.operators.joins import lookup
from latebird.sources.storage import materialize, materialize_steps

PRECISION_BITS = 10
ROWS_PER_REDUCER = 2_000_000

_ROWS_PER_MAPPER = 2_000_000

# Only the first three columns are shuffled to the reducer (``owner``). ``slots`` is each document's index in the message.
_MESSAGE_SCHEMA = (
    "owner long, count long, code binary, doc_ids array<long>, slots array<long>"
)


def _fold_case(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts)


def _hash_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in _fold_case(texts)],
        pa.string(),
    )


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Encode each coalesced batch as one message per reducer, with at most two copies of any fingerprint."""
    for batch in coalesce_batches(batches, _ROWS_PER_MAPPER):
        doc_ids, fingerprints = (
            column.to_numpy() for column in batch.sort_by("fingerprint").columns
        )
        reducer_ids, fingerprints = np.divmod(fingerprints, span)
        messages = []
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(reducer_ids, prepend=-1)), len(reducer_ids)]
        ):
            unique_fingerprints, counts = np.unique(
                fingerprints[start:stop], return_counts=True
            )
            payload = np.repeat(unique_fingerprints, np.minimum(counts, 2))
            message = {
                "owner": reducer_ids[start],
                "count": len(payload),
                "code": golomb.encode(payload),
            }
            slots = np.searchsorted(payload, fingerprints[start:stop])
            messages.append(message | {"doc_ids": doc_ids[start:stop], "slots": slots})
        yield pa.RecordBatch.from_pylist(messages)


def _build_duplicate_bitmaps(inbox: pa.Table) -> pa.Table:
    """Return a bitmap per message, flagging the fingerprints this reducer received more than once."""
    counts = inbox["count"].to_pylist()
    fingerprints = np.concatenate(
        list(map(golomb.decode, inbox["code"].to_pylist(), counts))
    )
    _, inverse, occurrences = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        occurrences[inverse] > 1, lengths_to_offsets(counts)[1:-1]
    )
    bitmaps = [
        np.packbits(mask, bitorder="little").view(np.int8) for mask in duplicate_masks
    ]
    return pa.table(
        {"message": inbox["message"], "bitmap": pa.array(bitmaps, pa.list_(pa.int8()))}
    )


def find_candidate_ids(
    hashed: DataFrame,
    precision_bits: int = PRECISION_BITS,
    rows_per_reducer: int = ROWS_PER_REDUCER,
) -> DataFrame:
    """Return each ``doc_id`` whose non-negative ``hash`` may be duplicated in ``hashed``. Neither column may be null.

    There are no false negatives. The false positive rate is about one in ``2 ** precision_bits`` unique rows.
    """
    n_rows = max(hashed.count(), 1)
    n_reducers = max(
        math.ceil(n_rows / rows_per_reducer),
        hashed.sparkSession.sparkContext.defaultParallelism,
    )
    span = math.ceil(n_rows / n_reducers) << precision_bits
    fingerprints = hashed.select(
        "doc_id", (F.col("hash") % (span * n_reducers)).alias("fingerprint")
    )
    encoded = fingerprints.mapInArrow(
        partial(_encode_fingerprint_messages, span=span), _MESSAGE_SCHEMA
    )
    messages = materialize(
        encoded.withColumn("message", F.monotonically_increasing_id())
    )
    by_reducer = messages.select("message", "owner", "count", "code").groupBy("owner")
    bitmaps = by_reducer.applyInArrow(
        _build_duplicate_bitmaps, "message long, bitmap array<tinyint>"
    )
    flagged_ids_sql = (
        "filter(doc_ids, (id, i) -> bit_get(bitmap[slots[i] DIV 8], slots[i] % 8) = 1)"
    )
    return (
        messages.join(bitmaps, "message")
        .selectExpr(f"explode({flagged_ids_sql}) AS doc_id")
        .distinct()
    )


def _verify_duplicate_groups(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group candidates by text to confirm duplicates. Map-side aggregation merges local copies before the shuffle."""
    rows = docs.select(
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"), row_key(), null_as_empty()
    )
    groups = (
        lookup(rows, candidates, ["doc_id"], "left_semi")
        .select("row_key", F.arrow_udf(_fold_case, "string")("text").alias("text"))
        .groupBy("text")
        .agg(F.max("row_key").alias("keeper"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keeper", "group_size")
    )
    # The digest is the join key between rows and their group, so fail on a hash collision.
    is_unique = F.count("*").over(Window.partitionBy("text_sha256")) == 1
    size = F.when(is_unique, F.col("group_size")).otherwise(
        F.raise_error("Different texts have the same SHA-256")
    )
    return groups.withColumn("group_size", size).filter("group_size > 1")


def _flag_duplicates(
    docs: DataFrame, precision_bits: int, rows_per_reducer: int
) -> DataFrame:
    digests = materialize(
        docs.select(
            row_key(),
            F.arrow_udf(_hash_texts, "string")(null_as_empty()).alias("text_sha256"),
        )
    )
    hashed = digests.selectExpr(
        "coalesce(row_key.doc_id, 0) AS doc_id",
        "bigint(conv(left(text_sha256, 15), 16, 10)) AS hash",
    )
    candidates = materialize_steps(
        docs.sparkSession,
        lambda: find_candidate_ids(hashed, precision_bits, rows_per_reducer),
    )
    canonical_key = F.coalesce("keeper", "row_key")
    return lookup(
        digests,
        materialize(_verify_duplicate_groups(docs, candidates)),
        ["text_sha256"],
        screen=True,
    ).select(
        "row_key",
        "row_key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("row_key") == canonical_key).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(
    docs: DataFrame,
    precision_bits: int = PRECISION_BITS,
    rows_per_reducer: int = ROWS_PER_REDUCER,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each ``(doc_id, text)`` row.

    Texts are compared in full after ASCII lowercasing; null is treated as empty. The largest ``doc_id`` in each
    group is kept, with null ids ordered first. Identical rows each count towards ``group_size`` and get the same
    result. ``precision_bits`` and ``rows_per_reducer`` affect shuffle volume but never the result.
    """
    return _flag_duplicates(docs, precision_bits, rows_per_reducer).drop("row_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, preserving all columns."""
    return filter_kept_rows(
        docs,
        _flag_duplicates(docs, PRECISION_BITS, ROWS_PER_REDUCER).filter(
            "group_size > 1"
        ),
    )
