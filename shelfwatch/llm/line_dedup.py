"""Remove boilerplate lines shared by many documents, using a sharded minimal perfect hash index.

One pass computes the document frequency of each distinct line hash. The hashes are partitioned
into shards, and each shard gets a perfect hash function that indexes three arrays: fingerprint,
document count and owner. Lines unique to one document are not indexed and fail the fingerprint
check on lookup. Documents then probe the index, so line text is never shuffled or joined.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfwatch.llm.arrays import find_run_starts
from shelfwatch.llm.columns import (
    broadcast_or_salted_join,
    doc_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from shelfwatch.llm.perfect_hash import PerfectHash
from shelfwatch.operators.frames import exprs
from shelfwatch.operators.skew import spread
from shelfwatch.sources.files import Materializer, materialize, scratch

# Element dtype of each binary column in a shard.
_SHARD_DTYPES = {
    "level_bits": np.int64,
    "words": np.uint64,
    "ranks": np.uint32,
    "fingerprints": np.uint64,
    "counts": np.uint32,
    "owners": np.int64,
}
_SHARD_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in _SHARD_DTYPES)]
)
_BYTES_PER_LINE = 21


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds and index settings for boilerplate detection.

    A line is boilerplate if its key has at least `min_length` code points and appears in at least
    `min_documents` documents. The key is the line with ASCII whitespace trimmed and A-Z lowercased.

    The other settings only affect performance. `indexed_from` is the minimum document count for a
    line to be indexed; raising it towards `min_documents` shrinks the index. An index of up to
    `max_broadcast_bytes` is broadcast. For a larger one, the line hashes are shuffled to their
    shards, about `shard_lines` per task.
    """

    min_length: int = 40
    min_documents: int = 5
    indexed_from: int = 2
    shard_lines: int = 1 << 16
    max_broadcast_bytes: int = 64 << 20


def drop_common_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove boilerplate from each row's `text` and add `n_lines` (original count) and `n_dropped`.

    The full text is split on line feeds. Only the largest `doc_id` containing a boilerplate line
    retains it, with all its occurrences. Null or empty text counts as one empty line and is
    returned as an empty string. Rows with the same id count as one document, so duplicate rows get
    identical results. Rows with a null id are cleaned but excluded from document counts. Empty
    input gives empty output, and input columns with the same names as the results are overwritten.
    """
    rows = pack_row(spread(docs), doc_key(), text_or_empty().alias("text"))
    with scratch(docs.sparkSession) as materializer:
        common_lines = materializer(
            rows.select("row.doc_id", _explode_line_hashes(rule))
            .groupBy("high", "low")
            .agg(*exprs("count(DISTINCT doc_id) AS documents", "max(doc_id) AS owner"))
            .filter(
                F.col("documents") >= max(min(rule.indexed_from, rule.min_documents), 1)
            )
        )
        line_count = common_lines.count()
        shard_count = line_count // rule.shard_lines + 1
        sharded_lines = common_lines.withColumn(
            "shard", F.pmod("high", F.lit(shard_count))
        )
        shards = sharded_lines.groupBy("shard").applyInArrow(
            _build_shard, _SHARD_SCHEMA
        )
        if line_count * _BYTES_PER_LINE <= rule.max_broadcast_bytes:
            flagged = _probe_broadcast_index(rows, shards, shard_count, rule)
        else:
            flagged = _probe_partitioned_index(
                rows, shards, shard_count, rule, materializer
            )
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    cleaned = flagged.withColumn("lines", F.split("text", "\n")).selectExpr(
        "row",
        f"if(size(dropped) = 0, text, array_join({kept_lines_sql}, chr(10))) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(dropped)) AS n_dropped",
    )
    return unpack_row(cleaned, "text", "n_lines", "n_dropped")


def _hash_lines(texts: pa.Array, min_length: int) -> pa.ListArray:
    """Return, per text, the `number` and 128-bit key hash of each line that meets `min_length`."""
    line_numbers, digests, offsets = [], [], [0]
    for text in texts:
        for line_number, line in enumerate(text.as_py().lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= min_length
                and len(key.decode(errors="replace")) >= min_length
            ):
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
        offsets.append(len(line_numbers))
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    fields = [pa.array(line_numbers, pa.int32()), pa.array(high), pa.array(low)]
    lines = pa.StructArray.from_arrays(fields, ["number", "high", "low"])
    return pa.ListArray.from_arrays(offsets, lines)


def _explode_line_hashes(rule: BoilerplateRule) -> Column:
    def compute_line_hashes(texts: pa.Array) -> pa.Array:
        return _hash_lines(texts, rule.min_length)

    hash_udf = F.arrow_udf(
        compute_line_hashes, "array<struct<number int, high bigint, low bigint>>"
    )
    return F.inline(hash_udf(F.col("text").cast("binary")))


def _extract_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = perfect_hash._asdict() | {
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(
            lines["documents"].to_numpy()[slot_order], np.iinfo(np.uint32).max
        ),
        "owners": lines["owner"].to_numpy()[slot_order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


def _should_drop(
    shard: dict[str, bytes], lines: pa.Table, min_documents: int
) -> np.ndarray:
    """Flag the `lines` (`high`, `low`, `doc_id`) that are boilerplate owned by another document."""
    *hash_fields, fingerprints, counts, owners = (
        np.frombuffer(shard[name], dtype) for name, dtype in _SHARD_DTYPES.items()
    )
    keys = _extract_keys(lines)
    slots = PerfectHash(*hash_fields).slots(keys)
    is_owner = pc.equal(lines["doc_id"], owners[slots]).fill_null(False).to_numpy()
    return (
        (fingerprints[slots] == keys[:, 1])
        & (counts[slots] >= min_documents)
        & ~is_owner
    )


def _probe_broadcast_index(
    rows: DataFrame, shards: DataFrame, shard_count: int, rule: BoilerplateRule
) -> DataFrame:
    """Add a `dropped` column of line numbers by broadcasting the full index."""
    shards_by_id = {shard["shard"]: shard for shard in shards.toArrow().to_pylist()}
    index = rows.sparkSession.sparkContext.broadcast(shards_by_id)

    def find_dropped_lines(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        line_hashes = _hash_lines(texts, rule.min_length)
        doc_indices = line_hashes.value_parent_indices().to_numpy()
        lines = pa.Table.from_struct_array(line_hashes.values).append_column(
            "doc_id", doc_ids.take(doc_indices)
        )
        shard_ids = lines["high"].to_numpy() % shard_count
        order = np.argsort(shard_ids)
        drop_mask = np.zeros(len(lines), bool)
        for indices in np.split(order, find_run_starts(shard_ids[order]))[1:]:
            if shard := index.value.get(shard_ids[indices[0]]):
                drop_mask[indices] = _should_drop(
                    shard, lines.take(indices), rule.min_documents
                )
        offsets = np.searchsorted(doc_indices[drop_mask], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, line_hashes.values.field("number").filter(drop_mask)
        )

    probe_udf = F.arrow_udf(find_dropped_lines, "array<int>")
    return rows.withColumn(
        "dropped", probe_udf("row.doc_id", F.col("text").cast("binary"))
    )


def _probe_partitioned_index(
    rows: DataFrame,
    shards: DataFrame,
    shard_count: int,
    rule: BoilerplateRule,
    materializer: Materializer,
) -> DataFrame:
    """Add a `dropped` column of line numbers by shuffling line hashes to their shards.

    Shards with hot keys get more replicas to mitigate skew.
    """

    def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(lines) and len(shard)):
            return lines[:0].select(["doc_key", "number"])
        drop_mask = _should_drop(shard.to_pylist()[0], lines, rule.min_documents)
        return lines.filter(drop_mask).select(["doc_key", "number"])

    lines = rows.select("doc_key", "row.doc_id", _explode_line_hashes(rule)).distinct()
    lines = materializer(lines.withColumn("shard", F.pmod("high", F.lit(shard_count))))
    replica_count = F.ceil(F.count("*") / rule.shard_lines).alias("copies")
    replicas_per_shard = materializer(lines.groupBy("shard").agg(replica_count))
    salted_lines = broadcast_or_salted_join(
        lines, replicas_per_shard, ["shard"], spread_by=["doc_key"]
    ).withColumn("copy", F.pmod(F.xxhash64("doc_key", "number"), "copies"))
    replicated_shards = broadcast_or_salted_join(
        shards, replicas_per_shard, ["shard"]
    ).selectExpr("shard", "explode(sequence(0, copies - 1)) AS copy", *_SHARD_DTYPES)
    dropped_lines = materialize(
        salted_lines.groupBy("shard", "copy")
        .cogroup(replicated_shards.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, lines.select("doc_key", "number").schema)
        .groupBy("doc_key")
        .agg(F.collect_list("number").alias("dropped"))
    )
    flagged = broadcast_or_salted_join(rows, dropped_lines, ["doc_key"], "left")
    return flagged.withColumn("dropped", F.coalesce("dropped", F.array()))
