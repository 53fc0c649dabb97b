"""Exact duplicate detection that exchanges Golomb-coded fingerprints to avoid shuffling unique texts.

1. Each partition sorts short fingerprints of its texts and sends each range, Golomb-coded, to that range's owner.
2. The owner responds to each message with a bitmap marking the fingerprints it received more than once.
3. The partitions rescan their texts. A text whose fingerprint was confirmed unique has no duplicates. The rest are
   duplicate candidates, and only those are shuffled and compared byte for byte.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems", 2013.
Fingerprint uniqueness holds across the whole table, and any row not confirmed unique is a candidate. The result is
therefore correct even if a task is retried or the second scan assigns rows to different partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import is_run_start, find_sorted, group_indices_by_value
from tillroll.llm.corpus import doc_id
from tillroll.llm.storage import ArrayStore, workspace
from tillroll.llm.succinct import golomb_decode, golomb_encode
from tillroll.llm.tasks import Batches, Columns, map_batches, map_groups
from tillroll.runtime import checkpoint


def find_exact_duplicates(
    documents: DataFrame, false_suspects: float = 0.001, owner_rows: int = 2_000_000
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``documents``.

    Texts of any length are compared byte for byte, with null treated as the empty string. ``keep_id`` is the largest
    id in a duplicate group, and ``kept`` flags the rows with that id, so a repeated row is counted and kept twice.
    Null ids sort lowest. Empty input returns no rows.

    ``false_suspects`` is the approximate false positive rate: the fraction of unique texts shuffled unnecessarily.
    ``owner_rows`` is the approximate maximum number of fingerprints per owner. Neither affects the result.
    """
    spark = documents.sparkSession
    num_rows = documents.count()
    num_owners = max(num_rows // owner_rows + 1, spark.sparkContext.defaultParallelism)
    range_size = min(int(num_rows / false_suspects), 2**62) // num_owners + 1
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = documents.select(
        doc_id(),
        F.sha2(content, 256).alias("text_sha256"),
        content.alias("content"),
        F.pmod(F.xxhash64(content), F.lit(num_owners * range_size)).alias(
            "fingerprint"
        ),
    )
    with workspace(spark, "copies") as scratch:
        exchange = _FingerprintExchange(scratch.arrays(), range_size)
        exchange.run(texts.select("fingerprint"))
        flagged = scratch.store(
            map_batches(
                texts, exchange.sift, "doc_id long, text_sha256 string, content binary"
            )
        )
        unique = flagged.filter(F.isnull("content")).withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
        )
        candidates = flagged.filter(F.isnotnull("content"))
        dedup_keys = ["text_sha256", "content"]
        groups = candidates.groupBy(dedup_keys).agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Materialising both sides lets adaptive query execution split a skewed duplicate group across tasks.
        verified = candidates.join(scratch.store(groups).hint("merge"), dedup_keys)
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return checkpoint(
            verified.unionByName(unique).select(
                "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
            )
        )


@dataclass(frozen=True)
class _FingerprintExchange:
    """A range-partitioned exchange in which owner n handles the ``span`` fingerprints starting at ``n * span``.

    Each sender persists its state between stages in ``files``.
    """

    files: ArrayStore
    span: int

    def run(self, fingerprints: DataFrame) -> None:
        header_schema = "sender int, stamp binary, start long, count long"
        messages = map_batches(
            fingerprints, self._send, f"{header_schema}, owner long, code binary"
        )
        responses = map_groups(
            messages, "owner", self._answer, f"{header_schema}, bitmap binary"
        )
        map_groups(responses, "sender", self._receive, "size long").write.format(
            "noop"
        ).mode("append").save()

    def _send(self, batches: Batches) -> Iterator[Columns]:
        fingerprints = np.sort(
            pa.chunked_array(
                [batch["fingerprint"] for batch in batches], pa.int64()
            ).to_numpy()
        )
        if not len(fingerprints):
            return
        # Two occurrences are enough to detect a duplicate, so large duplicate groups add no load on the owner.
        sent = np.concatenate(
            [fingerprints[:2], fingerprints[2:][fingerprints[2:] != fingerprints[:-2]]]
        )
        sender = TaskContext.get().partitionId()
        checksum = xxhash.xxh3_128_digest(sent)
        self.files.save(f"sent-{sender}", {"fingerprints": sent})
        messages = [
            (
                sender,
                checksum,
                indices[0],
                len(indices),
                owner,
                golomb_encode(sent[indices] % self.span),
            )
            for owner, indices in group_indices_by_value(sent // self.span)
        ]
        yield list(zip(*messages))

    def _answer(self, messages: pa.Table) -> Columns:
        received = list(
            map(
                golomb_decode,
                messages["code"].to_pylist(),
                messages["count"].to_pylist(),
            )
        )
        sorted_fingerprints = np.sort(np.concatenate(received))
        duplicates = sorted_fingerprints[~is_run_start(sorted_fingerprints)]
        bitmaps = [
            np.packbits(find_sorted(duplicates, fingerprints) >= 0).tobytes()
            for fingerprints in received
        ]
        return [
            *messages.select(["sender", "stamp", "start", "count"]).columns,
            bitmaps,
        ]

    def _receive(self, responses: pa.Table) -> Columns:
        sender = responses["sender"][0].as_py()
        sent = self.files.load(f"sent-{sender}")["fingerprints"]
        is_unique = np.zeros(len(sent), bool)
        for response in responses.filter(
            pc.equal(responses["stamp"], xxhash.xxh3_128_digest(sent))
        ).to_pylist():
            is_duplicate = np.unpackbits(
                np.frombuffer(response["bitmap"], np.uint8), count=response["count"]
            )
            is_unique[response["start"] : response["start"] + response["count"]] = (
                is_duplicate == 0
            )
        return [
            [self.files.save(f"cleared-{sender}", {"fingerprints": sent[is_unique]})]
        ]

    def sift(self, batches: Batches) -> Iterator[Columns]:
        """Yield every row, setting ``content`` to null unless the row is a duplicate candidate."""
        name = f"cleared-{TaskContext.get().partitionId()}"
        known_unique = (
            self.files.load(name)["fingerprints"]
            if self.files.holds(name)
            else np.zeros(0, np.int64)
        )
        for batch in batches:
            is_candidate = (
                find_sorted(known_unique, batch["fingerprint"].to_numpy()) < 0
            )
            yield batch["doc_id"], batch["text_sha256"], pc.if_else(
                is_candidate, batch["content"], None
            )
