"""Token totals by source, language and tokenizer, maintained incrementally from signed deltas.

An insert adds a document and its tokens to its group, a delete subtracts them, and an update does both.
Deltas are aggregated per group before being merged into the stored totals, and a commit upserts only those groups.
"""

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from turnledger.llm.arrays import chunk_batches
from turnledger.llm.corpus import encode_utf8
from turnledger.llm.shipping import broadcast
from turnledger.llm.tables import lookup_join, scratch
from turnledger.llm.tokenization import CHUNK_BYTES, Encoder
from turnledger.operators.frames import create_small_dataframe
from turnledger.sources.batch_tables import KeyedTable

GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = {
    **dict.fromkeys(GROUP_KEYS, "string"),
    "documents": "bigint",
    "tokens": "bigint",
}


def count_tokens_by_expression(
    docs: DataFrame, version: str, n_tokens: Column
) -> DataFrame:
    """Return each row's ``doc_id``, group keys and token count, computed by the ``n_tokens`` expression."""
    return docs.select(
        *_metadata_columns(version), n_tokens.cast("long").alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, version: str | None = None
) -> DataFrame:
    """Count tokens with a tokenizer file, returning the same columns as ``count_tokens_by_expression``.

    ``version`` defaults to the file's stem. Texts are never truncated, and null is treated as empty.
    """
    encoder = broadcast(docs.sparkSession, Encoder(tokenizer_path))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, CHUNK_BYTES):
            _, offsets = encoder.value.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    texts = docs.select(
        *_metadata_columns(version or Path(tokenizer_path).stem), encode_utf8()
    )
    return texts.mapInArrow(
        count_batch_tokens,
        "doc_id long, source string, lang string, tokenizer string, n_tokens long",
    )


def _metadata_columns(version: str) -> list[Column]:
    group_columns = [col(name).cast("string") for name in ("source", "lang")]
    return [col("doc_id").cast("long"), *group_columns, lit(version).alias("tokenizer")]


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        *GROUP_KEYS, "1L AS documents", "bigint(nvl(n_tokens, 0)) AS tokens"
    )


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents. ``counts`` must match the values originally inserted."""
    return build_insert_deltas(counts).selectExpr(
        *GROUP_KEYS, "-documents AS documents", "-tokens AS tokens"
    )


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose token count, source or language has changed."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


class TokenLedger:
    """Token totals stored at ``path``. Supports a single writer and any number of readers.

    A null source or language forms its own group, and a null count is treated as 0. Commits are idempotent per
    batch; rows within a batch are not deduplicated. Deltas are additive, so batches may arrive in any order, and
    a delete that precedes its insert shows as negative until the insert arrives. Extra columns are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch atomically, even if it is empty. Return False if ``batch_id`` was already committed."""
        table = self._table()
        batch_name = self._name(batch_id)
        if table.has_applied(batch_name):
            return False
        with scratch(self._spark) as materialize:
            group_deltas = materialize(self._summed(deltas))
            table.upsert(
                batch_name,
                self._summed(
                    lookup_join(
                        self.totals(), group_deltas, GROUP_KEYS, "semi"
                    ).unionByName(group_deltas)
                ),
            )
        return True

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the latest ``documents`` and ``tokens`` per non-empty group, or those right after batch ``as_of``."""
        table = self._table()
        if table.is_new:
            return create_small_dataframe(self._spark, [], _TOTALS_SCHEMA)
        snapshot = table.read(None if as_of is None else self._name(as_of))
        return snapshot.filter("documents != 0 OR tokens != 0").select(*_TOTALS_SCHEMA)

    def _table(self) -> KeyedTable:
        return KeyedTable(self._spark, self._path, GROUP_KEYS)

    @staticmethod
    def _name(batch_id: str) -> str:
        return f"changes-{quote(batch_id, safe='')}"

    @staticmethod
    def _summed(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy(*GROUP_KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        )
