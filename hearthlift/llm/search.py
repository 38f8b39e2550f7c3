"""Exact top-k BM25 search over an inverted index sharded by document.

Each task indexes the documents it reads, so texts and postings are never shuffled and frequent terms are spread
across all shards. Only term counts are aggregated globally. Each shard uses these global statistics to find its
local top-k hits (see ``wand``), and merging those gives the exact result.

Terms are lowercased runs of letters and digits. A query is treated as a set of terms, and a term found in ``df`` of
``n`` documents has IDF ``ln(1 + (n - df + 0.5) / (df + 0.5))``. A hit must share at least one term with the query, so
null or empty documents and queries never match. IDs are integers; rows with a null ID are ignored. Duplicate documents
are counted and returned separately, while queries with the same ID are merged into one query with all their terms.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlift.functions.expressions import double, named
from hearthlift.llm.arrays import (
    to_list_array,
    offsets,
    owners,
    records,
    terms,
    chunk_texts,
)
from hearthlift.llm.frames import clean_text
from hearthlift.llm.posting_blocks import BLOCK_SCHEMA, PLACE, build_blocks, read_blocks
from hearthlift.llm.wand import SCORE_UNIT, Bm25Params, QueryBatch, ShardSearch
from hearthlift.operators.ordering import running_totals
from hearthlift.sources.storage import new_intermediate_path, materialize

TERMS_PER_BATCH = 1_000_000
SHARDS_PER_MERGE = 256

# Each block is one row of up to 1 MB. With default sizes, Arrow batches and Parquet row groups would hold hundreds.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 24
_PARQUET_OPTIONS = {"parquet.block.size": 1 << 22, "parquet.page.size.row.check.min": 1}

# Cost is the negated score, so an ascending sort puts the best hits first and breaks ties by document ID.
_HITS_SCHEMA = "query_id long, hits array<struct<cost long, doc_id long>>"


def build_index(
    docs: DataFrame,
    path: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    block_documents: int = 512,
) -> "SearchIndex":
    """Index all documents and write the posting blocks, to ``path`` if given. Reopen the table with ``SearchIndex``."""
    if not 1 <= block_documents <= np.iinfo(PLACE).max:
        raise ValueError(f"A block holds from 1 to {np.iinfo(PLACE).max} documents")
    index_partition = partial(build_blocks, block_documents=block_documents)
    spark = docs.sparkSession
    path = path or new_intermediate_path(spark, "index")
    with _limit_batch_size(spark):
        _select_id_and_text(docs, doc_id, text).mapInArrow(
            index_partition, BLOCK_SCHEMA
        ).write.options(**_PARQUET_OPTIONS).parquet(path)
    return SearchIndex(spark.read.schema(BLOCK_SCHEMA).parquet(path))


@dataclass(frozen=True)
class SearchIndex:
    """A table of posting blocks. Blocks store no global statistics, so two indexes can be merged with a union."""

    blocks: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25Params = Bm25Params(),
        query_id: str = "query_id",
        text: str = "text",
        terms_per_batch: int = TERMS_PER_BATCH,
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

        Ties go to the lower document ID. Queries are sent to the shards in batches of at most ``terms_per_batch``
        terms plus one extra query, with each result slot counted as a term. The index is scanned once per batch.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = self.blocks.sparkSession
        hits_path = new_intermediate_path(spark, "hits")
        hits = spark.createDataFrame([], _HITS_SCHEMA)
        for batch in self._batches(
            _select_id_and_text(queries, query_id, text), k, terms_per_batch
        ):
            shard_hits = self.blocks.mapInArrow(
                partial(_search_shard, queries=batch, k=k, bm25=bm25), _HITS_SCHEMA
            )
            with _limit_batch_size(spark):
                _merge_top_k(
                    shard_hits, k, self.blocks.rdd.getNumPartitions()
                ).write.parquet(hits_path, mode="append")
            hits = spark.read.schema(_HITS_SCHEMA).parquet(hits_path)
        ranked_hits = hits.selectExpr("query_id", "posexplode(hits) AS (place, hit)")
        score_expr = f"-hit.cost * {double(SCORE_UNIT)}"
        return ranked_hits.select(
            "query_id", *named(rank="place + 1", doc_id="hit.doc_id", score=score_expr)
        )

    def document_frequencies(self) -> DataFrame:
        """Return each ``term`` and its document frequency ``df``."""
        block_frequencies = self.blocks.selectExpr(
            "inline(arrays_zip(terms, frequencies)) AS (term, frequency)"
        )
        return block_frequencies.groupBy("term").agg(F.sum("frequency").alias("df"))

    def _batches(
        self, queries: DataFrame, k: int, terms_per_batch: int
    ) -> Iterator[QueryBatch]:
        num_docs, num_words = self.blocks.selectExpr(
            "sum(documents)", "sum(words)"
        ).first()
        query_terms = materialize(
            queries.mapInArrow(
                _extract_distinct_terms, "id long, term string"
            ).distinct()
        )
        query_sizes = running_totals(
            query_terms.groupBy("id").count(), [], ["id"], terms=f"count + {int(k)}"
        )
        batched_terms = query_terms.join(
            query_sizes.selectExpr(
                "id", f"terms_before div {int(terms_per_batch)} AS batch"
            ),
            "id",
        )
        queries_by_term = batched_terms.groupBy("batch", "term").agg(
            F.collect_list("id").alias("ids")
        )
        term_stats = materialize(
            queries_by_term.join(
                self.document_frequencies(), "term"
            ).sortWithinPartitions("batch")
        )
        for batch_id in range(
            term_stats.selectExpr("coalesce(max(batch) + 1, 0)").first()[0]
        ):
            table = term_stats.filter(term_stats.batch == batch_id).toArrow()
            if len(table):
                yield _build_query_batch(
                    table.sort_by([("df", "descending")]), num_docs, num_words
                )


def _select_id_and_text(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return rows.select(
        F.col(id_col).cast("long").alias("id"), clean_text(text_col).alias("text")
    ).filter("id IS NOT NULL")


@contextmanager
def _limit_batch_size(spark: SparkSession) -> Iterator[None]:
    previous_limit = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_limit)


def _extract_distinct_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            tokens = terms(batch["text"][chunk])
            first_indices = np.unique(
                tokens.rows * len(tokens.vocabulary) + tokens.ids, return_index=True
            )[1]
            distinct_terms = tokens.vocabulary.take(tokens.ids[first_indices]).cast(
                pa.string()
            )
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk].take(tokens.rows[first_indices]),
                    "term": distinct_terms,
                }
            )


def _build_query_batch(
    term_stats: pa.Table, num_docs: int, num_words: int
) -> QueryBatch:
    query_ids_by_term = term_stats["ids"].combine_chunks()
    doc_freq = term_stats["df"].to_numpy()
    flat_query_ids = query_ids_by_term.flatten().to_numpy()
    query_ids, query_lengths = np.unique(flat_query_ids, return_counts=True)
    term_indices = owners(query_ids_by_term.value_lengths().to_numpy())[
        np.argsort(flat_query_ids, kind="stable")
    ]
    idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    return QueryBatch(
        query_ids,
        offsets(query_lengths),
        term_indices,
        term_stats["term"].combine_chunks(),
        idf,
        num_words / num_docs,
    )


def _search_shard(
    rows: Iterator[pa.RecordBatch], queries: QueryBatch, k: int, bm25: Bm25Params
) -> Iterator[pa.RecordBatch]:
    top_k = ShardSearch(queries, k, bm25).run(read_blocks(rows))
    is_hit = top_k.scores > 0
    hits = to_list_array(
        is_hit.sum(axis=1),
        records(cost=-top_k.scores[is_hit], doc_id=top_k.ids[is_hit]),
    )
    yield pa.record_batch({"query_id": queries.ids, "hits": hits}).filter(is_hit[:, 0])


def _merge_top_k(shard_hits: DataFrame, k: int, num_shards: int) -> DataFrame:
    """Merge per-shard hits into the global top k, using tree aggregation to bound the number of lists per group."""
    top_k_agg = named(
        hits=f"slice(sort_array(flatten(collect_list(hits))), 1, {int(k)})"
    )
    hits = shard_hits.withColumn("shard", F.spark_partition_id())
    while num_shards > SHARDS_PER_MERGE:
        hits = hits.groupBy(
            "query_id", *named(shard=f"shard div {SHARDS_PER_MERGE}")
        ).agg(*top_k_agg)
        num_shards = math.ceil(num_shards / SHARDS_PER_MERGE)
    return hits.groupBy("query_id").agg(*top_k_agg)
