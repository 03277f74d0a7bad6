"""Predefined queries that take `(spark, data_dir)` and apply one corpus operator to a whole table.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark`, `embeddings` and `conversations`. Results that
would reproduce the corpus contain digests instead of texts. The SQL next to a query is a naive DuckDB reference
implementation of the same result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.chat_format import format_chats, extract_loss_texts, parse_turns
from gatehouse.llm.decontamination import find_benchmark_passages
from gatehouse.llm.frames import text_bytes
from gatehouse.llm.language_id import LanguageModel
from gatehouse.llm.license_scan import LicenseScanner
from gatehouse.llm.manifest import Manifest, combine_hashes, flatten_proof
from gatehouse.llm.mixing import mix_sources, assign_cyclic_weights
from gatehouse.llm.near_dedup import NearDedup
from gatehouse.llm.secret_scan import SecretScanner
from gatehouse.llm.sharding import assign_shards, compute_shard_id
from gatehouse.llm.substring_dedup import remove_repeated_passages
from gatehouse.llm.token_alignment import TokenAligner
from gatehouse.llm.token_groups import TokenizerPair
from gatehouse.llm.toxicity import ToxicityModel, ToxicityTrainer
from gatehouse.llm.vector_search import VectorSearch

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8
QUERY_SAMPLE_INTERVAL = 50
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# (number of folds, index of the fold held out from training)
TOXICITY_FOLDS = (5, 0)
LANGUAGE_FOLDS = (4, 2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` is in `fold`, based on the CRC-32 of its decimal string."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the held-out fold."""
    labels = read(spark, data_dir, "labels").where(~held_out(*TOXICITY_FOLDS))
    return ToxicityTrainer().fit(read(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read(spark, data_dir, "documents")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


PASSAGE_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM tokens ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, returning word counts and a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduplicated = remove_repeated_passages(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning digests of all turns and of the text selected by the loss mask."""
    formatted = format_chats(turns).withColumns(
        {
            "turns": parse_turns(F.col("text"), F.col("open_role")),
            "loss_text": F.array_join(
                extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
            ),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )

    def digest(text: Column) -> Column:
        # Hash single-part conversations up front, so only multi-part ones send their text through a second shuffle.
        is_single_part = F.col("parts") == 1
        part = F.struct(
            "part",
            F.when(is_single_part, F.sha2(text, 256)).otherwise(text).alias("text"),
        )
        joined = F.array_join(F.sort_array(F.collect_list(part))["text"], "")
        return F.when(is_single_part, joined).otherwise(F.sha2(joined, 256))

    digests = formatted.groupBy("conv_id", "parts").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        digest(F.col("loss_text")).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return digests.drop("parts")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after resharding to nine."""
    size = F.length(text_bytes()).cast("bigint") + 1
    checksum = F.crc32(text_bytes())
    docs = read(spark, data_dir, "documents").withColumns(
        {"size": size, "text_crc32": checksum}
    )
    new_shard_id = compute_shard_id("doc_id", NUM_SHARDS + 1).alias("grown_shard")
    sharded = assign_shards(docs, NUM_SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard_id,
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each vector whose id is a multiple of 50, excluding the vector itself."""
    vectors = read(spark, data_dir, "embeddings")
    return VectorSearch().nearest(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the documents are held out from training."""
    scored = fit_toxicity(spark, data_dir).score(read(spark, data_dir, "documents"))
    return scored.select("doc_id", held_out(*TOXICITY_FOLDS), "score", "predicted")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document declares, with each notice's position and deviations from the standard text."""
    scanned = LicenseScanner().scan(read(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.size("license_notices").alias("n_notices"),
        F.to_json("license_notices").alias("notices"),
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS other_id FROM texts
    UNION SELECT reach.doc_id, links.other_id FROM reach JOIN links ON links.doc_id = reach.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return (
        NearDedup()
        .group(read(spark, data_dir, "documents"))
        .select("doc_id", "n_shingles", "component_id", "kept")
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and count its language spans. One quarter are held out from training."""
    docs = read(spark, data_dir, "documents")
    labelled = LanguageModel.fit(docs.where(~held_out(*LANGUAGE_FOLDS))).label(docs)
    span_count = F.size("lang_spans").alias("n_spans")
    return labelled.select(
        "doc_id", held_out(*LANGUAGE_FOLDS), "lang_pred", "score", span_count
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
patterns AS (
    SELECT item_id, least(len(words), 10) AS length,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM tokens
),
windows AS (
    SELECT doc_id, place, array_to_string(ahead[1:length], ' ') AS passage
    FROM runs, (SELECT DISTINCT length FROM patterns)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + length)) AS place FROM windows JOIN patterns USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id NOTNULL GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and the matched items."""
    annotated = find_benchmark_passages(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def load_tokenizers(directory: str | None = None) -> TokenizerPair:
    """Load `TOKENIZER_FILES` from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return TokenizerPair.load(
        *[
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            for name in TOKENIZER_FILES
        ]
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent those links are in the corpus."""

    def digest(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    aligned = (
        TokenAligner()
        .align(read(spark, data_dir, "documents"), load_tokenizers(), digest)
        .documents
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return aligned.select(
        "doc_id", *count_columns, F.col("groups").alias("groups_sha256")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets and other credential parts in each document. `base_sha256` excludes weak matches.

    A strong part's span covers its full match, so an assignment runs from its key to the end of its value.
    """

    def to_report_span(span: Column, position: Column) -> Column:
        start = (
            F.when(span["is_weak"], span["start"])
            .otherwise(span["match_start"])
            .alias("start")
        )
        is_weak, kind, end = (
            span[name].alias(name) for name in ("is_weak", "kind", "end")
        )
        return F.struct(start, is_weak, position.alias("position"), kind, end)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secret_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    scanned = SecretScanner().scan(read(spark, data_dir, "documents"))
    return scanned.withColumn(
        "secret_spans", F.sort_array(F.transform("secret_spans", to_report_span))
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("secret_spans", lambda span: ~span["is_weak"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("secret_spans")).alias("spans"),
        F.size("credentials").cast("bigint").alias("n_credentials"),
    )


def audit_manifest(docs: DataFrame, docs_to_verify: DataFrame) -> DataFrame:
    """Build the manifest of `docs` and verify each row of `docs_to_verify` against it, adding a digest of the proof used."""
    results = Manifest.build(docs).verify(docs_to_verify)
    proof_digest = combine_hashes(flatten_proof(F.col("proof"))).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
