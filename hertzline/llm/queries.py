"""Queries that apply the corpus operators to full tables with production parameters.

Each query takes a Spark session and the directory containing ``documents.parquet`` and
``embeddings.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline.llm import (
    language,
    mixing,
    packing,
    records,
    search,
    secret_scan,
    sharding,
)
from hertzline.llm.cells import JoinSettings
from hertzline.llm.jaccard import similarity_components
from hertzline.llm.passages import remove_repeated_passages
from hertzline.llm.tokens import read_tokenizer
from hertzline.session import spread, new_scratch_path
from hertzline.sources.dataset import table_path

SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKING_END_ID = 1
RECORD_END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, keeping identical texts together."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = load_documents(spark, data_dir).select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = load_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    texts = spread(docs.select("doc_id", "held_out", "text"))
    return language.identify_languages(texts, model).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's placement."""
    docs = load_documents(spark, data_dir)
    tokenizer = read_tokenizer(TOKENIZER_FILE)
    chunks = packing.tokenize_and_split(
        docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS
    )
    layout = chunks.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    return packing.pack_pieces(layout, SEQUENCE_TOKENS)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to record files, read them back, and return per-record metadata."""
    path = new_scratch_path(spark, "records")
    tokenizer = read_tokenizer(TOKENIZER_FILE)
    records.write_records(
        load_documents(spark, data_dir), path, tokenizer, RECORD_END_ID
    )
    n_tokens = F.shiftright(F.octet_length("ids").cast("long"), 2)
    return records.read_records(spark, path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        F.size("passages").alias("n_passages"),
        "removed_words",
        "passages",
        "text",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each id divisible by 100."""
    vectors = search.quantize_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings")), scale=1024
    )
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 1, 2, 3."""
    docs = load_documents(spark, data_dir)
    mix_plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with known-pattern counts and digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(
        load_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    settings = JoinSettings(shingle_words=4, threshold=0.85)
    return similarity_components(load_documents(spark, data_dir), settings)
