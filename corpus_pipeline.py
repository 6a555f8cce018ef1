"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. See each stage's operators for how edge-case rows are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline.llm import jaccard, language, mixing, packing, queries, secret_scan
from hertzline.llm.tokens import read_tokenizer
from hertzline.session import build_session, materialize, spread


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and drop those clearly in no known language."""
    return language.keep_identified(spread(docs), language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars``."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mixing.mix_documents(
        docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into chunks and assign each chunk a position in a sequence."""
    tokenizer = read_tokenizer(queries.TOKENIZER_FILE)
    capacity = queries.SEQUENCE_TOKENS
    chunks = packing.tokenize_and_split(
        docs, tokenizer, queries.PACKING_END_ID, capacity
    )
    return packing.pack_pieces(chunks, capacity)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = queries.load_documents(spark, sf_dir)
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write the padded sequences."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="holds documents.parquet"
    )
    parser.add_argument("--output", required=True, metavar="PATH", help="a new folder")
    args = parser.parse_args()
    chunks = run(build_session("corpus pipeline"), args.data)
    packing.assemble_sequences(chunks, queries.SEQUENCE_TOKENS).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
