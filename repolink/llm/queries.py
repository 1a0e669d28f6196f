"""Queries that run each operator on a corpus folder and reduce large outputs to digests."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    concat_ws,
    crc32,
    floor,
    isnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from repolink.llm import (
    decontamination,
    language,
    packing,
    pieces,
    quality,
    search,
    sharding,
    simhash,
    token_files,
    toxicity,
    warc,
)
from repolink.llm.corpus import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    Corpus,
    held_out,
    read_tokenizer_file,
)
from repolink.scaling import scratch_path

_SQL_DIR = resources.files(__package__) / "sql"

# Equivalent DuckDB SQL for three of the queries.
WARC_ROUND_TRIP_SQL = (_SQL_DIR / "warc_round_trip.sql").read_text("utf-8")
BENCHMARK_CONTAMINATION_SQL = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    "utf-8"
)
NEAREST_VECTORS_SQL = (_SQL_DIR / "nearest_vectors.sql").read_text("utf-8")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and component (Hamming distance 3)."""
    groups = simhash.find_near_duplicate_groups(Corpus(spark, folder).documents)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to scratch WARC files, read them back and return each record's metadata."""
    archives = warc.write_archives(
        Corpus(spark, folder)["pages"], scratch_path(spark, "warc")
    )
    integrity_check = assert_true(
        isnull("damage"), concat_ws(" in ", "damage", "path")
    ).isNull()
    records = warc.read_archives(archives).filter(integrity_check)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and its margin, training on 80% of the documents."""
    corpus = Corpus(spark, folder)
    predictions = language.identify_languages(
        corpus.documents, corpus.language_dictionaries()
    )
    return predictions.select(
        "doc_id", held_out("language"), "lang_pred", "score", "rejected"
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    model = read_tokenizer_file(spark, SENTENCEPIECE_MODEL_FILE, tokenizers)
    encoded = pieces.encode_pieces(
        Corpus(spark, folder).documents, model, decode_again=True
    )
    return encoded.select("doc_id", *piece_digests())


def piece_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of decimal ``ids`` and of ``decoded``."""
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents to scratch token files, read them back and summarise each document."""
    output_dir = scratch_path(spark, "tokens")
    tokenizer = read_tokenizer_file(spark, BYTE_TOKENIZER_FILE, tokenizers)
    token_files.write_token_files(
        Corpus(spark, folder)["documents"], output_dir, tokenizer, end_id=2
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-grams shared with benchmark items, and the items matched."""
    corpus = Corpus(spark, folder)
    return decontamination.find_contamination(
        corpus.documents, corpus["benchmark"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matches for every 20th vector, after quantising in steps of 1/64."""
    finite_vectors = Corpus(spark, folder)["embeddings"].filter(
        search.is_finite(col("embedding"))
    )
    quantised = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors = finite_vectors.select("vec_id", quantised.alias("embedding"))
    return search.search_top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    return sharding.assign_shards(
        Corpus(spark, folder)["documents"], n_shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    corpus = Corpus(spark, folder)
    scored = quality.score_quality(corpus.documents, corpus.quality_model())
    return scored.select("doc_id", held_out("quality"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    corpus = Corpus(spark, folder)
    scored = toxicity.score_toxicity(corpus.documents, corpus.toxicity_model())
    return scored.select("doc_id", held_out("toxicity"), "score", "predicted")


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens; return each chunk's location and step."""
    tokenizer = read_tokenizer_file(spark, BYTE_TOKENIZER_FILE, tokenizers)
    sequences = packing.pack_documents(
        Corpus(spark, folder).documents, tokenizer, end_id=0
    )
    chunks = packing.explode_pieces(sequences).withColumn("ids_crc32", crc32("ids"))
    return chunks.join(packing.balance_steps(sequences), "sequence_id").select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("window", "step", "device"),
    )
