"""Preprocess raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which
holds the models' training data and the benchmark. All stages but the last only filter rows and
preserve every column, regardless of its name or nulls. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from repolink.folders import TemporaryFolder
from repolink.llm import decontamination, language, pieces, simhash, toxicity
from repolink.llm.corpus import SENTENCEPIECE_MODEL_FILE, Corpus, read_tokenizer_file
from repolink.llm.queries import piece_digests
from repolink.scaling import scratch_path, scratch_scope
from repolink.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null text is treated as empty.

    Texts are scored on all character n-grams, without truncation. Identical texts get the same result.
    """
    return toxicity.drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model())


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages.

    Texts are compressed without truncation. Identical texts get the same result.
    """
    return language.drop_unidentified(
        docs, Corpus(spark, sf_dir).language_dictionaries()
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping the lowest non-null id.

    Null texts and texts without words are all duplicates of each other. Long texts are hashed
    in full, passage by passage.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=3)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages.

    Texts without words are kept. Every window is looked up, regardless of text length, and
    identical texts get the same result.
    """
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir)["benchmark"])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, byte spans and round-trip digests. Null text is treated as empty.

    Duplicate rows are preserved. Long texts are encoded in full, using about 35x their size in memory.
    """
    encoded_df = pieces.encode_pieces(
        docs, read_tokenizer_file(spark, SENTENCEPIECE_MODEL_FILE), decode_again=True
    )
    return encoded_df.select("doc_id", *piece_digests(), "ids", "begins", "ends")


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet.

    A stage's scratch tables are deleted when it finishes, and its output when the next stage
    finishes, so at most two copies of the corpus exist at a time. The final result is written to
    the new directory ``output_path`` if given; otherwise it is kept until the application exits.
    """
    docs = Corpus(spark, sf_dir).documents
    previous_dir = None
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = TemporaryFolder(spark, scratch_path(spark, name))
        path = (
            output_path
            if output_path and stage_number == len(STAGES)
            else f"{stage_dir.path}/rows"
        )
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(path)
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)
