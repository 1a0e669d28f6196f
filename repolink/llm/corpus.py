"""Load corpus tables and tokenizer files, and train models on the corpus."""

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from repolink.errors import InvalidSetting
from repolink.folders import Folder, open_store, qualify_path
from repolink.llm import language, quality, toxicity
from repolink.llm.linear import LinearModel
from repolink.scaling import materialize
from repolink.sources.snapshot import STRICT_READ_OPTIONS

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

# Model name -> (number of folds, index of the held-out fold).
_HELD_OUT_FOLDS = {"language": (5, 0), "quality": (5, 0), "toxicity": (3, 1)}
_MIN_SPLIT_BYTES = 4 << 20


def held_out(model_name: str) -> Column:
    """Flag rows in a model's held-out test fold, by ``doc_id`` hash. Null ids are held out."""
    n_folds, fold = _HELD_OUT_FOLDS[model_name]
    in_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
    return coalesce(in_fold, lit(True)).alias("held_out")


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> bytes:
    """Read a tokenizer file on the driver. ``folder`` defaults to the local ``$TOKENIZER_DIR``."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise InvalidSetting("name the tokenizers' folder, or set TOKENIZER_DIR")
    folder = folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    file_system, path = open_store(qualify_path(spark, f"{folder}/{name}"))
    with file_system.open_input_file(path) as file:
        return file.read()


class Corpus:
    """Tables stored as ``<folder>/<name>.parquet``. Only the tables a job reads need to exist.

    documents   doc_id, text, lang
    labels      doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
    benchmark   item_id, text
    pages       page_id, url, html
    embeddings  vec_id, embedding
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.options(**STRICT_READ_OPTIONS).parquet(
            f"{self._folder}/{name}.parquet"
        )

    @cached_property
    def documents(self) -> DataFrame:
        """The documents, repartitioned if the input is too small for Spark to use all cores."""
        docs = self["documents"]
        n_cores = self._spark.sparkContext.defaultParallelism
        table_folder = Folder(self._spark, f"{self._folder}/documents.parquet")
        if (
            len(docs.inputFiles()) >= n_cores
            or table_folder.size() >= n_cores * _MIN_SPLIT_BYTES
        ):
            return docs
        return materialize(docs.repartition(n_cores), "documents")

    def language_dictionaries(self) -> dict[str, bytes]:
        return language.train_dictionaries(self.documents.filter(~held_out("language")))

    def quality_model(self) -> LinearModel:
        return quality.train_quality(
            self.documents, self["labels"].filter(~held_out("quality"))
        )

    def toxicity_model(self) -> LinearModel:
        labels = self["labels"].filter(~held_out("toxicity"))
        return toxicity.train_toxicity(self.documents, labels)
