"""Production settings shared by the standalone jobs and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lendhall.llm.byte_network import ByteNetwork
from lendhall.llm.corpus import read_table
from lendhall.llm.mixing import MixPlan, assign_cyclic_weights, measure_sizes, plan_mix
from lendhall.llm.packing import pack_documents
from lendhall.llm.quality_classifier import fit_quality_network
from lendhall.llm.token_bytes import ByteLevelFile, SentencePieceFile
from lendhall.llm.tokens import Vocabulary
from lendhall.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_VOLUME = 1.5
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def train_quality_network(documents: DataFrame, data_dir: str) -> ByteNetwork:
    """Train the quality network on ``documents`` using the training labels in ``data_dir``."""
    return fit_quality_network(
        documents, read_training_labels(documents.sparkSession, data_dir)
    )


def plan_weighted_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of ``MIX_VOLUME`` times the word count, with round-robin ``SOURCE_WEIGHTS``."""
    sizes = measure_sizes(documents)
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_VOLUME)


def pack_with_default_vocabulary(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using ``VOCABULARY_FILE`` from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    path = _tokenizer_path(tokenizer_dir, VOCABULARY_FILE)
    return pack_documents(
        documents, Vocabulary.from_file(path, END_OF_DOCUMENT_ID)
    ).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def get_alignment_tokenizers(
    tokenizer_dir: str | None = None,
) -> tuple[ByteLevelFile, SentencePieceFile]:
    """Load ``ALIGNMENT_TOKENIZER_FILES`` from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    byte_level_path, sentencepiece_path = (
        _tokenizer_path(tokenizer_dir, name) for name in ALIGNMENT_TOKENIZER_FILES
    )
    return ByteLevelFile.read(byte_level_path), SentencePieceFile.read(
        sentencepiece_path
    )


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def assign_fold(num_folds: int) -> Column:
    """Assign each document to one of ``num_folds`` folds by the CRC32 of its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def is_quality_holdout() -> Column:
    return assign_fold(5) == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return labels.select("doc_id", col("quality").alias("label"))
