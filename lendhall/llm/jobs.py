"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from lendhall.llm import presets, warc
from lendhall.llm.alignment import GROUP_DIGESTS, align_tokenizers
from lendhall.llm.chat import audit_chats, format_chats, turns_to_messages
from lendhall.llm.corpus import read_table
from lendhall.llm.exact_duplicates import find_exact_duplicates
from lendhall.llm.language import fit_language_model, identify_languages
from lendhall.llm.near_duplicates import find_near_duplicates
from lendhall.llm.quality_classifier import score_quality
from lendhall.llm.quality_rules import apply_quality_rules, fit_quality_trees
from lendhall.llm.repeated_passages import remove_repeated_passages
from lendhall.llm.spellings import group_spellings, extract_word_occurrences
from lendhall.llm.tasks import settle
from lendhall.llm.url_filter import filter_urls
from lendhall.plans.scratch import new_shared_path
from lendhall.sources.filesystem import HadoopPath


def warc_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each record's metadata.

    Without ``archive_dir``, the archive is temporary and is deleted when the application exits.
    """
    archive_path = archive_dir or new_shared_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_path)
    if not archive_dir:
        HadoopPath(spark, archive_path).remove_on_exit()
    records = settle(warc.read_archive(spark, archive_path).drop("payload"))
    return warc.resolve_revisits(records, "page_id", "refers_to").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 75% of their five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the preset URL rules, falling back to URL similarity."""
    return filter_urls(read_table(spark, data_dir, "pages"), presets.URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return per-document removal statistics."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document from its text statistics, using trees trained on the quality labels."""
    documents = read_table(spark, data_dir, "documents")
    forest = fit_quality_trees(documents, presets.read_training_labels(spark, data_dir))
    return apply_quality_rules(documents, forest).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its bytes. Held-out labels are excluded from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(
        documents, presets.train_quality_network(documents, data_dir)
    ).select(
        "doc_id",
        presets.is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= presets.MIN_QUALITY).cast("int").alias("predicted"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the segments with checksums."""
    return presets.pack_with_default_vocabulary(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    return presets.plan_weighted_mix(read_table(spark, data_dir, "documents")).account()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = presets.assign_fold(3) == 1
    model = fit_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_chats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format the conversations for training and audit the result by parsing it back.

    If ``output_dir`` is set, the formatted conversations are saved there. It must not already exist.
    """
    formatted = format_chats(
        turns_to_messages(read_table(spark, data_dir, "conversations"))
    )
    if not output_dir:
        return audit_chats(settle(formatted))
    formatted.write.parquet(output_dir)
    return audit_chats(spark.read.parquet(output_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to a much more frequent spelling at edit distance 1."""
    return group_spellings(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document and report the corpus frequency of its alignments."""
    documents = read_table(spark, data_dir, "documents")
    return align_tokenizers(
        documents, *presets.get_alignment_tokenizers(tokenizer_dir), GROUP_DIGESTS
    )
