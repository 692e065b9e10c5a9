"""Fuzzy matching and deduplication of author and reader records that exact matching misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from lendhall.functions.numbers import null_to_zero
from lendhall.functions.similarity import deletion_keys
from lendhall.functions.text import normalize_text
from lendhall.library import Change, Library, Merge
from lendhall.plans.components import connected_components
from lendhall.plans.joins import lookup_join
from lendhall.plans.parallel import run_concurrently
from lendhall.plans.scratch import materialize
from lendhall.schema import AUTHORS, BOOKS, BORROWINGS, READERS, Table

# Digits of the placeholder that the desk enters when a reader provides no phone number.
PLACEHOLDER_PHONE = "9990000000000"


def suggest_authors(library: Library, book_requests: DataFrame) -> DataFrame:
    """Suggest existing authors for each requested name that has no exact match.

    A candidate's name is within edit distance 1 after normalizing case and whitespace.
    ``author_id`` is the candidate with the fewest ``edits``, with ties broken by lowest id. Deletion
    keys serve as blocking keys for the join, which misses no candidate; each block is bounded by
    name length times alphabet size.
    """
    stored_names = library.authors.groupBy(col("name").alias("author_name")).agg(
        count("*").alias("authors"), F.min("author_id").alias("author_id")
    )
    unmatched_names = (
        book_requests.select("author_name")
        .dropna()
        .distinct()
        .join(stored_names, "author_name", "left_anti")
        .withColumn("form", normalize_text("author_name"))
    )
    normalized_stored_names = (
        stored_names.filter(isnotnull("author_name"))
        .groupBy(normalize_text("author_name").alias("stored_form"))
        .agg(F.sum("authors").alias("authors"), F.min("author_id").alias("author_id"))
    )

    def explode_deletion_keys(df: DataFrame, column: str) -> DataFrame:
        # Spark underestimates the size of exploded rows and might broadcast them without the hint.
        return df.withColumn("key", explode(deletion_keys(col(column)))).hint("merge")

    best_match = F.min(struct("edits", "author_id"))
    suggestions = (
        explode_deletion_keys(unmatched_names.select("form").distinct(), "form")
        .join(explode_deletion_keys(normalized_stored_names, "stored_form"), "key")
        .drop("key")
        .distinct()
        .withColumn("edits", levenshtein("form", "stored_form", 1))
        .filter(col("edits") >= 0)
        .groupBy("form")
        .agg(F.sum("authors").alias("candidates"), best_match.alias("best"))
    )
    return lookup_join(unmatched_names, suggestions, "form").select(
        "author_name", null_to_zero("candidates"), "best.author_id", "best.edits"
    )


def merge_duplicate_authors(library: Library) -> Change:
    """Merge authors with the same normalized name, birth year and country, keeping the lowest id.

    Their books are reassigned to the surviving author first, so no cascading delete removes them.
    The outcomes have one row per author, with ``kept_id`` and the book counts before and after.
    """
    dedup_keys = library.authors.select(
        "author_id", _dedup_key("name", "birth_year", "country")
    )
    return _merge_duplicates(library, AUTHORS, BOOKS, dedup_keys, "books")


def merge_duplicate_readers(library: Library) -> Change:
    """Merge readers with the same contact group and normalized name, keeping the lowest id.

    Matching on contact details alone would merge family members who share a phone. Loans are
    reassigned to the surviving reader. The outcomes have one row per reader, with ``kept_id`` and
    the loan counts before and after.
    """
    with_groups = library.readers.join(duplicate_reader_groups(library), "reader_id")
    candidates = with_groups.filter(col("group_size") > 1)
    dedup_keys = materialize(
        candidates.select("reader_id", _dedup_key("full_name", "group_id"))
    )
    return _merge_duplicates(library, READERS, BORROWINGS, dedup_keys, "loans")


def _dedup_key(name: str, *other_columns: str) -> Column:
    """Build the deduplication key. A record with no name gets a null key and is never merged."""
    return when(
        normalize_text(name) != "",
        struct(normalize_text(name).alias(name), *other_columns),
    ).alias("identity")


def _merge_duplicates(
    library: Library,
    table: Table,
    child_table: Table,
    dedup_keys: DataFrame,
    count_prefix: str,
) -> Change:
    """Keep the lowest id per ``identity`` and reassign the duplicates' child rows to it."""
    key = table.key
    child_rows = library.table(child_table.name)
    survivors = (
        dedup_keys.groupBy("identity")
        .agg(F.min(key).alias("kept_id"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    duplicates = lookup_join(dedup_keys, survivors, "identity", "inner").select(
        key, "kept_id"
    )
    id_mapping, last_ids = run_concurrently(
        library.spark,
        lambda: materialize(duplicates.filter(col(key) != col("kept_id"))),
        lambda: library.last_ids(table.name),
    )

    reassigned = (
        lookup_join(child_rows, id_mapping, key, "inner")
        .withColumn(key, col("kept_id"))
        .drop("kept_id")
    )
    child_counts = child_rows.groupBy(key).agg(count("*").alias("own"))
    reassigned_counts = (
        id_mapping.join(child_counts, key)
        .groupBy("kept_id")
        .agg(F.sum("own"))
        .toDF(key, "gained")
    )
    count_after = when(
        isnull("kept_id"), null_to_zero("own") + null_to_zero("gained")
    ).otherwise(0)
    outcomes = (
        library.keys(table.name)
        .join(id_mapping, key, "left")
        .join(child_counts, key, "left")
        .join(reassigned_counts, key, "left")
        .select(
            key,
            coalesce("kept_id", key).alias("kept_id"),
            null_to_zero("own").alias(f"{count_prefix}_before"),
            count_after.alias(f"{count_prefix}_after"),
        )
    )
    edits = {
        table.name: Merge([key], removed=id_mapping),
        child_table.name: Merge([child_table.key], reassigned),
    }
    return Change(library, outcomes, edits, last_ids)


def duplicate_reader_groups(library: Library) -> DataFrame:
    """Group readers into connected components linked by a shared email or phone number.

    Emails are compared lowercased and trimmed, and phone numbers by their digits only. Readers who
    share a contact each get an edge to the lowest id among them, rather than pairwise edges.
    """
    email = nullif(trim(lower("email")), lit(""))
    digits = regexp_replace("phone", "[^0-9]+", "")
    phone = when(~digits.isin("", PLACEHOLDER_PHONE), digits)
    contact_keys = ["channel", "address"]
    contacts = library.readers.select(
        col("reader_id").alias("node"),
        posexplode(array(email, phone)).alias(*contact_keys),
    )
    shared_contacts = (
        contacts.groupBy(contact_keys)
        .agg(F.min("node").alias("parent"), count("*").alias("readers"))
        .filter(col("readers") > 1)
    )
    edges = lookup_join(contacts, shared_contacts, contact_keys, "inner").filter(
        col("node") != col("parent")
    )
    non_root_members = connected_components(edges).toDF("reader_id", "group_id")
    non_root_counts = non_root_members.groupBy("group_id").agg(
        count("*").alias("followers")
    )
    members = (
        library.keys("readers")
        .join(non_root_members, "reader_id", "left")
        .withColumn("group_id", coalesce("group_id", "reader_id"))
    )
    return lookup_join(members, non_root_counts, "group_id").select(
        "reader_id", "group_id", (null_to_zero("followers") + 1).alias("group_size")
    )
