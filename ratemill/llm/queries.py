"""Queries that run each operator with its production parameters on the full tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    replace,
    sha2,
    size,
)

from ratemill.llm import (
    decontamination,
    embedding_dedup,
    language,
    licences,
    line_dedup,
    near_dedup,
    packing,
    sharding,
    toxicity,
)
from ratemill.llm.tables import read_documents, read_table
from ratemill.llm.tokens import resolve_tokenizer_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed, and the number of lines removed."""
    return line_dedup.drop_repeated_lines(
        read_documents(spark, folder).select("doc_id", "text")
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. `held_out` flags the third excluded from training for evaluation."""
    score = toxicity_model(spark, folder).score(spark, "text")
    scored = read_documents(spark, folder).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 85% on five-word shingles."""
    return near_dedup.near_duplicates(read_documents(spark, folder), percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in benchmark passages and a digest of the matched item ids."""
    benchmark_items = read_table(spark, folder, "benchmark")
    return decontamination.find_benchmark_passages(
        read_documents(spark, folder), benchmark_items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity threshold of 0.93."""
    return embedding_dedup.embedding_duplicates(
        read_table(spark, folder, "embeddings"), cosine=0.93
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shuffle documents into equal shards and return each document's position, size and checksum for a manifest.

    Shards are balanced by row count, so `law` is "rows". Changing the shard count reshuffles all documents, so
    `grown_shard` is always null. Null text counts as zero bytes, and `size` includes one extra byte for a separator.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(documents, shards).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    pieces = packing.pack_documents(
        read_documents(spark, folder), tokenizer_path, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each web page and document using a trigram model fitted on the documents.

    Each row has either a `page_id` or a `doc_id`. Documents have no declared language and use `source` as the host.
    """
    documents = read_documents(spark, folder)
    model = language.fit_trigrams(documents)
    docs_as_pages = documents.select(
        "doc_id", "source", replace("text", lit("<"), lit("&lt;"))
    )
    doc_languages = language.identify_languages(
        docs_as_pages.toDF("page_id", "url", "html"), model
    )
    page_languages = language.identify_languages(
        read_table(spark, folder, "pages"), model
    )
    return doc_languages.withColumnRenamed("page_id", "doc_id").unionByName(
        page_languages, allowMissingColumns=True
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect common licence texts and notices in each document."""
    return licences.scan_licences(read_documents(spark, folder))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
