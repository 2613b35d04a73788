"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the corpus directory, from which it reads labels or
benchmark items. All stages except the last preserve their input columns. Texts are never truncated. A null or empty
text passes every filter and is packed as a single end-of-document token. Nulls in other columns, including `doc_id`,
are passed through. Ties are broken by the lowest `doc_id`, and identical rows are kept or dropped together.
Empty input produces empty output.

The stages share executors whose heaps fill up during shuffles, so stages that run Python code limit the session's
Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ratemill.llm.batches import limit_arrow_batch_size
from ratemill.llm.decontamination import drop_contaminated
from ratemill.llm.line_dedup import drop_repeated_lines
from ratemill.llm.near_dedup import drop_near_duplicates
from ratemill.llm.packing import pack_documents
from ratemill.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILENAME,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from ratemill.llm.steps import stored
from ratemill.llm.tables import read_documents, read_table
from ratemill.llm.tokens import resolve_tokenizer_path
from ratemill.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and update `n_chars`. Drop documents that lose every line."""
    deduped_df = drop_repeated_lines(
        docs.select(struct("*").alias("document"), "doc_id", "text")
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
        .select(document.alias("document"))
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest `doc_id` in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents' token ids as segments, each with its position in a sequence of up to 2,048 tokens."""
    limit_arrow_batch_size(spark)
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written to the shared directory and read back."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage)(spark, docs, sf_dir)
    return docs
