"""Test the pipeline stages on sample data with injected synthetic cases, edge-case rows and empty tables."""

import random
import shutil

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from ratemill.llm import batches
from ratemill.llm.tables import read_table
from ratemill.workspace import stage
from tests.llm.support import (
    replace_random_words,
    preserves_extra_columns,
    read_sample_rows,
    table,
    random_words,
)
from tests.llm.test_packing import needs_tokenizers
from tests.support import collect_sorted_rows

pytestmark = needs_tokenizers


def test_each_stage_removes_only_its_target_documents(spark, sample_dir):
    rng = random.Random(1)
    original, unrelated = (
        ["zz" + word for word in random_words(rng, n)] for n in (400, 200_000)
    )
    benchmark_text = max(
        text for (text,) in read_sample_rows(sample_dir, "benchmark", "text") if text
    )
    reflowed = "\n".join(
        " ".join(replace_random_words(rng, original, 1)[start : start + 40])
        for start in range(0, 400, 40)
    )
    rows = [
        (1, " ".join(original)),
        (2, None),
        (3, ""),
        (None, "no id"),
        *[(4, "twice\nShare this!")] * 2,
    ]
    rows += [(5, "Own words.\nshare this!"), (6, " ".join(unrelated))]
    rows += [
        (10, "you stupid idiot, worthless scum"),
        (11, " ".join(original)),
        (12, reflowed),
        (13, f"Quiz: {benchmark_text}"),
    ]
    docs_df = table(spark, rows).withColumn("n_chars", length("text").cast("long"))
    expected_ids = [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]

    for (_, run_stage), removed_id in zip(corpus_pipeline.STAGES, [10, 11, 12, 13]):
        filtered_df = stage(run_stage(spark, docs_df, sample_dir))
        expected_ids.remove(removed_id)
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")]
            == expected_ids
        )
        docs_df = filtered_df
    assert preserves_extra_columns(docs_df) and collect_sorted_rows(
        docs_df.filter("doc_id = 5"), "text", "n_chars"
    ) == [("Own words.", 10)]
    assert collect_sorted_rows(
        corpus_pipeline.pack(spark, docs_df, sample_dir).filter("start = 0"), "doc_id"
    ) == list(zip(expected_ids))


@pytest.mark.parametrize("is_empty", [False, True], ids=["sample", "no_documents"])
def test_end_to_end_run_packs_each_text_at_most_once(
    spark, sample_dir, tmp_path, is_empty
):
    docs_df = read_table(spark, sample_dir, "documents").filter(lit(not is_empty))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
        if texts[doc_id]
    }
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert 0.6 * len(texts) <= len(packed_ids) <= 0.9 * len(texts)


def test_packing_limits_arrow_batches_to_chunk_size(spark, monkeypatch):
    original_chunks = batches.chunks
    max_bytes = batches.CHUNK_BYTES

    def chunk_with_size_check(texts):
        if texts.nbytes > max_bytes:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return original_chunks(texts)

    monkeypatch.setattr(batches, "chunks", chunk_with_size_check)
    session = spark.newSession()
    docs_df = session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' word', 1000) AS text"
    )
    assert collect_sorted_rows(
        corpus_pipeline.pack(session, docs_df, ""), "doc_id", "length"
    ) == [(doc_id, 1001) for doc_id in range(2000)]


def test_preserves_configured_arrow_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(batches.BATCH_BYTES_CONF, "9m")
    batches.limit_arrow_batch_size(session)
    assert session.conf.get(batches.BATCH_BYTES_CONF) == "9m"
